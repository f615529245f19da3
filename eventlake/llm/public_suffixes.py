"""Extract the registered domain of a host using the Public Suffix List."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    explode,
    lit,
    regexp_replace,
    struct,
    when,
)

from eventlake.operators.joins import lookup

# Classpath location of the list shipped with Spark's bundled HTTP client.
BUNDLED_SUFFIX_LIST_PATH = "mozilla/public-suffix-list.txt"

_RULES_SCHEMA = pa.schema(
    {"tail": pa.string(), "is_exception": pa.bool_(), "labels": pa.int32()}
)


def load_bundled_suffix_list(spark: SparkSession) -> str:
    """Read the suffix list from Spark's classpath. It is several years old; prefer a newer copy."""
    jvm = spark._jvm
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    return jvm.org.apache.commons.io.IOUtils.toString(
        loader.getResource(BUNDLED_SUFFIX_LIST_PATH), "UTF-8"
    )


def with_domains(hosts: DataFrame, suffix_list: str) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix`` to rows with distinct ``host`` values.

    User info, ports and trailing dots are ignored. Exception rules take precedence, followed by the
    longest matching rule. If no rule matches, the last label is the suffix. A host that is itself a
    public suffix or an IP address is its own domain. IP addresses have an empty suffix.
    """
    rules = list(_parse_rules(suffix_list))
    rules_df = hosts.sparkSession.createDataFrame(
        pa.Table.from_pylist(rules, _RULES_SCHEMA)
    )
    hostname = regexp_replace("host", r"(?s)\A.*@|\.?(:\d*)?\z", "")

    def last_labels(num_labels: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -num_labels)

    max_dots = max((rule["tail"].count(".") for rule in rules), default=0)
    suffixes = array_distinct(
        array(*[last_labels(lit(i + 1)) for i in range(max_dots + 1)])
    )
    matches = lookup(
        hosts.select("host", explode(suffixes).alias("tail")), rules_df, ["tail"]
    )
    best_rules = matches.groupBy("host").agg(
        F.max(struct("is_exception", "labels")).alias("_rule")
    )
    num_labels = coalesce("_rule.labels", lit(1))
    is_ip = hostname.rlike(r"\A([\d.]+|\[.*\])\z")
    return lookup(hosts, best_rules, ["host"], "left").select(
        *hosts.columns,
        when(is_ip, hostname).otherwise(last_labels(num_labels + 1)).alias("domain"),
        when(is_ip, "").otherwise(last_labels(num_labels)).alias("suffix"),
    )


def _parse_rules(suffix_list: str) -> Iterator[dict]:
    """Yield each rule's host suffix to match (``tail``) and public suffix length in ``labels``."""
    for rule, *_ in filter(None, map(str.split, suffix_list.splitlines())):
        if rule.startswith("//"):
            continue
        is_exception = rule.startswith("!")
        suffix = rule.removeprefix("!").removeprefix("*.")
        num_labels = rule.count(".") + 1 - is_exception
        for variant in {suffix, ".".join(map(_to_punycode, suffix.split(".")))}:
            yield {"tail": variant, "is_exception": is_exception, "labels": num_labels}


def _to_punycode(label: str) -> str:
    return label if label.isascii() else "xn--" + label.encode("punycode").decode()
