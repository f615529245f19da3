"""Classify URLs by explicit rules, falling back to host reputation when no rule matches.

Reputation is the rate of bad pages, estimated by empirical Bayes over the domain hierarchy. The
global rate is the prior mean for each suffix, a suffix's posterior mean is the prior mean for its
registered domains, and likewise from a domain to its hosts. The strength of each level's
beta-binomial prior is fitted to the variance between its groups. As a result, two bad pages are
not enough to block a host, and an unseen host inherits its domain's rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from eventlake.llm import public_suffixes
from eventlake.llm.frames import stored, unpack_row
from eventlake.operators.joins import lookup

LEVELS = ("suffix", "domain", "host")
MAX_BAD_RATE = 0.5
CONFIDENCE = 0.95

# Minimum and maximum prior strength, as page pseudocounts. The unclamped method-of-moments estimate
# is zero when groups are all good or all bad, and infinite when they show no overdispersion.
PRIOR_PAGES = (2.0, 1_000.0)

# Words that mark a page as gambling, pill or adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for a ``host`` and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict}.")

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url_column: str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    host = coalesce(regexp_extract(url_column, "://([^/?#]*)", 1), lit(""))
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url_column: str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no host."""
    return coalesce(regexp_extract(url_column, "://[^/?#]*([^?#]*)", 1), lit(""))


def label_pages_by_content(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each ``url`` with a ``bad`` label from its ``html``, for crawls without human labels.

    A page is bad if its visible text contains a spam word, has a high ratio of uppercase letters or
    symbols, or has a low ratio of distinct words. A page without visible text has a null label.
    """
    markup = (
        r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w{1,10};"
    )
    visible = pages.select("url", regexp_replace("html", markup, " ").alias("text"))
    tokenized = visible.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    )

    def char_ratio(char_class: str) -> Column:
        remaining = regexp_replace("text", f"[{char_class}]+", "")
        return 1 - try_divide(length(remaining), length("text"))

    is_bad = (
        arrays_overlap("words", array(*map(lit, spam_words)).cast("array<string>"))
        | (char_ratio(r"\p{Lu}") > 0.3)
        | (char_ratio("!#$%&*|") > 0.1)
        | (size(array_distinct("words")) < 0.1 * size("words"))
    )
    return tokenized.select("url", when(size("words") > 0, is_bad).alias("bad"))


def compute_host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = CONFIDENCE,
    suffix_list: str | None = None,
) -> DataFrame:
    """Estimate the posterior rate of bad pages for each host in ``hosts`` or ``outcomes``.

    ``bad_rate`` is the posterior mean. ``bad_rate_bound`` is the lower bound that the rate exceeds
    with probability ``confidence``, using a normal approximation of the log odds. ``outcomes`` has
    ``url`` and ``bad`` columns; null labels are ignored. ``suffix_list`` is the text of the Public
    Suffix List and defaults to the copy bundled with Spark.
    """
    if suffix_list is None:
        suffix_list = public_suffixes.load_bundled_suffix_list(hosts.sparkSession)
    labels = outcomes.select(
        extract_host("url").alias("host"), col("bad").cast("boolean")
    )
    host_counts = stored(
        labels.union(hosts.select("host", lit(None).cast("boolean")))
        .groupBy("host")
        .agg(count("bad").alias("pages"), count_if("bad").alias("bad"))
    )
    counts = stored(public_suffixes.with_domains(host_counts, suffix_list))
    global_rate = (
        counts.agg((F.sum("bad") + 1) / (F.sum("pages") + 2)).first()[0] or 0.5
    )
    posterior = None
    for depth, level in enumerate(LEVELS):
        group_counts = counts.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
        )
        if posterior is None:
            group_counts = group_counts.withColumn("prior", lit(global_rate))
        else:
            priors = posterior.select(*LEVELS[:depth], col("bad_rate").alias("prior"))
            group_counts = lookup(group_counts, priors, LEVELS[:depth])
        posterior = _compute_posterior(stored(group_counts))
    alpha, beta = col("alpha"), col("beta")
    margin = NormalDist().inv_cdf(confidence) * sqrt(1 / alpha + 1 / beta)
    bound = 1 / (1 + exp(margin) * beta / alpha)
    return posterior.select(
        *LEVELS, "pages", "bad", "bad_rate", bound.alias("bad_rate_bound")
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    suffix_list: str | None = None,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation.

    The longest matching rule applies, and block takes precedence in a tie. If no rule matches, a
    page is blocked when its host's ``bad_rate_bound`` exceeds ``max_bad_rate``. A null URL, or one
    without ``://``, has an empty host and path; all such pages share one reputation. Every input
    row is returned, and outcomes are not deduplicated. With no outcomes, only rules block pages.
    Long URLs are not truncated, and empty input gives empty output.

    Rules are joined to the distinct hosts, so a page is checked only against the rules for its host
    and parent domains, regardless of the total number of rules.
    """
    parsed = pages.select(
        struct("*").alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    reputation = compute_host_reputation(parsed, outcomes, confidence, suffix_list)
    hosts = _with_rules(reputation.select("host", "bad_rate", "bad_rate_bound"), rules)
    scored = lookup(parsed, hosts, ["host"])
    best_rule = array_min(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    fallback_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    classified = scored.withColumn("fitting", best_rule).withColumns(
        {
            "rule": col("fitting.rule"),
            "verdict": coalesce("fitting.verdict", fallback_verdict),
        }
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def _compute_posterior(group_counts: DataFrame) -> DataFrame:
    """Compute each group's posterior, fitting the prior strength by the method of moments.

    For n pages, the variance of the bad page count is n p (1 - p) (1 + (n - 1) / (strength + 1)).
    Groups are weighted equally so that one very large host does not dominate the fitted strength.
    """
    pages = col("pages")
    bad = col("bad")
    prior = col("prior")
    dispersion = (F.pow(bad - pages * prior, 2) / (pages * prior * (1 - prior)) - 1) / (
        pages - 1
    )
    correlation = group_counts.filter(pages > 1).agg(avg(dispersion)).first()[0]
    min_strength, max_strength = PRIOR_PAGES
    strength = (
        min_strength
        if correlation is None
        else 1 / max(correlation, 1 / max_strength) - 1
    )
    strength = max(min_strength, strength)
    alpha = strength * prior + bad
    beta = strength * (1 - prior) + pages - bad
    # Clamp so the rate cannot round to 0 or 1: the next level divides by it and its complement.
    rate = least(greatest(alpha / (alpha + beta), lit(1e-9)), lit(1 - 1e-9))
    return group_counts.withColumns({"alpha": alpha, "beta": beta, "bad_rate": rate})


def _with_rules(hosts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``rules`` for each host and its parent domains.

    Among matching rules, the one with the lowest ``precedence`` value applies.
    """
    ranked = sorted(rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block"))
    table = pa.table(
        {
            "precedence": pa.array(range(len(ranked)), pa.int64()),
            "parent": pa.array([rule.host for rule in ranked], pa.string()),
            "path": pa.array([rule.path for rule in ranked], pa.string()),
            "verdict": pa.array([rule.verdict for rule in ranked], pa.string()),
        }
    )
    fields = struct(
        "precedence", "path", concat("parent", "path").alias("rule"), "verdict"
    )
    rules_df = hosts.sparkSession.createDataFrame(table).select(
        "parent", fields.alias("rule")
    )
    max_dots = max((rule.host.count(".") for rule in ranked), default=0)
    parents = [substring_index("host", ".", -dots - 1) for dots in range(max_dots + 1)]
    host_parents = hosts.select(
        "host", explode(array_distinct(array(*parents))).alias("parent")
    )
    rules_by_host = lookup(host_parents, rules_df, ["parent"]).groupBy("host")
    return stored(
        lookup(
            hosts,
            rules_by_host.agg(collect_list("rule").alias("rules")),
            ["host"],
            "left",
        )
    )
