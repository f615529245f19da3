"""Tests for URL rules and host reputation. All URLs and pages are synthetic."""

import numpy as np
import pytest

from eventlake.llm import plans, public_suffixes
from eventlake.llm.url_reputation import (
    UrlRule,
    label_pages_by_content,
    compute_host_reputation,
    classify_urls,
)
from eventlake.llm.url_reputation_sql import RULE_VERDICTS
from tests.comparing import in_order, query, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_df,
    with_colliding_columns,
)


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"https://{host}/{page}", page < bad_count)
        for host, (page_count, bad_count) in host_counts.items()
        for page in range(page_count)
    ]
    return make_df(spark, rows, "url string, bad boolean")


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.NET/en/1?x=/y#z",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://É.org/fr/\n#://b.net/", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "http://a.net/" + "x" * 1_000_000,
            "a.net",
            "/" + "x" * 1_000_000,
            "net/",
            "block",
        ),
        *[(None, "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
    ]
    pages_df = with_colliding_columns(
        make_urls_df(spark, [row[0] for row in expected]), "host", "verdict"
    )
    classified_df = classify_urls(
        pages_df, make_outcomes_df(spark, {}), plans.URL_RULES
    )
    assert_colliding_columns_preserved(classified_df)
    assert collect_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == in_order(expected)


def test_large_rule_list_is_applied_and_block_wins_ties(spark):
    rules = [UrlRule("block", f"site{i}.test") for i in range(100_000)]
    rules += [UrlRule("allow", "site7.test"), UrlRule("allow", "www.site8.test", "/ok")]
    expected = [
        ("http://a.b.site7.test/", "site7.test/", "block"),
        ("http://www.site8.test/ok/1", "www.site8.test/ok", "allow"),
        ("http://www.site8.test/no", "site8.test/", "block"),
        ("http://site100000.test/", None, "allow"),
    ]
    classified_df = classify_urls(
        make_urls_df(spark, [row[0] for row in expected]),
        make_outcomes_df(spark, {}),
        rules,
    )
    assert collect_rows(classified_df, "url", "rule", "verdict") == in_order(expected)


def test_host_rates_shrink_towards_domain_prior_and_unseen_hosts_inherit_it(spark):
    host_counts = {f"h{n}.good{n % 5}.test": (40, n % 4) for n in range(20)}
    host_counts |= {f"h{n}.farm.co.uk": (30, 28) for n in range(4)} | {
        "a.fine.co.uk": (50, 1)
    }
    host_counts |= {"unlucky.good0.test": (2, 2), "hacked.good1.test": (400, 390)}
    expected = {
        "unlucky.good0.test": "allow",
        "hacked.good1.test": "block",
        "h1.good1.test": "allow",
        "h0.farm.co.uk": "block",
        "h1.farm.co.uk": "allow",
        "b.fine.co.uk": "allow",
        "never-seen.example": "allow",
    }
    pages_df = make_urls_df(
        spark, [f"http://{host}/" for host in (*expected, "user@new.farm.co.uk:80")]
    )
    classified_df = classify_urls(
        pages_df,
        make_outcomes_df(spark, host_counts),
        [UrlRule("allow", "h1.farm.co.uk")],
    )
    by_host = {row.host: row for row in classified_df.collect()}
    assert {host: by_host[host].verdict for host in expected} == expected
    assert (
        by_host["user@new.farm.co.uk:80"].bad_rate
        > 0.8
        > 0.1
        > by_host["b.fine.co.uk"].bad_rate
    )


def test_fitted_prior_reduces_mse_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{n}.site.test": rate for n, rate in enumerate(rng.beta(6, 14, 600))
    }
    host_counts = {
        host: (12, int(rng.binomial(12, rate))) for host, rate in true_rates.items()
    }
    rows = compute_host_reputation(
        make_df(spark, [], "host string"), make_outcomes_df(spark, host_counts)
    ).collect()
    posterior_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in rows]
    )
    raw_mse = np.mean(
        [(row.bad / row.pages - true_rates[row.host]) ** 2 for row in rows]
    )
    assert posterior_mse < 0.5 * raw_mse
    assert np.mean(
        [true_rates[row.host] > row.bad_rate_bound for row in rows]
    ) == pytest.approx(0.95, abs=0.04)


def test_posterior_matches_numpy_reference(spark):
    rng = np.random.default_rng(1)
    hosts = [f"h{n}.d{n % 9}.{('com', 'org', 'de')[n % 3]}" for n in range(45)]
    host_counts = {
        host: (n % 14, int(rng.binomial(n % 14, n % 9 / 10)))
        for n, host in enumerate(hosts)
    }
    page_counts, bad_counts = np.sum(list(host_counts.values()), axis=0)
    rates = {"": (bad_counts + 1) / (page_counts + 2)}
    for labels_to_drop in (2, 1, 0):
        level_counts = {}
        for host, counts in host_counts.items():
            suffix = host.split(".", labels_to_drop)[-1]
            level_counts[suffix] = np.add(level_counts.get(suffix, 0), counts)
        priors = np.array([rates[suffix.partition(".")[2]] for suffix in level_counts])
        page_counts, bad_counts = np.transpose(list(level_counts.values()))
        n, k, p = (
            values[page_counts > 1] for values in (page_counts, bad_counts, priors)
        )
        correlation = np.mean(((k - n * p) ** 2 / (n * p * (1 - p)) - 1) / (n - 1))
        prior_strength = max(2, 1 / max(correlation, 1e-3) - 1)
        rates = dict(
            zip(
                level_counts,
                (prior_strength * priors + bad_counts) / (prior_strength + page_counts),
            )
        )
    hosts_df = make_df(spark, [(host,) for host in hosts], "host string")
    actual = collect_rows(
        compute_host_reputation(hosts_df, make_outcomes_df(spark, host_counts)),
        "host",
        "bad_rate",
    )
    assert dict(actual) == pytest.approx(rates)


def test_domains_follow_plain_wildcard_and_exception_rules(spark):
    expected = [
        ("a.shop.co.il", "shop.co.il", "co.il"),
        ("a.b.any.ck", "b.any.ck", "any.ck"),
        ("a.www.ck", "www.ck", "ck"),
        ("me@a.b.unlisted.:80", "b.unlisted", "unlisted"),
        ("a.b.xn--55qx5d.cn", "b.xn--55qx5d.cn", "xn--55qx5d.cn"),
        ("co.uk", "co.uk", "co.uk"),
        ("192.0.2.1", "192.0.2.1", ""),
        ("", "", ""),
    ]
    hosts_df = make_df(spark, [row[:1] for row in expected], "host string")
    result = public_suffixes.with_domains(
        hosts_df, public_suffixes.load_bundled_suffix_list(spark)
    )
    assert collect_rows(result) == in_order(expected)
    custom_list_result = public_suffixes.with_domains(
        hosts_df, "// a comment\n\nshop.co.il"
    )
    assert ("a.shop.co.il", "a.shop.co.il", "shop.co.il") in collect_rows(
        custom_list_result
    )


def test_pages_are_labelled_by_their_visible_text(spark):
    expected = [
        (
            "<p>A plain page about gardens.</p><script>casino('</p>')</script><!-- xxx -->",
            False,
        ),
        ("<p>Visit our Casino &amp; win.</p>", True),
        ("<p>EVERYTHING IS VERY LOUD HERE</p>", True),
        ("<p>odd### marks$$$ all%%% over***</p>", True),
        ("<p>" + "again " * 200_000, True),
        ("<html></html>", None),
        (None, None),
    ]
    pages_df = make_df(
        spark, [(html, html) for html, _ in expected], "url string, html string"
    )
    assert collect_rows(label_pages_by_content(pages_df)) == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_urls_df(spark, []), make_outcomes_df(spark, {})).isEmpty()


def test_plan_rule_verdicts_match_sql_reference(spark, data_root):
    sample_dir = data_root / "sf0.1"
    classified_df = plans.url_verdicts(spark, str(sample_dir))
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert collect_rows(rule_verdicts_df.toDF(*"abcde")) == collect_rows(
        query(sample_dir, RULE_VERDICTS)
    )
