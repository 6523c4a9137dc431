"""Tests for URL rule matching, using handwritten cases and a brute-force reference."""

import random
from fnmatch import fnmatchcase

import pytest

from annals.llm.url_filter import index_rules, apply_url_rules
from tests.llm.support import (
    assert_helper_columns_unchanged,
    assert_no_slow_operators,
    with_helper_columns,
)
from tests.support import bag, make_df

RULES = [
    ("org/", "allow"),
    ("example.org/en/1", "block"),
    ("example.org/en/1", "block"),
    ("Ads.*.net", "block"),
    ("a.net/x", "allow"),
    ("net/x+y", "block"),
    (None, "block"),
    ("com/", None),
]


def make_urls(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url STRING")


def make_rules(spark, rows):
    return make_df(spark, rows, "rule STRING, verdict STRING")


@pytest.mark.usefixtures("any_size")
def test_matches_hosts_and_paths_with_ties_and_edge_cases(spark):
    long_path = "/en/1" + "/more" * 50_000
    expected = [
        (
            "http://M.Example.ORG/en/17?x",
            "m.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/en/1#a/b", "notexample.org", "/en/1", "org/", "allow"),
        (
            "http://example.org" + long_path,
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
        ("http://example.org?/en/1", "example.org", "", None, "allow"),
        ("http://example.org:80/en/1", "example.org:80", "/en/1", None, "allow"),
        ("a://Ä\n.ORG/\n?b://c", "Ä\n.org", "/\n", "org/", "allow"),
        ("http://x.com/y.org/", "x.com", "/y.org/", None, "allow"),
        ("ftp://eu.ads.shop.net", "eu.ads.shop.net", "", "Ads.*.net", "block"),
        ("ftp://ads.shop.network", "ads.shop.network", "", None, "allow"),
        ("http://a.net/x+y", "a.net", "/x+y", "net/x+y", "block"),
        ("example.org/en/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow"), ("://org/", "org", "/", "org/", "allow")] * 20,
    ]
    urls_df = with_helper_columns(make_urls(spark, [row[0] for row in expected]))
    result_df = apply_url_rules(
        urls_df.withColumn("host", urls_df.key), make_rules(spark, RULES)
    )
    actual = result_df.collect()
    assert bag((r.url, r.host, r.path, r.rule, r.verdict) for r in actual) == bag(
        expected
    )
    assert_helper_columns_unchanged(actual)
    assert_no_slow_operators(result_df)


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(4)

    def random_text(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    verdict_by_rule = {
        f"{random_text(['a', 'b', '.', '*'], 4)}/{random_text(['a', 'b', '/', '*', ''], 3)}": verdict
        for verdict in ("allow", "block") * 20
    }
    addresses = [
        (random_text("ab.", 6), "/" + random_text("ab/", 5)) for _ in range(400)
    ]

    def find_best_rule(host, path):
        def matches_url(rule):
            rule_host, _, rule_path = rule.partition("/")
            return fnmatchcase(f".{host}", f"*.{rule_host}") and fnmatchcase(
                path, f"/{rule_path}*"
            )

        matching_rules = filter(matches_url, verdict_by_rule)
        return min(
            matching_rules,
            key=lambda r: (-len(r), verdict_by_rule[r] != "block", r),
            default=None,
        )

    urls_df = make_urls(spark, [f"http://{host}{path}" for host, path in addresses])
    result_df = apply_url_rules(urls_df, make_rules(spark, verdict_by_rule.items()))
    assert bag(result_df.select("host", "path", "rule")) == bag(
        (*a, find_best_rule(*a)) for a in addresses
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = make_df(
        spark, [("example",)] * 9 + [("org",)] * 5 + [("en",)] * 2, "token STRING"
    )
    rules_df = make_rules(
        spark, [(r, "block") for r in ("example.org/en/1", "*bet*/", "example.org")]
    )
    assert dict(index_rules(rules_df, tokens_df).select("rule", "token").collect()) == {
        "example.org/en/1": "en",
        "*bet*/": "",
        "example.org": "org",
    }


def test_handles_empty_inputs(spark):
    assert (
        apply_url_rules(make_urls(spark, []), make_rules(spark, RULES)).collect() == []
    )
    result_df = apply_url_rules(
        make_urls(spark, ["http://a.org/"]), make_rules(spark, []), default="block"
    )
    assert result_df.select("rule", "verdict").collect() == [(None, "block")]
