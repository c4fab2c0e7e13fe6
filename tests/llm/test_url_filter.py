"""Test trie-based URL matching against a linear scan of the rules. All hosts are synthetic."""

import random

import pytest

from tests.llm.corpus import assert_equals_sql, assert_preserves_extra_columns, table
from vitalmatch.llm.queries import URL_RULES, url_verdicts
from vitalmatch.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules


def make_pages_df(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


@pytest.mark.parametrize("max_rules", [60, 25], ids=["one trie", "three tries"])
def test_applies_longest_matching_rule(spark, max_rules):
    rng = random.Random(11)

    def make_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(
            rng.choices(["x", "y", "/"], k=rng.randint(0, max_length))
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *make_host_and_path(3)) for _ in range(60)
    ]
    urls = ["https://{}{}".format(*make_host_and_path(6)) for _ in range(600)]
    rows = apply_url_rules(
        make_pages_df(spark, urls), iter(rules), BLOCK, max_rules=max_rules
    ).collect()
    assert len(rows) == len(urls)
    for row in rows:
        matching_rules = [
            (len(host + path), len(host), verdict == BLOCK, host + path, verdict)
            for verdict, host, path in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(matching_rules, default=(None, BLOCK))[
            -2:
        ]


@pytest.mark.parametrize("max_rules", [4, 1], ids=["one trie", "four tries"])
def test_handles_edge_case_urls(spark, max_rules):
    deep_path = "/en/" + "x/" * 100_000
    expected = {
        None: ("", "", None, ALLOW),
        "example.net/a": ("", "", None, ALLOW),
        "HTTP://É.Example.NET/en/A?x=/y#z": (
            "É.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, ALLOW),
        "http://example.com?to=http://a.net/": ("example.com", "", None, ALLOW),
        "http://example.net": ("example.net", "", None, BLOCK),
        "http://me@example.net.:80/a": ("me@example.net.:80", "/a", None, BLOCK),
        f"http://example.net{deep_path}": (
            "example.net",
            deep_path,
            "example.net/en/",
            ALLOW,
        ),
    }
    result = apply_url_rules(
        make_pages_df(spark, expected), URL_RULES, max_rules=max_rules
    )
    actual = {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result.collect()
    }
    assert actual == expected
    assert_preserves_extra_columns(result)


def test_handles_empty_pages_and_rules(spark):
    assert apply_url_rules(make_pages_df(spark, []), []).isEmpty()
    assert apply_url_rules(make_pages_df(spark, []), URL_RULES, max_rules=3).isEmpty()


@pytest.mark.parametrize("max_rules", [5, 4], ids=["first trie", "later trie"])
def test_rejects_unknown_verdict(spark, max_rules):
    with pytest.raises(ValueError, match="not deny"):
        apply_url_rules(
            make_pages_df(spark, []),
            [*URL_RULES, Rule("deny", "net")],
            max_rules=max_rules,
        )


def test_job_matches_reference_sql(spark, sample):
    assert_equals_sql(spark, url_verdicts, sample)
