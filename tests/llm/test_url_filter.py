"""Test URL rules and blocklists. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import format_string

from tallyworks.llm.bloom import BlockedBloom
from tallyworks.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonical_url,
    classify_urls,
)
from tests.support import bag, make_df, largest_task_share, get_executed_plan

RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]


def make_urls_df(spark, *urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_takes_precedence_with_blocklist_fallback(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
            False,
        ),
        "http://example.net/EN/a#b": ("example.net", "/EN/a", "net/", BLOCK, False),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK, False),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW, False),
        "http://example.com/de": ("example.com", "/de", None, ALLOW, False),
        "http://ÉX.org/a://b.net/\nc": ("Éx.org", "/a://b.net/\nc", None, ALLOW, False),
        "https://www.bad.org:443/page/?utm_source=a#top": (
            "www.bad.org:443",
            "/page/",
            None,
            BLOCK,
            True,
        ),
        "https://bad.org/page?id=2": ("bad.org", "/page", None, ALLOW, False),
        "https://example.net/en/listed": (
            "example.net",
            "/en/listed",
            "example.net/en/",
            ALLOW,
            True,
        ),
        "example.net/x": ("", "", None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
        "http://a.net/"
        + "x" * 200_000: ("a.net", "/" + "x" * 200_000, "net/", BLOCK, False),
    }
    blocklist_df = make_urls_df(
        spark,
        "http://bad.org/page",
        "http://BAD.org/page/",
        "http://example.net/en/listed",
        None,
        "",
    )
    classified_df = classify_urls(
        make_urls_df(spark, *expected, *expected), blocklist_df, RULES
    )
    actual_df = classified_df.select("url", "host", "path", "rule", "verdict", "listed")
    assert bag(actual_df) == bag(
        [(url, *outcome) for url, outcome in expected.items()] * 2
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    variants_df = make_urls_df(
        spark,
        "http://me@WWW.a.org.:80/p/?b=2&gclid=9&a=1#x",
        "https://a.org/p?a=1&&b=2",
    )
    assert bag(variants_df.select(canonical_url("url"))) == [("a.org/p?a=1&b=2",)] * 2


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages_df = spark.range(6000).select(
        "id", format_string("http://a.org/%d", "id").alias("url")
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 3 = 0"), most_filter_bytes=64
    )
    assert sorted(
        row.id for row in classified_df.filter("verdict = 'block'").collect()
    ) == list(range(0, 6000, 3))
    assert "ShuffledHashJoin" in get_executed_plan(
        classified_df
    ) and "Python" not in get_executed_plan(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, absent_df = BlockedBloom.of(spark.range(20_000), "id").split(
        spark.range(120_000), "id"
    )
    assert absent_df.filter("id < 20000").isEmpty()
    assert 20_000 <= candidates_df.count() == 120_000 - absent_df.count() < 20_300


def test_skewed_blocklisted_url_is_distributed_across_tasks(spark):
    pages_df = spark.range(30_000).selectExpr(
        "id", "concat('http://a.org/', if(id % 3 = 0, 0, id)) AS url"
    )
    assert largest_task_share(classify_urls(pages_df, pages_df)) < 0.3


def test_handles_empty_input_and_column_collisions(spark):
    assert classify_urls(
        make_urls_df(spark), make_urls_df(spark, "http://a.org/")
    ).isEmpty()
    pages_df = make_df(
        spark,
        "url string, host int, row int, block int, _salt int",
        [("http://a.org/", 1, 2, 3, None)],
    )
    assert classify_urls(pages_df, make_urls_df(spark)).first()[:8] == (
        "http://a.org/",
        2,
        3,
        None,
        "a.org",
        "/",
        None,
        ALLOW,
    )


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "net")
