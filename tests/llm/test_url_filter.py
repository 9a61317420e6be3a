"""Tests for Bloom filter cascade membership and URL rule matching. All URLs are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shopstrata.llm.bloom_cascade import build_cascade, fingerprint
from shopstrata.llm.queries import URL_RULES
from shopstrata.llm.url_filter import classify_urls
from tests.llm.samples import make_df, collect_sorted, with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id bigint, url string"


def get_url_verdicts(
    spark, urls: list[str | None], rules: list[tuple], **options
) -> list[tuple]:
    pages = with_conflicting_columns(
        make_df(spark, list(enumerate(urls)), PAGES_SCHEMA), "host", "rule", "key"
    )
    verdicts = classify_urls(pages, make_df(spark, rules, RULES_SCHEMA), **options)
    assert "Join" not in verdicts._jdf.queryExecution().executedPlan().toString()
    return collect_sorted(verdicts, "host", "path", "rule", "verdict", key="page_id")


def test_cascade_is_exact_over_universe_despite_per_level_false_positives(spark):
    key = fingerprint(col("id").cast("string"))
    members = spark.range(0, 60_000, 20).select(key)
    universe = spark.range(50_000).select(key)
    cascade = build_cascade(members, universe, first_probes=4)
    keys = pa.array([hashlib.sha256(b"%d" % n).digest()[:16] for n in range(50_000)])
    assert cascade.lists(keys).tolist() == [n % 20 == 0 for n in range(50_000)]
    assert len(cascade.levels) > 3
    assert cascade.size < 2 * 3000


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    expected = {
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "h://M.Example.COM/en/?q": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "h://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "h://myexample.com/en/#x": ("myexample.com", "/en/", "com/", "allow"),
        "h://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "h://example.com?to=h://x.net/es/": ("example.com", "", None, "allow"),
        "h://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
        "h://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        f"h://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        get_url_verdicts(spark, [*expected] * 2, URL_RULES) == [*expected.values()] * 2
    )


def test_handles_tied_conflicting_and_incomplete_rules(spark):
    rules = [
        ("allow", "a.example", "/"),
        ("block", "example", "/xy"),
        ("allow", "B.example", None),
        ("block", "b.example", ""),
        ("allow", "c.example", "docs"),
        ("allow", None, "/"),
        (None, "d.example", "/"),
    ]
    urls = [
        "h://a.example/xy",
        "h://b.example",
        "h://c.example/docs/1",
        "h://d.example/",
    ]
    assert [
        row[2:] for row in get_url_verdicts(spark, urls, rules, default="block")
    ] == [
        ("a.example/", "allow"),
        ("b.example", "block"),
        ("c.example/docs", "allow"),
        (None, "block"),
    ]


def test_accepts_empty_inputs_and_rejects_unknown_verdict(spark):
    assert get_url_verdicts(spark, ["h://a/b"], []) == [("a", "/b", None, "allow")]
    assert get_url_verdicts(spark, [], URL_RULES) == []
    with pytest.raises(ValueError, match="verdict"):
        get_url_verdicts(spark, [], [("maybe", "example", "/")])
