"""Test URL rules against a reference SQL join, and the Bloom filter cascade against exact set membership."""

import pytest
from pyspark.sql.functions import col

from gleanery.llm.queries import URL_RULES, url_verdicts
from gleanery.llm.queries_sql import URL_VERDICTS_SQL
from gleanery.llm.url_filter import BloomCascade, apply_url_rules, create_rules_df
from tests.llm.corpus import get_sample_dir, add_conflicting_columns
from tests.support import ParquetTables, assert_same_rows, create_df, collect_rows


def judge(spark, rows, rules=URL_RULES, **options):
    pages_df = add_conflicting_columns(
        create_df(spark, "page_id bigint, url string", rows)
    )
    return apply_url_rules(pages_df, create_rules_df(spark, rules), **options)


def test_sample_verdicts_match_sql_without_join_shuffle_or_udf(spark):
    verdicts_df = url_verdicts(spark, get_sample_dir())
    assert_same_rows(verdicts_df, ParquetTables(get_sample_dir()).sql(URL_VERDICTS_SQL))
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Join", "Exchange", "Python"))


def test_multilevel_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(200_000).selectExpr(
        "string(id) AS key", "id % 10 = 0 AS listed"
    )
    cascade = BloomCascade.build(
        universe_df.where("listed").select("key"), universe_df.select("key")
    )
    assert len(cascade.levels) >= 3
    assert universe_df.where(cascade.contains(col("key")) != col("listed")).count() == 0


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://a.planet/": ("a.planet", "/", None, "allow"),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://a.org/fr/?to=http://b.net/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url) for url in cases] * 2
    assert_same_rows(judge(spark, rows), [(None, *cases[url]) for _, url in rows])


def test_breaks_ties_by_longer_host_then_block_action(spark):
    rules = [
        ("block", "b.c", "/xy"),
        ("allow", "A.b.c", "/"),
        ("allow", "d", None),
        ("block", "d", ""),
    ]
    verdicts_df = judge(
        spark,
        [(1, "s://a.b.c/xy"), (2, "s://d"), (3, "s://e/")],
        rules,
        default="block",
    )
    assert [row[3:] for row in sorted(collect_rows(verdicts_df))] == [
        ("a.b.c/", "allow"),
        ("d", "block"),
        (None, "block"),
    ]


def test_blocklist_covers_subdomains_unless_rule_matches(spark):
    blocklist_df = create_df(
        spark, "host string", [("Bad.org",), ("bad.org",), ("a.b.c",)]
    )
    urls = [
        "s://bad.org",
        "s://m.bad.org/en/",
        "s://m.bad.org/fr/",
        "s://notbad.org/",
        "s://b.c/",
        None,
    ]
    verdicts = sorted(
        collect_rows(judge(spark, enumerate(urls), blocklist=blocklist_df))
    )
    assert [row[3:] for row in verdicts] == [(None, "block")] * 2 + [
        ("org/fr/", "allow")
    ] + [(None, "allow")] * 3


def test_handles_empty_pages_and_empty_rules(spark):
    assert judge(spark, []).count() == 0
    assert_same_rows(judge(spark, [(1, "s://a/")], []), [(1, "a", "/", None, "allow")])


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", None, "/"), ("block", "a", "x")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(Exception, match="Malformed rule"):
        judge(spark, [], [rule])
