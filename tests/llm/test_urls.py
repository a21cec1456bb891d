"""Test URL verdicts against reference SQL, and Bloom cascade exactness. All URLs are synthetic."""

import duckdb
import pytest
from pyspark.sql.functions import col, expr

from playtally import cli
from playtally.llm.__main__ import build_parser
from playtally.llm.bloom_cascade import build_cascade, cascade_contains
from playtally.llm.queries import url_verdicts
from playtally.llm.urls import filter_urls, create_rule_table
from playtally.plain_sql import get_reference_sql
from tests.llm.support import (
    assert_single_native_scan,
    get_query_plan,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

EXPECTED_VERDICTS = {
    "https://WWW.Example.NET/en/a?x=/de/": ("example.net/en/", "allow"),
    "https://example.net/EN/": ("net/", "block"),
    "https://notexample.net/en/": ("net/", "block"),
    "https://example.net": (None, "allow"),
    "https://example.net:80/": (None, "allow"),
    "https://example.com/de/#top": ("example.com/de/", "block"),
    "https://example.com/de": (None, "allow"),
    "https://example.com?u=http://a.net/": (None, "allow"),
    "x://org/fr/" + "long/" * 20_000: ("org/fr/", "allow"),
    "https://casino.example.org/fr/": ("org/fr/", "allow"),
    "https://top-casino9.example.org/": (None, "block"),
    "https://roads.example.org/casino": (None, "allow"),
    "https://É.\u212a.internet/\n": (None, "allow"),
    "example.net/": (None, "allow"),
    ":///": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def make_pages_df(spark, urls):
    return make_df(spark, "page_id bigint, url string", [(None, url) for url in urls])


def test_returns_expected_verdicts_in_single_scan(spark):
    verdicts_df = filter_urls(
        with_conflicting_columns(make_pages_df(spark, EXPECTED_VERDICTS)),
        create_rule_table(spark),
    )
    expected = [(url, *outcome, "extra") for url, outcome in EXPECTED_VERDICTS.items()]
    assert_same_rows(
        collect_sorted_rows(verdicts_df, "url", "rule", "verdict", "key"), expected
    )
    assert_single_native_scan(verdicts_df)
    assert "from_json" not in get_query_plan(
        verdicts_df
    ) and "split(" not in get_query_plan(verdicts_df)


@pytest.mark.parametrize(
    "urls", [None, [*EXPECTED_VERDICTS] * 2, []], ids=["sample", "odd", "empty"]
)
def test_verdicts_match_reference_sql(spark, sample, tmp_path, urls):
    data_dir = (
        sample
        if urls is None
        else stored(make_pages_df(spark, urls), tmp_path, "pages")
    )
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
    expected = connection.sql(get_reference_sql(url_verdicts))
    result_df = url_verdicts(spark, data_dir)
    assert result_df.columns == list(expected.columns)
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def test_cli_writes_verdicts(spark, tmp_path):
    data_dir = stored(make_pages_df(spark, ["x://a.net/"]), tmp_path, "pages")
    output_dir = f"{tmp_path}/out"
    argv = ["url_verdicts", "--data", data_dir, "--output", output_dir]
    cli.run(spark, build_parser().parse_args(argv))
    assert collect_sorted_rows(spark.read.parquet(output_dir), "verdict") == [
        ("block",)
    ]


def test_handles_tied_and_incomplete_rules(spark):
    rules = [("allow", "A.org", "/"), ("block", "org", "/xy"), ("block", None, "/")]
    rules += [("allow", "b.com", None), ("block", "b.com", ""), (None, "c.com", "/")]
    rules_df = make_df(spark, "verdict string, host string, path string", rules)
    verdicts_df = filter_urls(
        make_pages_df(spark, ["x://a.org/xy", "x://b.com", "x://c.com/"]), rules_df, []
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [
        ("a.org/", "allow"),
        ("b.com", "block"),
        (None, "allow"),
    ]


def test_allows_by_default_and_rejects_invalid_rule(spark):
    pages_df = make_pages_df(spark, ["x://a.net/"])
    assert collect_sorted_rows(
        filter_urls(pages_df, create_rule_table(spark, []), []), "verdict"
    ) == [("allow",)]
    with pytest.raises(ValueError, match="neither"):
        filter_urls(pages_df, create_rule_table(spark, [("deny", "net", "/")]))


def test_multilevel_cascade_is_exact_over_its_universe(spark):
    members_df = spark.range(0, 24_000, 7).select(col("id").alias("key"))
    universe_df = spark.range(20_000).select(col("id").alias("key"))
    cascade = build_cascade(members_df, universe_df, error_rate=0.125)
    assert len(cascade) > 3
    assert universe_df.filter(
        cascade_contains(cascade, col("key")) != expr("key % 7 = 0")
    ).isEmpty()
    with pytest.raises(ValueError, match="bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)
