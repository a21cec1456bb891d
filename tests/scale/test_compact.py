"""Test that compact joins and sums match their native Spark equivalents."""

import pytest
from pyspark.sql import functions as F

from playtally.operators import bundles
from playtally.operators.compact import compact_join, compact_sums
from tests.support import make_df, collect_sorted_rows

ROWS = [("hot", n % 5) for n in range(40)] + [
    ("é", 1),
    ("", None),
    (None, 2),
    ("unknown", 3),
] * 2
LOOKUP = [
    ("hot", [1, 2]),
    ("é", []),
    ("é", None),
    ("", [3]),
    (None, [4]),
    ("unused", [5]),
]


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("given", [(ROWS, LOOKUP), (ROWS, []), ([], LOOKUP)])
def test_join_matches_spark_on_skewed_null_and_duplicate_keys(
    spark, as_on_a_cluster, given, how, distinct
):
    df = make_df(spark, "key string, n int", given[0])
    lookup_df = make_df(spark, "key string, list array<int>", given[1])
    expected_df = (df.distinct() if distinct else df).join(lookup_df, "key", how)
    assert collect_sorted_rows(
        compact_join(df, lookup_df, "key", how, distinct)
    ) == collect_sorted_rows(expected_df)


def test_sums_match_spark_across_multiple_buffers(spark, monkeypatch):
    monkeypatch.setattr(bundles, "_BUFFER_BYTES", 1)
    df = spark.range(0, 90_000, 1, 2).selectExpr(
        "nullif(string(id % 70001), '3') AS key", "id"
    )
    expected_df = df.groupBy("key").agg(F.sum("id"))
    assert collect_sorted_rows(
        compact_sums(df, ["key"], 2, ["id"])
    ) == collect_sorted_rows(expected_df)
