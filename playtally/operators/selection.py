"""Threshold filtering with a top-k fallback when too few rows pass."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, lit

from playtally.operators.joins import adaptive_join
from playtally.operators.ranking import SortOrder, get_top_k_per_group, get_top_k

log = logging.getLogger(__name__)


def filter_or_top_k(
    df: DataFrame, passes: Column, order: SortOrder, min_rows: int, k: int
) -> DataFrame:
    """Filter by ``passes``, or return the top ``k`` by ``order`` if fewer than ``min_rows`` pass.

    ``df`` is read twice and should be materialized.
    """
    passing_df = df.filter(passes)
    if len(passing_df.take(min_rows)) == min_rows:
        return passing_df
    log.info(
        "Fallback: fewer than %d rows pass the threshold, taking the top %d",
        min_rows,
        k,
    )
    return get_top_k(df, order, k)


def filter_or_top_k_per_group(
    df: DataFrame, key: str, passes: Column, order: SortOrder, min_rows: int, k: int
) -> DataFrame:
    """Apply ``filter_or_top_k`` logic per non-null ``key``, adding a ``fallback`` flag to every row.

    ``order`` must put passing rows first. A group's top rows then determine whether enough pass,
    so no group has to be counted or sorted in one task. ``df`` should be materialized.
    """
    top_df = get_top_k_per_group(df, [key], order, max(k, min_rows), rank="_place")
    needs_fallback = count_if(passes).over(Window.partitionBy(key)) < min_rows
    fallback_df = top_df.withColumn("fallback", needs_fallback).filter("fallback")
    fallback_keys = fallback_df.filter("_place = 1").select(key)
    passing_df = adaptive_join(df.filter(passes), fallback_keys, key, "left_anti")
    return passing_df.withColumn("fallback", lit(False)).unionByName(
        fallback_df.filter(col("_place") <= k).drop("_place")
    )
