"""Hot key detection and salting for skewed data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, xxhash64

from playtally.defaults import SEED
from playtally.session import estimate_partitions_by_size, get_shuffle_partitions

SAMPLE_FRACTION = 0.01

# A key with fewer rows than this fits easily in one task, regardless of its share of the data.
MIN_HOT_ROWS = 20_000


class HotKeySplit(NamedTuple):
    """Rows split into non-hot keys (``light``) and hot keys (``hot``, ``None`` if there are none)."""

    light: DataFrame
    hot: DataFrame | None


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``rows``, or ``None`` if there are none.

    A key is hot if it alone would fill half a shuffle partition, so there are at most twice as many
    hot keys as partitions. They are detected by sampling the key columns, so ``rows`` should be
    cheap to read. Sampling only affects how rows are routed, never the results.
    """
    key_hash = xxhash64(*keys)
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    sample_metrics = Observation()
    top_keys = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, SEED)
        .groupBy(key_hash.alias("key"))
        .count()
        .observe(sample_metrics, F.sum("count").alias("rows"))
        .orderBy(desc("count"))
        .limit(max_hot_keys)
        .collect()
    )
    threshold = max(
        (sample_metrics.get["rows"] or 0) / max_hot_keys, MIN_HOT_ROWS * SAMPLE_FRACTION
    )
    hot_hashes = [row["key"] for row in top_keys if row["count"] >= threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def split_hot_keys(rows: DataFrame, key: str) -> HotKeySplit:
    """Split rows into non-hot and hot keys, so only hot keys incur the cost of skew handling."""
    is_hot = build_hot_key_condition(rows, [key])
    return (
        HotKeySplit(rows, None)
        if is_hot is None
        else HotKeySplit(rows.filter(~is_hot), rows.filter(is_hot))
    )


def get_salted_partition_keys(
    source: DataFrame, key: str, salt_col: str
) -> list[Column | str]:
    """Return partition keys that co-locate rows by ``key``, salting hot keys with ``salt_col``."""
    is_hot = build_hot_key_condition(source, [key])
    return [key] if is_hot is None else [key, when(is_hot, col(salt_col))]


def repartition_with_salt(
    rows: DataFrame, key: str, salt_col: str, source: DataFrame
) -> DataFrame:
    """Repartition by ``key`` into partitions of bounded size, salting hot keys with ``salt_col``.

    Sizes and hot keys are estimated from ``source``, the stored data that ``rows`` is derived from.
    """
    return rows.repartition(
        estimate_partitions_by_size(source),
        *get_salted_partition_keys(source, key, salt_col),
    )
