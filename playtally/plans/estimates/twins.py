"""Find accounts with near-identical song sets, e.g. shared tastes, retail chains or bot farms."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.compact import compact_sums
from playtally.operators.minhash import find_similar_sets
from playtally.operators.skew import get_salted_partition_keys
from playtally.session import estimate_partitions_by_size
from playtally.sources.scratch import materialize
from playtally.sources.tables import InputPaths, Tables


def find_similar_listeners(
    logs: DataFrame, min_similarity: float = 0.5, min_shared: int = 5
) -> DataFrame:
    """Find user pairs with similar song sets. Each MinHash candidate pair is verified exactly."""
    plays = logs.selectExpr("user_id AS owner", "song_id AS element").dropna()
    partition_keys = get_salted_partition_keys(plays, "owner", "element")
    user_songs = materialize(
        compact_sums(plays, partition_keys, estimate_partitions_by_size(plays))
    )
    pairs = find_similar_sets(user_songs, min_similarity, min_shared)
    return pairs.toDF("user_a", "user_b", "shared_songs", "similarity")


def approx_similar_listeners(
    spark: SparkSession,
    data: InputPaths,
    *,
    min_similarity: float = 0.5,
    min_shared: int = 5
) -> DataFrame:
    """Find pairs of accounts that have played nearly the same songs."""
    return find_similar_listeners(Tables(spark, data).logs, min_similarity, min_shared)
