"""Song embeddings for radio and similarity search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, transform, when

from playtally.models.factorization import Settings, factorize, interactions
from playtally.models.vectors import dot
from playtally.operators.joins import join_results_to_catalog
from playtally.sources.tables import InputPaths, Tables


def train_song_embeddings(
    logs: DataFrame, songs: DataFrame, size: int = 32, min_listeners: int = 5
) -> DataFrame:
    """Return a unit-length embedding for each catalog song with at least ``min_listeners``.

    Songs with similar audiences get similar embeddings. Training uses the full play log and nothing
    else; genre is joined afterwards for evaluation.
    """
    song_factors = factorize(interactions(logs), Settings(rank=size)).songs
    norm = col("length")
    # Zero vectors can't be normalized, so fall back to a unit vector with equal components.
    vector = transform(
        "traits", lambda value: when(norm > 0, value / norm).otherwise(size**-0.5)
    )
    eligible_songs = song_factors.filter(col("listeners") >= min_listeners)
    return (
        join_results_to_catalog(eligible_songs, songs, "genre", how="inner")
        .withColumn("length", sqrt(dot("traits", "traits")))
        .select(
            "song_id", "genre", "listeners", vector.cast("array<float>").alias("vector")
        )
    )


def song_vectors(
    spark: SparkSession, data: InputPaths, *, size: int = 32, min_listeners: int = 5
) -> DataFrame:
    """Train song embeddings from plays alone, so songs with shared listeners get similar vectors."""
    tables = Tables(spark, data)
    return train_song_embeddings(tables.logs, tables.songs, size, min_listeners)
