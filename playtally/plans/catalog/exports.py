"""Catalog exports for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array

from playtally.defaults import DIMENSIONS
from playtally.operators.joins import adaptive_join, salted_join
from playtally.plans.recommend.sampling import index_songs_by_category
from playtally.sources.csv_files import read_files_with_header, write_csv
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables


def _get_valid_songs(songs: DataFrame, terms: DataFrame) -> DataFrame:
    for dimension in DIMENSIONS:
        valid_terms = terms.filter(col("dimension") == dimension)
        labels = valid_terms.select(col("term").alias(dimension))
        songs = salted_join(songs, labels, dimension, "left_semi")
    return songs


def songs_by_bucket(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the song count and sorted song ids for each valid (genre, mood) bucket.

    Each bucket's ids are collected into one array by a single task, and Spark limits that array to
    about 100 million ids. ``bucket_places`` has no such limit.
    """
    song_ids = sort_array(collect_list("song_id")).alias("song_ids")
    buckets = _get_valid_songs(songs, terms).groupBy(*DIMENSIONS)
    return buckets.agg(count("*").alias("song_count"), song_ids)


def bucket_places(songs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``songs_by_bucket`` as one row per song, with its 1-based ``place`` in the bucket."""
    indexed_songs = index_songs_by_category(_get_valid_songs(songs, terms))
    buckets = indexed_songs.groupBy(*DIMENSIONS).agg(
        count("*").alias("song_count"), F.min("position").alias("first")
    )
    return adaptive_join(indexed_songs, buckets, DIMENSIONS).selectExpr(
        *DIMENSIONS, "song_count", "position - first + 1 AS place", "song_id"
    )


def catalog_buckets(
    spark: SparkSession, data: InputPaths, *, row_per_song: bool = False
) -> DataFrame:
    """Index the catalog by genre and mood.

    Use ``row_per_song`` for large catalogs to avoid collecting a whole bucket in one task.
    """
    tables = Tables(spark, data)
    return (bucket_places if row_per_song else songs_by_bucket)(
        tables.songs, tables.terms
    )


def csv_export_catalog(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    single_file: bool = False
) -> DataFrame:
    """Export the catalog as CSV with a header and read it back as downstream jobs would.

    All values round-trip except empty strings, which are read back as null.
    """
    songs = Tables(spark, data).songs
    output = output or new_scratch_path(spark)
    write_csv(songs, output, single_file)
    return read_files_with_header(spark.read, output, songs.schema)
