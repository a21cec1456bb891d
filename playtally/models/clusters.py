"""Listener segmentation based on genre, mood and time-of-day habits."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from playtally.defaults import DIMENSIONS, SEED
from playtally.functions.plays import in_hour_range
from playtally.models.vectors import distance
from playtally.models.vocabulary import Term, collect_terms
from playtally.operators.joins import salted_join, join_plays_to_catalog
from playtally.session import estimate_partitions_by_rows
from playtally.sources.parquet_files import write_table
from playtally.sources.scratch import (
    new_scratch_path,
    materialize,
    materialize_with_metrics,
)
from playtally.sources.tables import InputPaths, Tables


def build_listener_profiles(
    logs: DataFrame, songs: DataFrame, terms: Sequence[Term]
) -> DataFrame:
    """Build each listener's ``profile``: their share of plays per term, then their night share."""
    conditions = [term.applies() for term in terms] + [in_hour_range()]
    shares = [count_if(condition) / count("*") for condition in conditions]
    return (
        join_plays_to_catalog(logs.dropna(subset="user_id"), songs, *DIMENSIONS)
        .groupBy("user_id")
        .agg(count("*").alias("total_plays"), array(*shares).alias("profile"))
    )


def assign_clusters(
    profiles: DataFrame, clusters: int = 8, seed: int = SEED
) -> DataFrame:
    """Add a k-means ``cluster_id``, or 0 if there aren't the two distinct profiles it requires."""
    has_variation = F.min("profile") != F.max("profile")
    profiles, metrics = materialize_with_metrics(
        profiles, users=count("*"), varied=has_variation
    )
    if not metrics["varied"]:
        return profiles.withColumn("cluster_id", lit(0))
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    # K-means samples initial centroids per partition, so fixed partitioning keeps it reproducible.
    partitioned = features.repartition(
        estimate_partitions_by_rows(profiles.sparkSession, metrics["users"]), "user_id"
    )
    model = KMeans(
        k=clusters, maxIter=30, tol=2e-3, seed=seed, predictionCol="cluster_id"
    ).fit(partitioned.sortWithinPartitions("user_id"))
    return materialize(model.transform(features).drop("features"))


def compute_centroids(members: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Return each cluster's size and mean profile, along with the feature names."""
    feature_names = [f"{term.dimension}:{term.label}" for term in terms] + ["night"]
    means = [avg(col("profile")[i]) for i in range(len(feature_names))]
    return members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"),
        array(*means).alias("mean_profile"),
        lit(feature_names).alias("coordinates"),
    )


def listener_clusters(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    clusters: int = 8,
) -> DataFrame:
    """Cluster listeners by listening habits, and write the ``clusters`` and ``members`` tables."""
    tables = Tables(spark, data)
    output = output or new_scratch_path(spark)
    terms = collect_terms(tables.terms)
    members = assign_clusters(
        build_listener_profiles(tables.logs, tables.songs, terms), clusters
    )
    centroids = write_table(compute_centroids(members, terms), f"{output}/clusters")
    assignments = salted_join(members, centroids, "cluster_id").select(
        "user_id",
        "total_plays",
        "cluster_id",
        distance("profile", "mean_profile").alias("distance"),
    )
    return write_table(assignments, f"{output}/members")
