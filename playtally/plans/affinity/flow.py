"""Analyses of the song-to-song transition graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.defaults import HAPPY, SAD
from playtally.operators.graph import nearest_targets, page_rank
from playtally.operators.ranking import order_by_measure_desc, get_top_k_per_group
from playtally.operators.sequences import count_song_transitions
from playtally.sources.tables import InputPaths, Tables


def rank_next_songs(transitions: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent next songs for each song, with their transition probabilities."""
    top_transitions = get_top_k_per_group(
        transitions,
        ["song_id"],
        order_by_measure_desc("moves", "next_song_id"),
        k,
        "next_rank",
    )
    totals = transitions.groupBy("song_id").agg(F.sum("moves").alias("all_moves"))
    probability = (col("moves") / col("all_moves")).alias("probability")
    return top_transitions.join(totals, "song_id").select(
        "song_id", "next_rank", "next_song_id", "moves", probability
    )


def compute_song_pagerank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each song's PageRank and weighted in-degree from ``count_song_transitions`` output."""
    ranks = page_rank(_to_edges(transitions), iterations, damping)
    return ranks.withColumnsRenamed({"node": "song_id", "weight_in": "moves_in"})


def find_shortest_mood_paths(
    transitions: DataFrame,
    songs: DataFrame,
    source_mood: str = SAD,
    target_mood: str = HAPPY,
    min_moves: int = 2,
) -> DataFrame:
    """Find the shortest path from each ``source_mood`` song to any ``target_mood`` song.

    Paths follow transitions observed at least ``min_moves`` times and may have any length. The path
    columns are null if no target is reachable.
    """
    targets = songs.filter(col("mood") == target_mood).select(
        col("song_id").alias("node")
    )
    paths = nearest_targets(
        _to_edges(transitions.filter(col("moves") >= min_moves)), targets
    )
    renames = {
        "node": "song_id",
        "target": "happy_song_id",
        "next_node": "next_song_id",
    }
    sources = songs.filter(col("mood") == source_mood).select("song_id")
    return sources.join(paths.withColumnsRenamed(renames), "song_id", "left")


def _to_edges(transitions: DataFrame) -> DataFrame:
    return transitions.withColumnsRenamed(
        {"song_id": "src", "next_song_id": "dst", "moves": "weight"}
    )


def next_song_suggestions(
    spark: SparkSession, data: InputPaths, *, k: int = 3
) -> DataFrame:
    """For every song, list the songs that listeners most often play next."""
    return rank_next_songs(count_song_transitions(Tables(spark, data).logs), k)


def song_flow_rank(
    spark: SparkSession,
    data: InputPaths,
    *,
    iterations: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Rank songs by PageRank on the transition graph, rather than by raw play count."""
    return compute_song_pagerank(
        count_song_transitions(Tables(spark, data).logs), iterations, damping
    )


def sad_to_happy_paths(
    spark: SparkSession, data: InputPaths, *, min_moves: int = 2
) -> DataFrame:
    """For every sad song, find the shortest path to a happy song along observed transitions."""
    tables = Tables(spark, data)
    return find_shortest_mood_paths(
        count_song_transitions(tables.logs), tables.songs, min_moves=min_moves
    )
