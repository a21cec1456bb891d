"""Happy-song recommendations, updated incrementally from the play stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.defaults import HAPPY, MOOD_SHARE
from playtally.functions.aggregates import sums
from playtally.operators.joins import join_plays_to_catalog, join_results_to_catalog
from playtally.operators.ranking import with_global_row_number
from playtally.operators.unheard import first_unheard
from playtally.plans.reports.tally import mood_share, compute_mood_totals
from playtally.session import run_in_parallel
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths, Tables
from playtally.streaming.runner import StreamSpec, run_streams

_TOTALS_SCHEMA = "user_id string, total_plays bigint, mood_plays bigint"
_HEARD_SONGS_SCHEMA = "user_id string, song_id string"
_RECOMMENDATIONS_SCHEMA = (
    "user_id string, song_id string, title string, artist string, genre string"
)


class RecommendationStore:
    """Stores recommendations and the two state tables needed to refresh them.

    The state tables hold each user's play counts and the happy songs they have heard. Writes to all
    three tables are idempotent per version, so a partially applied batch can be safely retried.
    """

    def __init__(
        self,
        songs: DataFrame,
        base_path: str,
        min_share: float = MOOD_SHARE,
        k: int = 3,
    ):
        spark = songs.sparkSession
        self._songs = songs
        self._min_share = min_share
        self._k = k
        happy_songs = songs.filter(col("mood") == HAPPY).select("song_id")
        self._shelf = with_global_row_number(happy_songs, ["song_id"])
        self._totals = KeyedTable(
            spark, f"{base_path}/totals", _TOTALS_SCHEMA, ["user_id"]
        )
        self._heard = KeyedTable(
            spark, f"{base_path}/heard", _HEARD_SONGS_SCHEMA, ["user_id", "song_id"]
        )
        self._picks = KeyedTable(
            spark, f"{base_path}/recommendations", _RECOMMENDATIONS_SCHEMA, ["user_id"]
        )

    def add_plays(self, plays: DataFrame, version: int) -> None:
        """Merge plays into the state tables, then upsert or delete their users' recommendations."""
        if self._picks.has(version):
            return
        plays = plays.dropna(subset="user_id").select("user_id", "song_id")
        users = plays.select("user_id").distinct()
        totals = (
            compute_mood_totals(plays, self._songs)
            .unionByName(self._totals.read(among=users))
            .groupBy("user_id")
            .agg(*sums("total_plays", "mood_plays"))
        )
        heard_songs = join_plays_to_catalog(
            plays, self._shelf, how="left_semi"
        ).distinct()
        run_in_parallel(
            plays.sparkSession,
            lambda: self._totals.upsert(version, totals),
            lambda: self._heard.upsert(version, heard_songs),
        )
        self._picks.upsert(version, self._recommend(users), delete=users)

    def _recommend(self, users: DataFrame) -> DataFrame:
        totals = self._totals.read(among=users).filter(mood_share() > self._min_share)
        cohort = materialize(
            totals.select("user_id", col("total_plays").alias("play_count"))
        )
        heard_songs = self._heard.read(among=cohort.select("user_id"))
        recommendations = first_unheard(cohort, self._shelf, heard_songs, self._k)
        return join_results_to_catalog(
            recommendations.select("user_id", "song_id"),
            self._songs,
            "title",
            "artist",
            "genre",
        )

    def read(self) -> DataFrame:
        """Return the current recommendations."""
        return self._picks.read()


def stream_happy_recommendations(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    min_share: float = MOOD_SHARE,
    k: int = 3,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Backfill the ``recommendations`` table from the listening logs and update it as plays arrive."""
    tables = Tables(spark, data)
    output = output or new_scratch_path(spark)
    store = RecommendationStore(tables.songs, output, min_share, k)
    store.add_plays(tables.logs, version=0)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store.add_plays(batch, version=batch_id + 1)

    input_stream = tables.stream("incoming_plays", files_per_batch).select(
        "user_id", "song_id"
    )
    run_streams(
        output, every_sec, StreamSpec("recommendations", input_stream, process_batch)
    )
    return store.read()
