"""Per-song statistics, updated incrementally from daily deliveries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, try_divide, when, zeroifnull

from playtally.functions import clock
from playtally.functions.aggregates import sums
from playtally.functions.plays import duration_partial_aggs, play_count
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.scratch import new_scratch_path, materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables

_MEASURES = ("play_count", "timed_plays", "duration_total")
_MEASURES_DDL = "play_count bigint, timed_plays bigint, duration_total double"
_SCHEMA = f"song_id string, {_MEASURES_DDL}, last_delivery date, last_share struct<{_MEASURES_DDL}>"

# version = delivery date ordinal * _VERSIONS_PER_DAY + number of earlier commits for that date
_VERSIONS_PER_DAY = 1_000_000


class SongStatsStore:
    """Versioned store of play counts and duration totals per song.

    The initial load is version 0. Later versions encode the delivery date, so a delivery's totals
    and the record that it was applied are committed atomically. Each song also stores its last
    delivery's contribution, so a partially delivered day can be reprocessed without double counting.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["song_id"])

    def seed(self, logs: DataFrame) -> None:
        """Initialize the table from the play log, unless it is already initialized."""
        self._table.replace_all(
            0, logs.groupBy("song_id").agg(play_count(), *duration_partial_aggs())
        )

    def apply_deliveries(
        self, incoming: DataFrame, through: date | None = None
    ) -> None:
        """Upsert each ``received_at`` date from the last applied date to ``through``, inclusive.

        A delivery consists of all feed rows for its date, so retain them until a later date is applied.
        """
        received_at = col("received_at")
        if last_applied_ordinal := (self._table.version() or 0) // _VERSIONS_PER_DAY:
            incoming = incoming.filter(
                clock.since(received_at, date.fromordinal(last_applied_ordinal))
            )
        if through:
            incoming = incoming.filter(
                clock.before(received_at, through + timedelta(days=1))
            )
        deliveries, metrics = materialize_with_metrics(
            incoming.groupBy(
                "song_id", received_at.cast("date").alias("last_delivery")
            ).agg(play_count(), *duration_partial_aggs()),
            days=collect_set("last_delivery"),
        )
        for delivery_date in sorted(metrics["days"]):
            self._apply(
                delivery_date, deliveries.filter(col("last_delivery") == delivery_date)
            )

    def _apply(self, delivery_date: date, delivery: DataFrame) -> None:
        prior_contribution = when(
            col("last_delivery") == delivery_date, col("last_share")
        )
        base_totals = self._table.read(among=delivery.select("song_id")).select(
            "song_id",
            *[
                (col(name) - zeroifnull(prior_contribution[name])).alias(name)
                for name in _MEASURES
            ],
        )
        last_delivery_aggs = [
            F.max(name).alias(name) for name in ("last_delivery", "last_share")
        ]
        updated_totals = (
            delivery.withColumn("last_share", struct(*_MEASURES))
            .unionByName(base_totals, allowMissingColumns=True)
            .groupBy("song_id")
            .agg(*sums(*_MEASURES), *last_delivery_aggs)
        )
        version = max(
            delivery_date.toordinal() * _VERSIONS_PER_DAY,
            (self._table.version() or 0) + 1,
        )
        self._table.upsert(version, updated_totals)

    def read(self) -> DataFrame:
        """Return the current statistics, with mean duration in place of total duration."""
        return self._table.read().select(
            "song_id",
            "play_count",
            "timed_plays",
            try_divide("duration_total", "timed_plays").alias("avg_duration_sec"),
            "last_delivery",
        )


def incremental_song_stats(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Update stored play counts and mean listening times per song from daily deliveries."""
    tables = Tables(spark, data)
    store = SongStatsStore(spark, output or new_scratch_path(spark))
    store.seed(tables.logs)
    store.apply_deliveries(tables.incoming, through)
    return store.read()
