"""Apply inserts, updates and deletes to the stored catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct

from playtally.sources.keyed_table import KeyedTable
from playtally.sources.schemas import SCHEMAS, SONG_COLUMNS
from playtally.sources.scratch import new_scratch_path, materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables


def update_precedence() -> Column:
    """Return the ordering key for updates: ``changed_at``, with ``update_id`` as tiebreaker."""
    return struct("changed_at", "update_id")


def get_latest_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest update for each key, regardless of duplicates or arrival order."""
    record = struct(*[name for name in updates.columns if name not in keys])
    latest = updates.groupBy(*keys).agg(
        max_by(record, update_precedence()).alias("record")
    )
    return latest.select(*keys, "record.*")


class StoredCatalog:
    """A catalog table that holds each song's latest record.

    Deleted songs are kept as tombstones so that a late-arriving older update can't restore them.
    Each batch is committed atomically, so readers never see a partial batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, SCHEMAS["song_updates"].toDDL(), ["song_id"]
        )

    def seed(self, songs: DataFrame, updates: DataFrame | None = None) -> bool:
        """Load the initial songs and any updates in one commit. Return False if already seeded."""
        if self._table.has(0):
            return False
        records = songs.select(
            *SONG_COLUMNS,
            lit(None).cast("timestamp_ntz").alias("changed_at"),
            lit(None).cast("bigint").alias("update_id"),
            lit(False).alias("removed"),
        )
        if updates is not None:
            latest = get_latest_updates(updates, ["song_id"])
            records = records.join(updates, "song_id", "left_anti").unionByName(latest)
        self._table.replace_all(0, records)
        return True

    def apply(self, updates: DataFrame) -> None:
        """Upsert updates newer than the stored record, skipping the write if there are none."""
        stored = self._table.read(among=updates.select("song_id").distinct())
        newer_updates, metrics = materialize_with_metrics(
            get_latest_updates(updates, ["song_id"])
            .join(
                stored.select("song_id", update_precedence().alias("stored")),
                "song_id",
                "left",
            )
            .filter(isnull("stored") | (update_precedence() > col("stored")))
            .drop("stored"),
            rows=count("*"),
        )
        if metrics["rows"]:
            self._table.upsert((self._table.version() or 0) + 1, newer_updates)

    def read(self) -> DataFrame:
        """Return the active songs with their last change time, which is null if never updated."""
        return (
            self._table.read().filter("NOT removed").select(*SONG_COLUMNS, "changed_at")
        )


def catalog_upsert(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored catalog."""
    tables = Tables(spark, data)
    catalog = StoredCatalog(spark, output or new_scratch_path(spark))
    if not catalog.seed(tables.songs, tables.updates):
        catalog.apply(tables.updates)
    return catalog.read()
