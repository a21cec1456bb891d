"""Exactly-once upserts and deletes on plain Parquet."""

import json
from collections.abc import Iterable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    unix_date,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType, TimestampNTZType

from playtally.session import get_shuffle_partitions
from playtally.sources import filesystem

_EPOCH = date(1970, 1, 1)


class KeyedTable:
    """A versioned Parquet table that supports upserts and deletes by key.

    Rows are partitioned by the first key column: by date if it is a timestamp, and otherwise by
    hash bucket, with the bucket count sized for the first writer's cluster. Each partition is a
    base snapshot plus deltas. A version writes only the changed keys and compacts only partitions
    that have accumulated ``compact_after`` deltas, so a batch's cost scales with the data it affects.

    A version is committed once its index, which lists every partition's directories, is written.
    An interrupted write leaves the table unchanged, and rewriting a version is a no-op. Directories
    not referenced by the latest index can be deleted; reads fail if a referenced one is missing.

    A key may have multiple rows, which are replaced together, and null is a valid key. Only one
    writer at a time is supported. Readers see a snapshot from when they opened the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._compact_after = compact_after
        self._schema, self._key = schema, list(key)
        self._key_type = StructType.fromDDL(schema)[key[0]].dataType
        num_buckets = max(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 16
        )
        empty_index = {"version": None, "buckets": num_buckets, "parts": {}}
        self._index = _read_latest_index(spark, path) or {
            "schema": schema,
            "key": self._key,
            **empty_index,
        }

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open the keyed table at ``path``, or return ``None`` if there is none."""
        index = _read_latest_index(spark, path)
        return index and cls(spark, path, index["schema"], index["key"])

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if nothing has been written yet."""
        return self._index["version"]

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been applied."""
        return self.version() is not None and version <= self.version()

    def read(
        self, among: DataFrame | None = None, since: date | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``among``.

        Partitions are pruned if ``among`` includes the first key column. ``since`` prunes earlier
        date partitions of a table whose first key column is a timestamp.
        """
        partitions = set(map(int, self._index["parts"]))
        if since:
            partitions = {part for part in partitions if part >= (since - _EPOCH).days}
        if partitions and among is not None and self._key[0] in among.columns:
            partitions &= set(among.agg(collect_set(self._part())).first()[0])
        return self._current(
            {part: self._index["parts"][str(part)] for part in partitions}, among
        )

    def upsert(
        self, version: int, df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete any keys in ``delete`` that are not in ``df``."""
        if self.has(version):
            return
        partition_writes = {
            int(part): write_ids for part, write_ids in self._index["parts"].items()
        }
        for part, new_write_ids in self._write(version, df, delete).items():
            partition_writes[part] = partition_writes.get(part, []) + new_write_ids
        to_compact = {
            part: ids
            for part, ids in partition_writes.items()
            if len(ids) > self._compact_after
        }
        if to_compact:
            partition_writes = {
                part: ids
                for part, ids in partition_writes.items()
                if part not in to_compact
            }
            partition_writes |= self._write(version, self._current(to_compact))
        self._commit(version, partition_writes)

    def replace_all(self, version: int, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.has(version):
            self._commit(version, self._write(version, df))

    def _part(self) -> Column:
        partition_key = col(self._key[0]).cast(self._key_type)
        if self._key_type == TimestampNTZType():
            return zeroifnull(unix_date(partition_key.cast("date")))
        return pmod(xxhash64(partition_key), lit(self._index["buckets"])).cast("int")

    def _write(
        self, version: int, df: DataFrame, delete: DataFrame | None = None
    ) -> dict[int, list[str]]:
        """Write rows and tombstones to a new directory, and map each partition to ``[write_id]``."""
        records = df.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(*self._key, lit(True).alias("_deleted"))
            records = records.unionByName(tombstones, allowMissingColumns=True)
        write_id = f"{version:015d}-{uuid4().hex}"
        write_dir = f"{self._path}/_rows/write={write_id}"
        partitioned = records.withColumn("part", self._part()).hint("rebalance", "part")
        partitioned.write.partitionBy("part").parquet(write_dir)
        partition_paths = filesystem.glob(self._spark, f"{write_dir}/part=*")
        return {int(path.rpartition("=")[2]): [write_id] for path in partition_paths}

    def _commit(self, version: int, partition_writes: dict[int, list[str]]) -> None:
        partitions = {
            str(part): write_ids for part, write_ids in partition_writes.items()
        }
        index = self._index | {"version": version, "parts": partitions}
        index_path = f"{self._path}/_index/{version:015d}.json"
        filesystem.write_text_atomically(self._spark, index_path, json.dumps(index))
        self._index = index

    def _current(
        self, partition_writes: dict[int, list[str]], among: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(
            [(part, write_ids[0]) for part, write_ids in partition_writes.items()],
            among,
        )
        if delta_writes := [
            (part, write_id)
            for part, ids in partition_writes.items()
            for write_id in ids[1:]
        ]:
            deltas = self._scan(delta_writes, among)
            latest_write_id = F.max("write").over(Window.partitionBy(*self._key))
            latest_deltas = deltas.withColumn("_newest", latest_write_id).filter(
                "write = _newest"
            )
            unchanged = _filter_by_keys(df, deltas.select(*self._key), "left_anti")
            df = unchanged.unionByName(latest_deltas.drop("_newest"))
        return df.filter("NOT _deleted").drop("_deleted", "write", "part")

    def _scan(
        self, writes: Iterable[tuple[int, str]], among: DataFrame | None
    ) -> DataFrame:
        base_path = f"{self._path}/_rows"
        paths = {
            f"{base_path}/write={write_id}/part={part}": part
            for part, write_id in writes
        }
        read_schema = f"{self._schema}, _deleted boolean, write string, part int"
        reader = self._spark.read.schema(read_schema)
        if not paths:
            return reader.parquet()
        df = reader.option("basePath", base_path).parquet(*paths)
        df = df.filter(f"part IN ({', '.join(map(str, set(paths.values())))})")
        return df if among is None else _filter_by_keys(df, among, "left_semi")


def _read_latest_index(spark: SparkSession, path: str) -> dict | None:
    files = filesystem.glob(spark, f"{path}/_index/*")
    if not files and filesystem.exists(spark, f"{path}/_index"):
        raise FileNotFoundError(f"the keyed table {path} has lost its index")
    index_files = [file for file in files if file.endswith(".json")]
    return (
        json.loads(filesystem.read_text(spark, index_files[-1]))
        if index_files
        else None
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    join_conditions = [
        col(f"stored.{name}").eqNullSafe(col(f"sought.{name}")) for name in keys.columns
    ]
    return df.alias("stored").join(keys.alias("sought"), join_conditions, how)
