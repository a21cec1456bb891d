"""Locate and read a job's input tables."""

import posixpath
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from playtally.sources import csv_files, filesystem
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.schemas import DATE_PARTITION, SCHEMAS

# A directory containing the tables by name, or a mapping from table name to path.
InputPaths = str | PathLike | Mapping[str, str]

_LINE_TABLES = ("log_csv_lines", "song_csv_lines")
_TABLES_WITH_TITLES = ("songs_metadata", "song_updates")


def find_tables(
    spark: SparkSession,
    input_dir: str | PathLike,
    names: Iterable[str] = tuple(SCHEMAS),
) -> dict[str, str]:
    """Find tables in ``input_dir`` stored as ``<name>.parquet``, ``<name>.csv`` or ``<name>``."""
    paths = {}
    for name in names:
        candidates = (
            posixpath.join(input_dir, name + suffix)
            for suffix in (".parquet", ".csv", "")
        )
        if path := next(
            (
                candidate
                for candidate in candidates
                if filesystem.exists(spark, candidate)
            ),
            None,
        ):
            paths[name] = path
    return paths


@dataclass(frozen=True)
class Tables:
    """The input tables for a run, each read with its declared schema.

    A path is read as CSV with a header if it, or a file directly under it, matches ``*.csv`` or
    ``*.csv.gz``, and as Parquet otherwise. To stream CSV files from a directory that may still
    be empty, pass the path as ``folder/*.csv``.
    """

    spark: SparkSession
    data: InputPaths

    @property
    def logs(self) -> DataFrame:
        return self.read("listening_logs")

    @property
    def songs(self) -> DataFrame:
        return self.read("songs_metadata")

    @property
    def incoming(self) -> DataFrame:
        return self.read("incoming_plays")

    @property
    def updates(self) -> DataFrame:
        return self.read("song_updates")

    @property
    def preferences(self) -> DataFrame:
        return self.read("user_preferences")

    @property
    def terms(self) -> DataFrame:
        return self.read("catalog_terms")

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame.

        Tables partitioned by ``play_date`` keep that column to allow partition pruning. Raw CSV
        files for a line table are read line by line. For a keyed table, such as the stored
        catalog, this returns the current rows, excluding soft-deleted ones unless the declared
        schema includes ``removed``.
        """
        path, schema = self.path(name), SCHEMAS[name]
        if keyed_table := KeyedTable.open(self.spark, path):
            df = keyed_table.read()
            exclude_removed = "removed" in df.columns and "removed" not in schema.names
            return (df.filter("NOT removed") if exclude_removed else df).select(
                *schema.names
            )
        if not self._is_csv(path):
            df = self.spark.read.schema(schema).parquet(path)
            partition_cols = ["play_date"] if DATE_PARTITION in df.dtypes else []
            return df.select(*schema.names, *partition_cols)
        if name in _LINE_TABLES:
            return csv_files.read_lines(self.spark, path)
        return csv_files.read_csv(self.spark, path, schema, name in _TABLES_WITH_TITLES)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest files first.

        Raw CSV files for a line table are read as text and passed through
        ``csv_files.with_file_metadata``.
        """
        path, schema = self.path(name), SCHEMAS[name]
        is_csv = self._is_csv(path)
        if filesystem.is_file(self.spark, path):
            # File stream sources accept only directories and globs, so wrap a single file in a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if not is_csv:
            return reader.schema(schema).parquet(path).select(*schema.names)
        if name in _LINE_TABLES:
            return csv_files.with_file_metadata(reader.text(path), path)
        return csv_files.stream_csv(
            self.spark, reader, path, schema, name in _TABLES_WITH_TITLES
        )

    def path(self, name: str) -> str:
        """Resolve a table name to its path."""
        is_mapping = isinstance(self.data, Mapping)
        paths = self.data if is_mapping else find_tables(self.spark, self.data, [name])
        if name not in paths:
            raise FileNotFoundError(
                f"the table {name} is not among the inputs: {self.data}"
            )
        return str(paths[name])

    def _is_csv(self, path: str) -> bool:
        if path.endswith(".parquet"):
            return False
        if path.endswith((".csv", ".csv.gz")):
            return True
        return filesystem.exists(self.spark, f"{path}/*.{{csv,csv.gz}}")
