"""Read and write whole Parquet tables or individual partitions."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources import filesystem


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    Disabling ``rebalance`` skips the shuffle, so each task writes a file for every table partition
    it has rows for.
    """
    _write(frame, path, partition_by, "static", rebalance)
    return read_table(frame.sparkSession, path, frame.schema)


def overwrite_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``frame`` (dynamic partition overwrite).

    Spark writes to a staging directory and moves each partition into place on job commit, so an
    interrupted run leaves no partially written partitions.
    """
    _write(frame, path, partition_by, "dynamic")


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with columns in schema order, or an empty DataFrame if it doesn't exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = [path] if filesystem.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def read_date_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_col: str,
    dates: Iterable[date],
) -> DataFrame:
    """Read the given date partitions without listing the table's other files."""
    partition_dirs = (f"{path}/{partition_col}={day}" for day in dates)
    existing_dirs = [
        directory for directory in partition_dirs if filesystem.exists(spark, directory)
    ]
    reader = spark.read.option("basePath", path) if existing_dirs else spark.read
    return reader.schema(schema).parquet(*existing_dirs)


def list_partition_dates(
    spark: SparkSession, path: str, partition_col: str
) -> set[date]:
    """Return the partition dates of a table partitioned by ``partition_col``."""
    partition_dirs = filesystem.glob(spark, f"{path}/{partition_col}=[0-9]*")
    return {
        date.fromisoformat(directory.rpartition("=")[2]) for directory in partition_dirs
    }


def _write(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    rebalance: bool = True,
) -> None:
    if partition_by and rebalance:
        # Rebalance to coalesce small partitions into fewer files and split skewed ones across tasks.
        frame = frame.hint("rebalance", *partition_by)
    writer = frame.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(path)
