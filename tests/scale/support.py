"""Helpers for measuring a query's shuffle size and task count."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playtally.sources.scratch import materialize


def make_synthetic_plays(
    spark: SparkSession, num_rows: int, num_users: int, num_songs: int
) -> DataFrame:
    """Materialize a listening log of pseudorandom plays spread across March 2025."""
    return materialize(
        spark.range(0, num_rows, 1, 4).selectExpr(
            f"md5(string(id % {num_users})) AS user_id",
            f"md5(string(pmod(xxhash64(id), {num_songs}))) AS song_id",
            "TIMESTAMP_NTZ '2025-03-01' + INTERVAL 1 SECOND * pmod(hash(id), 2678400) AS played_at",
            "pmod(hash(id, 1), 300) AS duration_sec",
        )
    )


def make_synthetic_songs(spark: SparkSession, num_songs: int) -> DataFrame:
    """Materialize a song catalog whose IDs match those from ``make_synthetic_plays``."""
    return materialize(
        spark.range(num_songs).selectExpr(
            "md5(string(id)) AS song_id",
            "string(id) AS title",
            "string(id % 50) AS artist",
            "string(id % 10) AS genre",
            "string(id % 7) AS mood",
        )
    )


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file currently on disk, keyed by file name."""
    sizes = {}
    for root in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for dirpath, _, names in os.walk(root):
            for name in (name for name in names if name.endswith(".data")):
                try:
                    sizes[name] = os.path.getsize(f"{dirpath}/{name}")
                except FileNotFoundError:
                    continue
    return sizes


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Materialize a DataFrame and return the total size of the new shuffle files left on disk."""
    existing_files = get_shuffle_file_sizes(spark)
    materialize(build_df())
    return sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in existing_files
    )


def measure_total_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Like ``measure_shuffle_bytes``, but include files Spark cleans up between staging writes."""
    sizes = {}
    existing_files = get_shuffle_file_sizes(spark)
    original_parquet = DataFrameWriter.parquet

    def write_and_record_sizes(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        sizes.update(get_shuffle_file_sizes(spark))

    with patch.object(DataFrameWriter, "parquet", write_and_record_sizes):
        materialize(build_df())
    return sum(size for name, size in sizes.items() if name not in existing_files)


def measure_max_stage_tasks(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the maximum tasks per stage when computing a DataFrame with a 4 kB partition target."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with patch("playtally.session._STORED_BYTES_PER_PARTITION", 4096, create=True):
            materialize(build_df())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written inside the ``with`` block."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def capture_plan(df: DataFrame):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return get_writer(df)

    with patch.object(df_class, "write", property(capture_plan)):
        yield plans
