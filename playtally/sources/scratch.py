"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playtally.sources import filesystem

_CLEANUP_INTERVAL_SEC = 15

_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for ``checkpoint()``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="playtally-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            app_dir = f"{ensure_checkpoint_dir(spark)}/playtally-{uuid4().hex}"
            fs, hadoop_path = filesystem.resolve_path(spark, app_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[app_id] = app_dir
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is cleaned up when the current scope or application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates lineage and, unlike ``checkpoint()``, gives downstream plans column pruning and
    accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they don't accumulate in streaming jobs."""
    scope_dir = new_scratch_path(spark)
    fs, hadoop_path = filesystem.resolve_path(spark, scope_dir)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger JVM GC during and after the block so that Spark cleans up unused shuffle files.

    Spark detects unused shuffles only on garbage collection. It triggers GC every 30 minutes, and
    ``spark.cleaner.periodicGC.interval`` can't be changed in a running session.
    """
    collect_garbage = spark._jvm.System.gc
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        while not stop_event.wait(_CLEANUP_INTERVAL_SEC):
            collect_garbage()

    threading.Thread(target=run_periodic_gc, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()
    collect_garbage()
