"""Spark session setup, partition sizing and concurrent execution of independent job steps."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# SQL settings the jobs are tuned for. Cluster and caller settings take precedence.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ROWS_PER_PARTITION = 2_000_000
_STORED_BYTES_PER_PARTITION = 8 << 20

# Spark's default size estimate for a source without statistics exceeds this value.
_UNKNOWN_BYTES = 1 << 50


def build_session(
    app_name: str = "playtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to ``spark-submit``."""
    conf = SparkConf().setAppName(app_name).set("spark.ui.enabled", "false")
    conf.setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    context_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions_by_rows(
    spark: SparkSession, rows: int, rows_each: int = _ROWS_PER_PARTITION
) -> int:
    """Estimate the partition count for an iterative algorithm from its row count.

    Adaptive query execution (AQE) cannot adjust the fixed partitioning, and idle tasks add overhead
    to every iteration, so the count scales with the data, with at least one partition per core.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_each))


def estimate_partitions_by_size(df: DataFrame, growth: float = 1) -> int:
    """Estimate a partition count that keeps partitions of ``df`` small, with at least one per core.

    AQE uses compressed sizes and never adds partitions, so a task that sorts or explodes narrow
    rows can run out of memory. This estimate uses the total size of the source tables multiplied
    by ``growth``, the expansion factor after the shuffle.
    """
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    input_bytes = sum(size for size in sizes if size < _UNKNOWN_BYTES)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(input_bytes * growth / _STORED_BYTES_PER_PARTITION))


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one step use cores left idle while another's last tasks finish. The steps inherit the
    caller's job group, scheduler pool and scratch scope.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
