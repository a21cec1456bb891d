"""Start micro-batch streaming queries and await their termination."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from playtally.sources.parquet_files import overwrite_partitions
from playtally.sources.scratch import scratch_scope, materialize_with_metrics

BatchHandler = Callable[[DataFrame, int], None]

_POLL_INTERVAL_SEC = 1


class StreamSpec(NamedTuple):
    """A streaming DataFrame and its micro-batch handler.

    After an interruption, Spark replays the last batch with the same batch ID, so the handler must
    be idempotent, as ``append_batch`` and ``KeyedTable`` writes are. A stateful stream
    (``has_state``) emits only updated rows.
    """

    name: str
    rows: DataFrame
    handle: BatchHandler
    has_state: bool = False


def run_streams(output: str, every_sec: int | None, *flows: StreamSpec) -> None:
    """Run streams concurrently until all have caught up or, with ``every_sec``, until one fails."""
    queries: list[StreamingQuery] = []
    try:
        for flow in flows:
            queries.append(_start(flow, output, every_sec))
        # Poll every query without short-circuiting, so that a failure in any of them is raised.
        while not all(
            [query.awaitTermination(_POLL_INTERVAL_SEC) for query in queries]
        ):
            continue
    finally:
        for query in queries:
            query.stop()


def _start(flow: StreamSpec, output: str, every_sec: int | None) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            if flow.has_state:
                # Committing state requires evaluating the full batch exactly once, regardless of
                # how often or how much of it the handler reads.
                batch, metrics = materialize_with_metrics(batch, rows=count("*"))
                if not metrics["rows"]:
                    return
            flow.handle(batch, batch_id)

    trigger = (
        {"processingTime": f"{every_sec} seconds"}
        if every_sec
        else {"availableNow": True}
    )
    return (
        flow.rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoints/{flow.name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def append_batch(
    rows: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch idempotently, partitioning by ``batch_id`` so that a replay overwrites it."""
    batch_df = rows.withColumn("batch_id", lit(batch_id))
    overwrite_partitions(batch_df, path, [*partition_by, "batch_id"])
