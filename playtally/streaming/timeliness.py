"""Separate on-time events in the input stream from late or invalid ones.

Lateness is determined by each row's event time and receive time, and micro-batches are merged into
stored tables rather than watermarked state. Results are therefore independent of micro-batch
boundaries and file arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.functions import clock
from playtally.streaming.runner import StreamSpec, append_batch

MAX_DELAY_SEC = clock.SECONDS_PER_DAY


def is_timely() -> Column:
    """Return whether a play was received no earlier than it started and at most a day after."""
    min_played_at = col("received_at") - clock.seconds(MAX_DELAY_SEC)
    return col("played_at").between(min_played_at, col("received_at")).eqNullSafe(True)


def build_untimely_stream(events_df: DataFrame, output_path: str) -> StreamSpec:
    """Build a stream that appends rows failing ``is_timely`` to the ``untimely`` table as is."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, batch_id, f"{output_path}/untimely")

    return StreamSpec("untimely", events_df.filter(~is_timely()), write_batch)
