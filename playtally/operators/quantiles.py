"""Exact median computation in bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

_NUM_BINS = 16384


def exact_median(df: DataFrame, column: str, low: float, high: float) -> float | None:
    """Return the ``ceil(n/2)``-th smallest value in ``[low, high]``, or ``None`` if there are none.

    Spark's exact percentile keeps every distinct value in one task. This instead builds a histogram
    with a fixed number of bins and repeatedly narrows to the bin containing the median, until that
    bin has a single distinct value. It takes a few passes, so ``df`` should be cheap to read.
    """
    value, target_rank = col(column), None
    while True:
        bins = sorted(
            df.filter(value.between(low, high))
            .groupBy(floor((value - low) / (high - low) * _NUM_BINS).alias("bin"))
            .agg(F.min(value), F.max(value), count("*"))
            .collect()
        )
        if not bins:
            return None
        if target_rank is None:
            target_rank = (sum(row_count for *_, row_count in bins) + 1) // 2
        for _, low, high, row_count in bins:
            if target_rank <= row_count:
                break
            target_rank -= row_count
        if low == high:
            return low
