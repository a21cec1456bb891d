"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert to instants first, which shifts
wall-clock times that fall in a daylight-saving gap. These helpers avoid those functions.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, floor, hour, lit, weekday

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal that supports predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def seconds(count: int | Column) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr("INTERVAL '1' SECOND") * count


def since(ts: Column, start_date: date) -> Column:
    """Check whether the timestamp is on or after ``start_date``."""
    return ts >= start_of_day(start_date)


def before(ts: Column, day: date) -> Column:
    """Check whether the timestamp is before the start of ``day``."""
    return ts < start_of_day(day)


def period_start(end_date: date, days: int) -> date:
    """Return the start of a window of ``days`` calendar days ending on ``end_date``, inclusive."""
    return end_date - timedelta(days=days - 1)


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, weekday(day))


def slot(ts: Column, window_sec: int) -> Column:
    """Return the index of the tumbling window of ``window_sec`` seconds that contains ``ts``."""
    elapsed_sec = (ts - start_of_day(date.min)).cast("bigint")
    return floor(elapsed_sec / window_sec)


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + seconds(hour(ts) * SECONDS_PER_HOUR)
