"""Users with a high share of nighttime plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.defaults import NIGHT_HOURS, NIGHT_RATIO
from playtally.operators.ranking import order_by_measure_desc
from playtally.plans.reports.tally import compute_night_totals
from playtally.sources.csv_files import write_csv
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables


def night_owls(night_totals: DataFrame, min_ratio: float = NIGHT_RATIO) -> DataFrame:
    """Return users whose night play ratio is strictly above ``min_ratio``."""
    ratio = col("night_plays") / col("total_plays")
    return night_totals.filter(ratio > min_ratio).select(
        "user_id", "night_plays", "total_plays", ratio.alias("night_play_ratio")
    )


def publish_night_owls(night_owls_df: DataFrame, output: str) -> DataFrame:
    """Write the night-owl report sorted by night play ratio descending."""
    return write_csv(
        night_owls_df.orderBy(*order_by_measure_desc("night_play_ratio", "user_id")),
        output,
    )


def night_owl_users(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    start_hour: int = NIGHT_HOURS[0],
    end_hour: int = NIGHT_HOURS[1],
    min_ratio: float = NIGHT_RATIO,
) -> DataFrame:
    """Write users who start a large share of their plays at night to a CSV directory."""
    night_totals = compute_night_totals(
        Tables(spark, data).logs, (start_hour, end_hour)
    )
    return publish_night_owls(
        night_owls(night_totals, min_ratio), output or new_scratch_path(spark)
    )
