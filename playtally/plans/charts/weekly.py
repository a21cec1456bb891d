"""Weekly song charts: rolling, per category and week over week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    date_add,
    explode,
    expr,
    sequence,
    when,
)

from playtally.defaults import AS_OF_DATE, WEEK_DAYS
from playtally.functions import clock
from playtally.functions.aggregates import sum_where, sums
from playtally.functions.plays import (
    explode_dimensions,
    listeners,
    play_count,
    play_date,
)
from playtally.operators.compact import compact_sums
from playtally.operators.joins import join_results_to_catalog
from playtally.operators.periods import plays_before, plays_since, plays_up_to
from playtally.operators.ranking import (
    order_by_measure_desc,
    with_global_row_number,
    get_top_k_per_group,
)
from playtally.session import estimate_partitions_by_size
from playtally.sources.parquet_files import (
    read_table,
    overwrite_partitions,
    list_partition_dates,
    write_table,
)
from playtally.sources.schemas import SONG_DETAIL_COLUMNS
from playtally.sources.scratch import new_scratch_path, materialize_with_metrics
from playtally.sources.tables import InputPaths, Tables


def _chart_order() -> list[Column]:
    return order_by_measure_desc("play_count", "song_id")


def build_rolling_charts(
    logs: DataFrame,
    songs: DataFrame,
    first: date | None = None,
    last: date | None = None,
    window_days: int = WEEK_DAYS,
    k: int = 10,
) -> DataFrame:
    """Return the rolling top ``k`` songs for each date with plays from ``first`` to ``last``.

    Plays are pre-aggregated by song and day, so only daily counts are exploded across chart dates.
    The partition count of both steps scales with the size of the log.
    """
    plays = logs.dropna(subset=["song_id", "played_at"])
    if first:
        plays = plays_since(plays, clock.period_start(first, window_days))
    if last:
        plays = plays_before(plays, last + timedelta(days=1))
    unit_counts = plays.select("song_id", play_date(), expr("1L AS play_count"))
    daily_counts = compact_sums(
        unit_counts, ["song_id"], estimate_partitions_by_size(plays), ["play_count"]
    )
    window_end_dates = sequence("play_date", date_add("play_date", window_days - 1))
    rolling_counts = (
        daily_counts.repartition(
            estimate_partitions_by_size(plays, growth=window_days / 2), "song_id"
        )
        .withColumn("chart_date", explode(window_end_dates))
        .groupBy("song_id", "chart_date")
        .agg(*sums("play_count"))
    )
    chart_dates = plays.select(play_date().alias("chart_date")).distinct()
    if first:
        chart_dates = chart_dates.filter(col("chart_date") >= first)
    charts = get_top_k_per_group(
        rolling_counts, ["chart_date"], _chart_order(), k, "chart_position"
    ).join(chart_dates, "chart_date", "left_semi")
    return join_results_to_catalog(charts, songs, "title", "artist").select(
        "chart_date", "chart_position", "song_id", "title", "artist", "play_count"
    )


def build_category_charts(
    logs: DataFrame, songs: DataFrame, as_of: date = AS_OF_DATE, k: int = 10
) -> DataFrame:
    """Return the top ``k`` songs per genre and per mood for the week ending on ``as_of``."""
    counts = plays_up_to(logs, as_of).groupBy("song_id").agg(play_count(), listeners())
    output_columns = ["song_id", "title", "artist", "play_count", "listeners"]
    entries = (
        join_results_to_catalog(counts, songs, *SONG_DETAIL_COLUMNS, how="inner")
        .select(explode_dimensions(), *output_columns)
        .dropna(subset="category")
    )
    charts = get_top_k_per_group(
        entries, ["dimension", "category"], _chart_order(), k, "chart_position"
    )
    return charts.select("dimension", "category", "chart_position", *output_columns)


def compute_chart_movers(
    logs: DataFrame, as_of: date = AS_OF_DATE, k: int = 100
) -> DataFrame:
    """Return songs in the top ``k`` this week or last, with their exact rank in both weeks.

    Ranks outside the top ``k`` are reported too. Both weeks are numbered in one distributed sort,
    last week first, so this week's rank is the row number minus last week's song count.
    """
    is_this_week = col("is_this_week")
    week_start = clock.period_start(as_of, WEEK_DAYS)
    counts = (
        plays_up_to(logs.dropna(subset="song_id"), as_of, 2 * WEEK_DAYS)
        .groupBy(
            clock.since(col("played_at"), week_start).alias("is_this_week"), "song_id"
        )
        .agg(play_count())
    )
    numbered = with_global_row_number(counts, [is_this_week, *_chart_order()])
    last_week_song_count = numbered.agg(count_if(~is_this_week)).scalar()
    current_rank = col("this_position")
    previous_rank = col("last_position")
    movement = (
        when(previous_rank.isNull(), "new")
        .when(current_rank.isNull(), "gone")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        numbered.groupBy("song_id")
        .agg(
            F.max(when(is_this_week, col("position"))).alias("this_position"),
            F.max(when(~is_this_week, col("position"))).alias("last_position"),
            sum_where(is_this_week, "play_count").alias("this_plays"),
            sum_where(~is_this_week, "play_count").alias("last_plays"),
        )
        .withColumn("this_position", current_rank - last_week_song_count)
        .filter((current_rank <= k) | (previous_rank <= k))
        .withColumn("movement", movement)
    )


def rolling_weekly_top_songs(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
    k: int = 10,
) -> DataFrame:
    """Backfill the weekly chart for every day into a table partitioned by chart date.

    Given a date range, read only the plays it needs and overwrite only its partitions. Existing
    partitions in the range whose date no longer has any plays are emptied.
    """
    tables = Tables(spark, data)
    output = output or new_scratch_path(spark)
    charts = build_rolling_charts(tables.logs, tables.songs, first, last, k=k)
    if first is None and last is None:
        return write_table(charts, output, ["chart_date"])
    charts, metrics = materialize_with_metrics(charts, dates=collect_set("chart_date"))
    overwrite_partitions(charts, output, ["chart_date"])
    for day in list_partition_dates(spark, output, "chart_date") - set(
        metrics["dates"]
    ):
        if (first or date.min) <= day <= (last or date.max):
            write_table(
                charts.drop("chart_date").limit(0), f"{output}/chart_date={day}"
            )
    return read_table(spark, output, charts.schema)


def top_songs_per_category(
    spark: SparkSession, data: InputPaths, *, as_of: date = AS_OF_DATE, k: int = 10
) -> DataFrame:
    """List the week's top songs per genre and per mood."""
    tables = Tables(spark, data)
    return build_category_charts(tables.logs, tables.songs, as_of, k)


def weekly_chart_movers(
    spark: SparkSession, data: InputPaths, *, as_of: date = AS_OF_DATE, k: int = 100
) -> DataFrame:
    """Compare this week's chart with last week's: rank changes, new entries and dropouts."""
    return compute_chart_movers(Tables(spark, data).logs, as_of, k)
