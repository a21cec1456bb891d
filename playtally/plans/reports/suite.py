"""Generate all six reports in a single run."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from playtally.defaults import (
    AS_OF_DATE,
    LOYALTY_FACTOR,
    MIN_LOYALTY_THRESHOLD,
    MOOD_SHARE,
    NIGHT_RATIO,
    WEEK_DAYS,
)
from playtally.functions import clock
from playtally.operators.joins import fits_broadcast
from playtally.plans.reports.favorite_genres import get_favorite_genres
from playtally.plans.reports.happy_songs import (
    recommend_for_cohort,
    publish_recommendations,
)
from playtally.plans.reports.listen_time import enrich_song_stats, compute_song_stats
from playtally.plans.reports.loyalty import select_loyal_listeners
from playtally.plans.reports.night_owls import night_owls, publish_night_owls
from playtally.plans.reports.tally import (
    count_user_genre_plays,
    compute_listener_totals,
)
from playtally.plans.reports.top_songs import publish_top_songs
from playtally.session import run_in_parallel
from playtally.sources.csv_files import write_csv
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths, Tables


def run_all_reports(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    as_of: date = AS_OF_DATE,
    min_sad_share: float = MOOD_SHARE,
    min_night_ratio: float = NIGHT_RATIO,
    loyalty_floor: float = MIN_LOYALTY_THRESHOLD,
    loyalty_factor: float = LOYALTY_FACTOR,
    single_file: bool = True,
) -> DataFrame:
    """Write all six reports to directories named after them and return their row counts and headers.

    Each directory is fully overwritten, so an interrupted run is safe to retry.
    """
    tables = Tables(spark, data)
    output = output or new_scratch_path(spark)
    threshold_args = min_sad_share, min_night_ratio, loyalty_floor, loyalty_factor
    reports = publish_reports(
        tables.logs, tables.songs, output, as_of, *threshold_args, single_file
    )
    return reduce(
        DataFrame.unionByName, map(_summarize_report, reports, reports.values())
    )


def publish_reports(
    logs: DataFrame,
    songs: DataFrame,
    output: str,
    as_of: date = AS_OF_DATE,
    min_sad_share: float = MOOD_SHARE,
    min_night_ratio: float = NIGHT_RATIO,
    loyalty_floor: float = MIN_LOYALTY_THRESHOLD,
    loyalty_factor: float = LOYALTY_FACTOR,
    single_file: bool = True,
) -> dict[str, DataFrame]:
    """Write the six reports under ``output`` and return them keyed by name.

    The log is aggregated once by user and genre for the four user reports, and once by song for
    the two song reports.
    """
    spark = logs.sparkSession
    is_recent = clock.since(col("played_at"), clock.period_start(as_of, WEEK_DAYS))
    genre_counts, song_stats = run_in_parallel(
        spark,
        lambda: materialize(
            count_user_genre_plays(logs, songs, compact=not fits_broadcast(songs))
        ),
        lambda: materialize(compute_song_stats(logs, recent=is_recent)),
    )
    user_totals = compute_listener_totals(genre_counts)
    weekly_counts = song_stats.filter("recent > 0").selectExpr(
        "song_id", "recent AS play_count"
    )
    writers = {
        "user_favorite_genres": lambda path: write_csv(
            get_favorite_genres(genre_counts), path
        ),
        "avg_listen_time_per_song": lambda path: write_csv(
            enrich_song_stats(song_stats.drop("recent"), songs), path
        ),
        "top_songs_this_week": lambda path: publish_top_songs(
            weekly_counts, songs, path, as_of
        ),
        "happy_recommendations": lambda path: publish_recommendations(
            recommend_for_cohort(user_totals, logs, songs, min_share=min_sad_share),
            songs,
            path,
            single_file,
        ),
        "genre_loyalty_scores": lambda path: write_csv(
            select_loyal_listeners(genre_counts, loyalty_floor, loyalty_factor),
            path,
            single_file,
        ),
        "night_owl_users": lambda path: publish_night_owls(
            night_owls(user_totals, min_night_ratio), path
        ),
    }
    report_dfs = run_in_parallel(
        spark,
        *[partial(writer, f"{output}/{report}") for report, writer in writers.items()],
    )
    return dict(zip(writers, report_dfs))


def _summarize_report(report: str, rows: DataFrame) -> DataFrame:
    return rows.agg(
        lit(report).alias("report"),
        count("*").alias("row_count"),
        lit(",".join(rows.columns)).alias("header"),
    )
