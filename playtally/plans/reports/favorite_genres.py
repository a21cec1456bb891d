"""Report of each listener's most-played genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.operators.ranking import filter_max_per_group
from playtally.plans.reports.tally import count_user_genre_plays
from playtally.sources.csv_files import write_csv
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables


def get_favorite_genres(user_genre_plays: DataFrame) -> DataFrame:
    """Return each user's most-played genres from the output of ``count_user_genre_plays``.

    Ties produce one row per genre. Unknown songs have a null genre, which can be the favourite.
    """
    return filter_max_per_group(user_genre_plays, ["user_id"], "play_count").select(
        "user_id", col("genre").alias("favorite_genre"), "play_count"
    )


def user_favorite_genres(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Write each listener's most-played genre to a CSV directory."""
    tables = Tables(spark, data)
    favorites = get_favorite_genres(count_user_genre_plays(tables.logs, tables.songs))
    return write_csv(favorites, output or new_scratch_path(spark))
