"""Export the play log as CSV."""

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.csv_files import read_files_with_header, write_csv
from playtally.sources.schemas import PLAY_COLUMNS
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import InputPaths, Tables


def csv_export_logs(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Export the play log in the layout of the raw play files and return what was written."""
    logs = Tables(spark, data).logs.select(*PLAY_COLUMNS)
    output = output or new_scratch_path(spark)
    write_csv(logs, output)
    return read_files_with_header(spark.read, output, logs.schema)
