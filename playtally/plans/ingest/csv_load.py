"""CSV ingestion: parse raw files by line, quarantining invalid ones, and load exports by header."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from playtally.functions.csv_fields import (
    split_record,
    parse_strict_int,
    parse_strict_timestamp,
    unquote,
)
from playtally.operators.joins import salted_join
from playtally.session import run_in_parallel
from playtally.sources.csv_files import read_csv
from playtally.sources.parquet_files import write_table
from playtally.sources.schemas import PLAY_COLUMNS, SCHEMAS, SONG_COLUMNS
from playtally.sources.scratch import new_scratch_path, materialize
from playtally.sources.tables import InputPaths, Tables

QUARANTINE_COLUMNS = ("file_name", "line_no", "line_text", "status")


def _with_parsed_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Skip the header and split each line into string columns, adding a ``malformed`` flag."""
    split_lines = lines.filter("line_no > 1").withColumn(
        "fields", split_record(col("line_text"), len(columns))
    )
    fields = {name: unquote(col("fields")[i]) for i, name in enumerate(columns)}
    return split_lines.withColumns({**fields, "malformed": isnull("fields")}).drop(
        "fields"
    )


def parse_play_lines(lines: DataFrame) -> DataFrame:
    """Add typed play columns and a ``status`` to raw lines.

    A line without exactly four valid fields is ``malformed``. An unparseable timestamp or duration
    becomes null and marks the line as ``bad_value``. Empty fields are allowed.
    """
    parsed = _with_parsed_fields(
        lines, ["user_id", "song_id", "time_text", "duration_text"]
    ).withColumns(
        {
            "played_at": parse_strict_timestamp(col("time_text")),
            "duration_sec": parse_strict_int(col("duration_text")),
        }
    )
    bad_time = isnotnull("time_text") & isnull("played_at")
    bad_duration = isnotnull("duration_text") & isnull("duration_sec")
    status = when(col("malformed"), "malformed").when(
        bad_time | bad_duration, "bad_value"
    )
    return parsed.select(
        *lines.columns, *PLAY_COLUMNS, status.otherwise("ok").alias("status")
    )


def parse_song_lines(lines: DataFrame) -> DataFrame:
    """Add catalog columns and a ``status`` to raw lines.

    The status is ``malformed``, ``no_id``, ``repeated_id`` or ``ok``. For duplicate ids, only the
    first occurrence by file name and line number is ``ok``.
    """
    parsed = materialize(_with_parsed_fields(lines, SONG_COLUMNS))
    line_position = struct("file_name", "line_no")
    duplicate_ids = (
        parsed.dropna(subset="song_id")
        .groupBy("song_id")
        .agg(F.min(line_position).alias("first_place"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    status = (
        when(col("malformed"), "malformed")
        .when(isnull("song_id"), "no_id")
        .when(line_position > col("first_place"), "repeated_id")
        .otherwise("ok")
    )
    joined = salted_join(parsed, duplicate_ids, "song_id")
    return joined.select(*lines.columns, *SONG_COLUMNS, status.alias("status"))


def _write_parsed_lines(
    parsed: DataFrame, columns: Sequence[str], output: str, table: str
) -> DataFrame:
    """Write valid rows to ``table``, quarantine the rest, and return all rows with their status."""
    valid_rows = parsed.filter("status = 'ok'").select(*columns)
    invalid_rows = parsed.filter("status != 'ok'").select(*QUARANTINE_COLUMNS)
    run_in_parallel(
        parsed.sparkSession,
        lambda: write_table(valid_rows, f"{output}/{table}"),
        lambda: write_table(invalid_rows, f"{output}/quarantine"),
    )
    return parsed.drop("line_text")


def csv_scan_logs(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Load raw play files into ``listening_logs`` and ``quarantine`` tables under ``output``."""
    parsed = materialize(parse_play_lines(Tables(spark, data).read("log_csv_lines")))
    return _write_parsed_lines(
        parsed, PLAY_COLUMNS, output or new_scratch_path(spark), "listening_logs"
    )


def csv_scan_songs(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Load raw catalog files into ``songs_metadata`` and ``quarantine`` tables under ``output``."""
    parsed = parse_song_lines(Tables(spark, data).read("song_csv_lines"))
    return _write_parsed_lines(
        parsed, SONG_COLUMNS, output or new_scratch_path(spark), "songs_metadata"
    )


def csv_load_by_header(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Load play and catalog exports with any column order into typed tables under ``output``.

    Also return every record with its ``kind`` and its file's ``header``. If any file is missing a
    column, nothing is written.
    """
    tables, output = Tables(spark, data), output or new_scratch_path(spark)
    kind_by_table = {"listening_logs": "play", "songs_metadata": "song"}
    exports = {
        name: read_csv(spark, tables.path(name), SCHEMAS[name], True, "header")
        for name in kind_by_table
    }

    def load_table(name: str) -> DataFrame:
        df = materialize(exports[name])
        write_table(df.drop("header"), f"{output}/{name}")
        return df.select(
            lit(kind_by_table[name]).alias("kind"), "header", *SCHEMAS[name].names
        )

    plays, songs = run_in_parallel(
        spark, *[partial(load_table, name) for name in kind_by_table]
    )
    return plays.unionByName(songs, allowMissingColumns=True)
