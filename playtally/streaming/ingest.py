"""Streaming ingestion jobs that append plays to tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, count_if, xxhash64

from playtally.functions.aggregates import sums
from playtally.functions.plays import play_date
from playtally.operators.joins import fits_broadcast, join_results_to_catalog
from playtally.plans.ingest.csv_load import parse_play_lines
from playtally.plans.ingest.merge import find_new_plays
from playtally.session import run_in_parallel
from playtally.sources.csv_files import assign_line_numbers
from playtally.sources.parquet_files import read_date_partitions, read_table
from playtally.sources.schemas import PLAY_COLUMNS, SONG_DETAIL_COLUMNS
from playtally.sources.scratch import (
    new_scratch_path,
    materialize,
    materialize_with_metrics,
)
from playtally.sources.tables import InputPaths, Tables
from playtally.streaming.runner import StreamSpec, append_batch, run_streams
from playtally.streaming.timeliness import is_timely, build_untimely_stream

# Maps each parse status to its line count column in the file audit table.
_FILE_AUDIT_COLUMNS = {
    "ok": "loaded_lines",
    "bad_value": "bad_value_lines",
    "malformed": "malformed_lines",
}
_FILE_AUDIT_SCHEMA = "file_name string, loaded_lines bigint, bad_value_lines bigint, malformed_lines bigint"
_ENRICHED_SCHEMA = (
    "user_id string, song_id string, played_at timestamp_ntz, duration_sec int, title string, "
    "artist string, genre string, mood string, play_date date"
)


def build_file_audit(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count lines by file and parse status. Header-only files get a row of zeros."""
    headers = lines.filter("line_no <= 1").select("file_name")
    status_counts = [
        count_if(col("status") == status).alias(name)
        for status, name in _FILE_AUDIT_COLUMNS.items()
    ]
    return (
        parsed.unionByName(headers, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*status_counts)
    )


def stream_csv_ingest(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Ingest CSV play files as they arrive.

    Valid plays go to ``listening_logs``, invalid lines to ``quarantine`` and per-file audit counts
    to ``ledger``.
    """
    output = output or new_scratch_path(spark)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch if "line_no" in batch.columns else assign_line_numbers(batch)
        parsed = materialize(parse_play_lines(lines))
        valid_plays = parsed.filter("status = 'ok'").select(*PLAY_COLUMNS)
        invalid_lines = parsed.filter("status != 'ok'").select(
            *lines.columns, col("status").alias("reason")
        )
        run_in_parallel(
            batch.sparkSession,
            lambda: append_batch(valid_plays, batch_id, f"{output}/listening_logs"),
            lambda: append_batch(invalid_lines, batch_id, f"{output}/quarantine"),
            lambda: append_batch(
                build_file_audit(lines, parsed), batch_id, f"{output}/ledger"
            ),
        )

    input_stream = Tables(spark, data).stream("log_csv_lines", files_per_batch)
    run_streams(output, every_sec, StreamSpec("lines", input_stream, process_batch))
    file_audit = read_table(spark, f"{output}/ledger", _FILE_AUDIT_SCHEMA)
    return file_audit.groupBy("file_name").agg(*sums(*_FILE_AUDIT_COLUMNS.values()))


def deduplicate_batch(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Deduplicate plays within the batch and against those written by earlier batches.

    Only the batch's date partitions are read. If its row hashes are small enough to broadcast,
    existing plays are prefiltered so that only potential duplicates are shuffled.
    """
    row_hash = xxhash64(*PLAY_COLUMNS)
    batch, metrics = materialize_with_metrics(
        batch.select(*PLAY_COLUMNS, row_hash.alias("digest")),
        dates=collect_set(play_date()),
    )
    schema = f"{_ENRICHED_SCHEMA}, batch_id bigint"
    existing_plays = read_date_partitions(
        batch.sparkSession, path, schema, "play_date", metrics["dates"]
    )
    if fits_broadcast(batch_hashes := batch.select("digest")):
        existing_plays = existing_plays.join(
            broadcast(batch_hashes), row_hash == col("digest"), "left_semi"
        )
    return find_new_plays(batch, existing_plays.filter(col("batch_id") < batch_id))


def stream_enrich_plays(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    every_sec: int | None = None,
) -> DataFrame:
    """Deduplicate on-time plays, enrich them from the catalog and append them to ``plays``."""
    tables, output = Tables(spark, data), output or new_scratch_path(spark)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_plays = deduplicate_batch(batch, batch_id, f"{output}/plays")
        enriched = join_results_to_catalog(
            new_plays, Tables(batch.sparkSession, data).songs, *SONG_DETAIL_COLUMNS
        )
        plays = enriched.select(*PLAY_COLUMNS, *SONG_DETAIL_COLUMNS, play_date())
        append_batch(plays, batch_id, f"{output}/plays", ["play_date"])

    input_stream = tables.stream("incoming_plays", files_per_batch)
    plays_spec = StreamSpec("plays", input_stream.filter(is_timely()), process_batch)
    run_streams(
        output, every_sec, plays_spec, build_untimely_stream(input_stream, output)
    )
    return read_table(spark, f"{output}/plays", _ENRICHED_SCHEMA)
