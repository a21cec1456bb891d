"""Tests for readers, writers and stored tables, including recovery from interrupted runs."""

import csv
import re
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playtally.plans.catalog.exports import csv_export_catalog
from playtally.plans.catalog.updates import StoredCatalog, catalog_upsert
from playtally.plans.charts.weekly import rolling_weekly_top_songs
from playtally.plans.ingest.csv_load import (
    csv_load_by_header,
    csv_scan_logs,
    csv_scan_songs,
)
from playtally.plans.ingest.enrichment import enrich_logs
from playtally.plans.ingest.merge import (
    merge_incoming_plays,
    merge_plays,
    seed_stored_log,
)
from playtally.plans.ingest.quality import clean_listening_logs
from playtally.plans.ingest.song_stats import incremental_song_stats
from playtally.plans.reports.suite import run_all_reports
from playtally.sources.csv_files import read_lines, get_standard_header
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.schemas import SCHEMAS, SONG_COLUMNS
from playtally.sources.scratch import scratch_scope, ensure_checkpoint_dir, materialize
from playtally.sources.tables import Tables
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    collect_sorted_rows,
    write_lines,
    write_tables,
)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def test_csv_ids_remain_strings_and_malformed_values_become_null(spark, tmp_path):
    # Synthetic input with a byte-order mark, numeric-looking IDs and malformed values.
    (tmp_path / "listening_logs.csv").write_bytes(
        b"\xef\xbb\xbfuser_id,song_id,timestamp,duration_sec\r\n"
        b"00123456,12345e67,2025-03-09 02:30:00,120\r\n"
        b"00000042,,yesterday,long\r\n"
    )
    assert collect_sorted_rows(Tables(spark, tmp_path).logs) == [
        ("00000042", None, None, None),
        ("00123456", "12345e67", at("03-09 02:30"), 120),
    ]


def write_csv(
    file: Path, table: str, rows: list[tuple], header: list[str], bom: str = ""
) -> None:
    """Write rows as CSV in header order, leaving columns not in the table schema empty."""
    file.parent.mkdir(parents=True, exist_ok=True)
    with file.open("w", newline="", encoding="utf-8") as csv_file:
        csv_file.write(bom)
        writer = csv.DictWriter(csv_file, header, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(
            dict(zip(get_standard_header(SCHEMAS[table]), row)) for row in rows
        )


def test_reordered_and_extra_columns_produce_same_reports(spark, tmp_path):
    moods = ["Sad", "Happy", "Happy"]
    tables = {
        "songs_metadata": [
            (f"0{n}", "a,\nb", "Ann", f"G{n % 2}", moods[n % 3]) for n in range(9)
        ],
        "listening_logs": [
            (f"u{n % 4}", f"0{n % 7}", at(f"03-30 {n:02d}"), n) for n in range(15)
        ],
    }
    for table, rows in tables.items():
        columns = list(get_standard_header(SCHEMAS[table]))
        folder = tmp_path / "csv" / table
        write_csv(folder / "plain.csv", table, rows[::3], columns)
        write_csv(
            folder / "odd [name] 100%.csv", table, rows[1::3], columns[::-1], "\ufeff"
        )
        write_csv(
            folder / "extra.csv", table, rows[2::3], ["SONG_ID", "a.b", *columns, ""]
        )
    reports = []
    for data_dir in (tmp_path / "csv", write_tables(tmp_path / "parquet", **tables)):
        run_all_reports(spark, data_dir, str(data_dir / "out"))
        files = (data_dir / "out").glob("*/*.csv")
        reports.append(
            {(f.parent.name, line) for f in files for line in f.read_text().split("\n")}
        )
    assert reports[0] == reports[1] and len({report for report, _ in reports[0]}) == 6
    loaded_df = csv_load_by_header(spark, tmp_path / "csv", str(tmp_path / "typed"))
    assert ("song", "mood,genre,artist,title,song_id") in collect_sorted_rows(
        loaded_df, "kind", "header"
    )
    for table, rows in tables.items():
        assert collect_sorted_rows(
            Tables(spark, tmp_path / "typed").read(table)
        ) == sorted(rows)


def test_missing_column_error_includes_file_name(spark, tmp_path):
    folder = tmp_path / "songs_metadata"
    write_csv(folder / "good.csv", "songs_metadata", [], list(SONG_COLUMNS))
    write_csv(folder / "short.csv", "songs_metadata", [], [*SONG_COLUMNS[:-1], "Mood"])
    with pytest.raises(ValueError, match="short.csv lacks the column mood"):
        Tables(spark, tmp_path).read("songs_metadata")


def test_duplicate_file_names_are_disambiguated_by_folder(spark, tmp_path):
    for folder in "ab":
        write_lines(tmp_path / folder, [("plays.csv", 1, folder)])
    lines_df = read_lines(spark, f"{tmp_path}/*/plays.csv")
    assert collect_sorted_rows(lines_df) == [
        ("a/plays.csv", 1, "a"),
        ("b/plays.csv", 1, "b"),
    ]
    assert collect_sorted_rows(read_lines(spark, f"{tmp_path}/a/plays.csv")) == [
        ("plays.csv", 1, "a")
    ]


def test_stored_catalog_is_readable_as_input_table(spark, odd, tmp_path):
    stored_rows = collect_sorted_rows(
        catalog_upsert(spark, odd, str(tmp_path)), *SONG_COLUMNS
    )
    assert (
        collect_sorted_rows(Tables(spark, {"songs_metadata": tmp_path}).songs)
        == stored_rows
        != []
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="songs_metadata"):
        Tables(spark, tmp_path).read("songs_metadata")


def test_exported_catalog_is_readable_by_stdlib_csv(spark, odd, tmp_path):
    for _ in range(2):
        csv_export_catalog(spark, odd, str(tmp_path), single_file=True)
    [file] = tmp_path.glob("*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file, strict=True)
    songs = [
        [value or "" for value in song]
        for song in make_edge_case_tables()["songs_metadata"]
    ]
    assert header == ["song_id", "title", "artist", "genre", "mood"]
    assert sorted(records) == sorted(songs)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [("big.csv", line_no, "x" * (line_no % 7)) for line_no in range(1, 2001)]
    write_lines(tmp_path, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == lines
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("job", "lines", "table"),
    [
        (csv_scan_logs, "log_csv_lines", "listening_logs"),
        (csv_scan_songs, "song_csv_lines", "songs_metadata"),
    ],
)
def test_raw_files_and_lines_table_load_identically(
    spark, odd, tmp_path, job, lines, table
):
    write_lines(tmp_path / "raw", make_edge_case_tables()[lines])
    scan_df = job(spark, {lines: tmp_path / "raw"}, str(tmp_path / "out"))
    assert_matches_sql(scan_df, job, odd)
    loaded_df = Tables(spark, tmp_path / "out").read(table)
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        scan_df.filter("status = 'ok'"), *loaded_df.columns
    )
    invalid_df = scan_df.filter("status != 'ok'").select(
        "file_name", "line_no", "status"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    ) == collect_sorted_rows(
        Tables(spark, odd).read(lines).join(invalid_df, ["file_name", "line_no"])
    )


def test_every_row_is_cleaned_or_quarantined_unchanged(spark, odd, tmp_path):
    logs_df = Tables(spark, odd).logs
    clean_df = clean_listening_logs(spark, odd, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (
        clean_df.agg(F.sum("copies")).first()[0] + quarantine_df.count()
        == logs_df.count()
    )
    assert quarantine_df.drop("reason").exceptAll(logs_df).isEmpty()


def test_enriched_log_is_partitioned_by_date(spark, odd, tmp_path):
    dates_df = enrich_logs(spark, odd, str(tmp_path)).select("play_date").distinct()
    assert len(list(tmp_path.glob("play_date=*"))) == dates_df.count()
    assert (None,) in collect_sorted_rows(dates_df)


def test_merge_resumes_without_rewriting_files(spark, odd, tmp_path):
    tables = Tables(spark, odd)
    store_path = str(tmp_path)
    seed_stored_log(tables.logs, store_path)
    merge_plays(tables.incoming.filter("duration_sec > 200"), store_path)
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert_matches_sql(
        merge_incoming_plays(spark, odd, store_path), merge_incoming_plays, odd
    )
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert_matches_sql(
        merge_incoming_plays(spark, odd, store_path), merge_incoming_plays, odd
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_after


def test_song_stats_resume_without_historical_log(spark, odd, empty, tmp_path):
    partial_df = incremental_song_stats(
        spark, odd, str(tmp_path), through=date(2025, 3, 8)
    )
    assert collect_sorted_rows(partial_df.agg(F.max("last_delivery"))) == [
        (date(2025, 3, 8),)
    ]
    empty_log_inputs = {
        "listening_logs": empty / "listening_logs.parquet",
        "incoming_plays": odd / "incoming_plays.parquet",
    }
    for _ in range(2):
        stats_df = incremental_song_stats(spark, empty_log_inputs, str(tmp_path))
        assert_matches_sql(stats_df, incremental_song_stats, odd)


def test_song_stats_include_new_rows_for_partially_processed_day(spark, tmp_path):
    feed = [
        ("u", "s", None, None, at("04-06 00:30")),
        ("u", "t", None, 7, at("04-06 00:30")),
    ]
    new_rows = [
        ("u", "s", None, 10, at("04-06 09:00")),
        ("u", "s", None, 30, at("04-07")),
    ]
    for rows in (feed, feed + new_rows[:1], feed + new_rows):
        data_dir = write_tables(tmp_path / "data", incoming_plays=rows)
        stats = collect_sorted_rows(
            incremental_song_stats(spark, data_dir, str(tmp_path / "stats"))
        )
    assert stats == [
        ("s", 3, 2, 20.0, date(2025, 4, 7)),
        ("t", 1, 1, 7.0, date(2025, 4, 6)),
    ]


def test_catalog_updates_are_order_independent_and_idempotent(spark, odd, tmp_path):
    tables = Tables(spark, odd)
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.seed(tables.songs)
    catalog.apply(tables.updates.filter("removed"))
    catalog.apply(tables.updates.filter("NOT removed"))
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert_matches_sql(catalog_upsert(spark, odd, str(tmp_path)), catalog_upsert, odd)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_chart_rerun_overwrites_only_partitions_in_date_range(spark, odd, tmp_path):
    rolling_weekly_top_songs(spark, odd, str(tmp_path))
    mtimes_before = get_parquet_mtimes(tmp_path)
    date_range = {"first": date(2025, 3, 20), "last": date(2025, 3, 21)}
    charts_df = rolling_weekly_top_songs(spark, odd, str(tmp_path), **date_range)
    assert_matches_sql(charts_df, rolling_weekly_top_songs, odd)
    overwritten = {
        file.parent.name
        for file in mtimes_before.keys() ^ get_parquet_mtimes(tmp_path).keys()
    }
    assert overwritten == {"chart_date=2025-03-20", "chart_date=2025-03-21"}


def test_chart_rerun_removes_dates_with_no_remaining_plays(spark, tmp_path):
    logs = [("u", "s", at(f"03-{day}"), 200) for day in (10, 11, 12)]
    output = str(tmp_path / "out")
    rolling_weekly_top_songs(spark, write_tables(tmp_path, listening_logs=logs), output)
    date_range = {"first": date(2025, 3, 10), "last": date(2025, 3, 11)}
    data_dir = write_tables(tmp_path, listening_logs=logs[:1])
    charts_df = rolling_weekly_top_songs(spark, data_dir, output, **date_range)
    assert collect_sorted_rows(charts_df, "chart_date") == [
        (date(2025, 3, 10),),
        (date(2025, 3, 12),),
    ]


class TestKeyedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"], compact_after=3)
        table.upsert(
            0, make_df(spark, self.SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)])
        )
        return table

    def test_keys_are_replaced_deleted_and_restored_across_compaction(
        self, spark, table
    ):
        expected = {"a": [1, 2], "b": [3], None: [4]}
        steps = [("a", "b"), (None, "a"), ("b", "b"), ("a", None), ("c", "unknown")]
        for version, (upsert_key, delete_key) in enumerate(steps, start=1):
            upsert_df, delete_df = (
                make_df(spark, self.SCHEMA, [(key, version)])
                for key in (upsert_key, delete_key)
            )
            table.upsert(version, upsert_df, delete=delete_df)
            expected.pop(delete_key, None)
            expected[upsert_key] = [version]
            assert set(collect_sorted_rows(table.read())) == {
                (k, v) for k in expected for v in expected[k]
            }

    def test_upsert_skips_already_applied_version(self, spark, table):
        rows_before = collect_sorted_rows(table.read())
        table.upsert(0, make_df(spark, self.SCHEMA, [("a", 9)]))
        assert collect_sorted_rows(table.read()) == rows_before

    def test_write_is_not_visible_until_index_is_committed(
        self, spark, table, tmp_path
    ):
        rows_before = collect_sorted_rows(table.read())
        upsert_df = make_df(spark, self.SCHEMA, [("b", 9)])
        table.upsert(1, upsert_df)
        max(tmp_path.glob("_index/*.json")).unlink()
        table = KeyedTable.open(spark, str(tmp_path))
        assert (table.version(), collect_sorted_rows(table.read())) == (0, rows_before)
        table.upsert(1, upsert_df)
        assert collect_sorted_rows(table.read(among=upsert_df.select("key"))) == [
            ("b", 9)
        ]

    def test_missing_snapshot_or_index_raises(self, spark, table, tmp_path):
        table.upsert(1, make_df(spark, self.SCHEMA, [("b", 9)]))
        shutil.rmtree(min(tmp_path.glob("_rows/write=*")))
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            table.read()
        for index_file in tmp_path.glob("_index/*.json"):
            index_file.unlink()
        with pytest.raises(FileNotFoundError, match="lost its index"):
            KeyedTable.open(spark, str(tmp_path))

    def test_key_lookup_prunes_partitions(self, spark, table, capsys):
        table.upsert(1, make_df(spark, self.SCHEMA, [(str(n), n) for n in range(40)]))
        matched_df = table.read(among=make_df(spark, "key string", [("7",)]))
        matched_df.explain("formatted")
        assert re.search(r"PartitionFilters: .*part#\d+ = \d", capsys.readouterr().out)
        partitions_read = [
            {Path(f).parent.name for f in df.inputFiles()}
            for df in (matched_df, table.read())
        ]
        assert (collect_sorted_rows(matched_df), *map(len, partitions_read)) == (
            [("7", 7)],
            1,
            4,
        )

    def test_repeated_upserts_compact_only_affected_partition(self, spark, tmp_path):
        schema = "hour timestamp_ntz, value int"
        table = KeyedTable(spark, str(tmp_path), schema, ["hour"])
        table.upsert(0, make_df(spark, schema, [(at("03-01"), 0), (at("03-02"), 0)]))
        unaffected_files = list(tmp_path.glob("_rows/*/part=20148/*.parquet"))
        for version in range(1, 21):
            table.upsert(
                version, make_df(spark, schema, [(at("03-02 05:00"), version)])
            )
        assert (
            list(tmp_path.glob("_rows/*/part=20148/*.parquet"))
            == unaffected_files
            != []
        )
        assert len(table.read().inputFiles()) == 1 + 1 + 4
        expected = [(at("03-01"), 0), (at("03-02"), 0), (at("03-02 05:00"), 20)]
        assert collect_sorted_rows(table.read()) == expected
        assert table.read(since=date(2025, 3, 2)).count() == 2


def test_materialize_uses_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            ensure_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
