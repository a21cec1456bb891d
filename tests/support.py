"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from itertools import groupby
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.jobs import Job
from playtally.operators import skew
from playtally.plain_sql import get_reference_sql
from playtally.sources.schemas import SCHEMAS


def get_sample_folder(scale_factor: str) -> Path:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale_factor}"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


@contextmanager
def cluster_planning(spark: SparkSession) -> Iterator[None]:
    """Mimic large-scale plans: disable auto-broadcast and AQE coalescing, and split hot keys."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with ExitStack() as stack, patch.multiple(
        skew, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=1
    ):
        for key, value in conf_overrides.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


def at(text: str) -> datetime:
    """Parse ``MM-DD``, with an optional time of day, as a datetime in 2025."""
    return datetime.fromisoformat(f"2025-{text}")


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, resolved_schema), resolved_schema
    )


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> Path:
    """Write all input tables as Parquet; any omitted from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_parquet_file(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return data_dir


def write_lines(output_dir: Path, lines: Iterable[tuple[str, int, str]]) -> None:
    """Write text files from ``file_name, line_no, line_text`` rows, which must be in order."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in groupby(lines, key=lambda line: line[0]):
        (output_dir / name).write_text(
            "".join(f"{text}\n" for *_, text in rows), encoding="utf-8"
        )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, f"{value:.6e}" if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def query_duckdb(
    data_dir: Path, sql: str, **dataframes: DataFrame
) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL over the tables in ``data_dir`` and any DataFrames, registered by keyword."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = data_dir / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection.sql(sql)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-14)
    return got == wanted


def assert_matches_sql(result_df: DataFrame, job: Job, data_dir: Path) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL."""
    expected = query_duckdb(data_dir, get_reference_sql(job))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())
