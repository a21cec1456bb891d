"""Read and write CSV files with headers: UTF-8, RFC 4180 quoting, no trimming or schema inference."""

import csv
import re
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from playtally.sources import filesystem
from playtally.sources.scratch import materialize

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps schema column names to CSV header names where they differ.
HEADER_NAMES = {"played_at": "timestamp"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = False,
    header_column: str | None = None,
) -> DataFrame:
    """Read CSV files into ``schema``, matching each file's columns by exact header name.

    Column order and extra columns may vary between files, but a missing column raises an error.
    Empty fields and values that cannot be parsed as their type become null. ``multi_line`` allows
    line breaks inside quoted values but makes files unsplittable. If set, ``header_column`` names
    an added column containing the comma-separated header of each row's source file.
    """
    files_by_header = group_files_by_header(spark, path, schema)
    dfs = []
    for header, files in files_by_header.items():
        paths = (
            path
            if len(files_by_header) == 1
            else [re.sub(r"[][{}*?\\]", r"\\\g<0>", f) for f in files]
        )
        df = read_files_with_header(spark.read, paths, schema, header, multi_line)
        metadata_cols = {header_column: lit(",".join(header))} if header_column else {}
        dfs.append(df.withColumns(metadata_cols))
    return reduce(DataFrame.unionByName, dfs)


def stream_csv(
    spark: SparkSession,
    reader: DataStreamReader,
    path: str,
    schema: StructType,
    multi_line: bool,
) -> DataFrame:
    """Stream CSV files that share one header, in any column order. Fail on a header mismatch."""
    header, *other_headers = group_files_by_header(spark, path, schema)
    if other_headers:
        raise ValueError(f"the files of the stream {path} have different headers")
    return read_files_with_header(
        reader.option("enforceSchema", False), path, schema, header, multi_line
    )


def group_files_by_header(
    spark: SparkSession, path: str, schema: StructType
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by header. If there are no files, map the standard header to an empty list."""
    first_line = min_by("value", "serial").alias("line")
    headers_df = (
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0 AND trim(value) != ''")
        .select(
            "value",
            "_metadata.file_path",
            monotonically_increasing_id().alias("serial"),
        )
        .groupBy("file_path")
        .agg(first_line)
        .groupBy("line")
        .agg(collect_list("file_path"))
    )
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    for line, files in headers_df.collect():
        header = tuple(next(csv.reader([line.removeprefix("\ufeff")])))
        files_by_header.setdefault(header, []).extend(map(unquote, files))
        for name in get_standard_header(schema):
            if header.count(name) != 1:
                reason = "repeats" if name in header else "lacks"
                raise ValueError(f"{unquote(min(files))} {reason} the column {name}")
    return files_by_header or {get_standard_header(schema): []}


def get_standard_header(schema: StructType) -> tuple[str, ...]:
    """Return the header that ``write_csv`` writes for ``schema``."""
    return tuple(HEADER_NAMES.get(name, name) for name in schema.names)


def read_files_with_header(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    schema: StructType,
    header: tuple[str, ...] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a known header, defaulting to the standard header."""
    column_types = dict(
        zip(get_standard_header(schema), (field.dataType for field in schema))
    )
    fields = [
        StructField(name, column_types.get(name, StringType()))
        for name in header or column_types
    ]
    # Extra columns are never read, so their names only need to be unique (case-insensitively).
    used_names = {name.lower() for name in column_types}
    for field in (field for field in fields if field.name not in column_types):
        while field.name.lower() in used_names:
            field.name += "_"
        used_names.add(field.name.lower())
    df = (
        reader.schema(StructType(fields))
        .options(**CSV_OPTIONS, multiLine=multi_line)
        .csv(paths)
    )
    return df.select(*column_types).toDF(*schema.names)


def write_csv(frame: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Overwrite the directory at ``path`` with CSV files with headers and return the written data.

    Sort order is preserved across part files in filename order. ``single_file`` repartitions the
    result to one partition, which loses row order but keeps upstream stages parallel; use it only
    for human-readable reports. In that mode, ``frame`` itself is returned to avoid reading the file
    back in a single task, so it should be cheap to recompute.
    """
    # Cast timestamps to strings so fractional seconds are written only when nonzero.
    timestamp_cols = [name for name, dtype in frame.dtypes if dtype == "timestamp_ntz"]
    output_df = frame.withColumns(
        {name: col(name).cast("string") for name in timestamp_cols}
    )
    output_df = output_df.repartition(1) if single_file else output_df
    output_df.withColumnsRenamed(HEADER_NAMES).write.mode("overwrite").options(
        **CSV_OPTIONS
    ).csv(path)
    if single_file:
        return frame
    # Use a unique null sentinel so quoted empty strings are not read back as null.
    return read_files_with_header(
        frame.sparkSession.read.option("nullValue", uuid4().hex), path, frame.schema
    )


def with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    """Add the source file name and split offset to batch or streaming lines read from ``path``.

    File names are relative to the input root directory, so they never collide.
    """
    root_pattern = f"^[^/]*+(//[^/]*+)?+(/[^/]++){{{filesystem.depth(text_df.sparkSession, path)}}}/"
    encoded_path = replace(
        regexp_replace("_metadata.file_path", root_pattern, ""), lit("+"), lit("%2B")
    )
    return text_df.select(
        url_decode(encoded_path).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert ``with_file_metadata`` output to ``file_name, line_no, line_text``.

    Line numbers start at 1 in each file. Lines are numbered within each split and offset by the
    line counts of preceding splits, so very large files can still be read in parallel.
    """
    split_keys = ["file_name", "split_start"]
    indexed_lines = materialize(
        lines.withColumn("serial", monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    lines_before = F.sum("lines").over(file_window) - col("lines")
    offsets = (
        indexed_lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(*split_keys, (lines_before + 1 - col("first_serial")).alias("shift"))
    )
    return indexed_lines.join(offsets, split_keys).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as ``file_name, line_no, line_text``."""
    return assign_line_numbers(with_file_metadata(spark.read.text(path), path))
