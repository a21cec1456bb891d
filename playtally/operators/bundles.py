"""Executor-side Arrow helpers for ``compact``: serialization and per-partition operations."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

SCHEMA = "task int, bundle binary"

_BUFFER_BYTES = 48 << 20


def bundle(
    batches: Iterator[pa.RecordBatch], combiner: Callable[[pa.Table], pa.Table] | None
) -> Iterator[pa.RecordBatch]:
    """Buffer the batches and serialize each buffer into one ``task, bundle`` row per ``_task``.

    If given, ``combiner`` pre-aggregates each buffer before serialization.
    """
    for rows in _buffer_batches(batches):
        rows = combiner(rows) if combiner else rows
        task_ids = rows["_task"].to_numpy()
        order = np.argsort(
            task_ids.astype(np.int64) << 32 | dense_ranks(rows[0]), kind="stable"
        )
        rows, task_ids = rows.drop_columns("_task").take(order), task_ids[order]
        offsets = np.flatnonzero(np.diff(task_ids, prepend=-1))
        bundles = [
            _serialize_compressed(rows[start:end])
            for start, end in pairwise([*offsets, len(rows)])
        ]
        yield pa.record_batch({"task": task_ids[offsets], "bundle": bundles})


def deserialize_bundles(bundles: pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    """Deserialize Parquet bundles into a single table with the given schema."""
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in bundles
    )
    tables = [file.read(use_threads=False) for file in files] or [schema.empty_table()]
    return pa.concat_tables(tables).combine_chunks().cast(schema)


def dense_ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Return the 1-based dense rank of each value. Strings are ordered by code point."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )


def sort_by_first_column(rows: pa.Table) -> pa.Table:
    """Sort rows by the first column to improve compression."""
    return rows.take(np.argsort(dense_ranks(rows[0]), kind="stable"))


def summed(rows: pa.Table, measures: Sequence[str] = ()) -> pa.Table:
    """Sum ``measures`` grouped by all other columns, or deduplicate if there are no measures."""
    keys = [name for name in rows.column_names if name not in measures]
    sums = rows.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in measures]
    )
    return sums.rename_columns({f"{name}_sum": name for name in measures}).select(
        rows.column_names
    )


def join_lookup(
    rows: pa.Table, lookup: pa.Table, key: str, keep_unmatched: bool
) -> pa.Table:
    """Join ``rows`` to ``lookup`` on ``key``. The lookup may contain list columns."""
    lookup_index = pa.table({key: lookup[key], "_place": np.arange(len(lookup))})
    how = "left outer" if keep_unmatched else "inner"
    joined = rows.join(lookup_index, key, join_type=how, use_threads=False)
    for name in lookup.drop_columns(key).column_names:
        joined = joined.append_column(name, lookup[name].take(joined["_place"]))
    return joined.drop_columns("_place")


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_compressed(rows: pa.Table) -> bytes:
    encodings, sink = {}, pa.BufferOutputStream()
    for idx, field in enumerate(rows.schema):
        if pa.types.is_string(field.type):
            encodings[field.name] = (
                "DELTA_LENGTH_BYTE_ARRAY" if idx else "DELTA_BYTE_ARRAY"
            )
        elif pa.types.is_integer(field.type):
            encodings[field.name] = (
                "BYTE_STREAM_SPLIT" if idx else "DELTA_BINARY_PACKED"
            )
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        rows, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
