"""Packing of documents into fixed-length training sequences with little padding.

A document is split into chunks only if it exceeds the sequence length. The packing plan is computed
from the histogram of chunk lengths (see ``packing_plan``). Each chunk is then assigned by its row
number in a distributed sort by length, so skewed lengths don't overload a single task.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from playtally.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from playtally.llm.packing_plan import plan_packs
from playtally.llm.tokenizer import (
    END_ID,
    ID_TYPE,
    EncodedBatch,
    encode_documents,
    broadcast_tokenizer,
    prepare_texts,
)
from playtally.operators.ranking import with_global_row_number
from playtally.sources.scratch import materialize

CONTEXT_LENGTH = 1024

_SLOT_COLUMNS = (
    "length",
    "first",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize, chunk and pack documents. See ``assemble_sequences`` for the output schema."""
    chunks = chunk_documents(docs, tokenizer_path, window, end_id)
    return assemble_sequences(assign_chunks_to_sequences(chunks, window), window)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = CONTEXT_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``end_id`` to each, and split every ``window`` tokens.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and its token ``ids`` as little-endian uint32. A null or empty text produces only
    ``end_id``, and long texts are not truncated. Each row is a separate document, even if its id is
    null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _chunk_batch(batch, window)
            for batch in encode_documents(batches, tokenizer, end_id)
        )

    return prepare_texts(docs).mapInArrow(
        encode_and_chunk,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign each ``doc_id, start, length`` chunk a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are
    assigned in ``doc_id, start`` order, and duplicates each get their own position. Input columns
    are preserved unless an output column of the same name replaces them. Lengths must be between 1
    and ``window``.
    """
    rows = materialize(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            "length",
            monotonically_increasing_id().alias("row"),
        )
    )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(_build_length_histogram(rows, window))
    )
    return (
        with_global_row_number(rows, ["length", "piece.doc_id", "piece.start", "row"])
        .join(broadcast(slots), "length")
        .filter("position >= first AND position < first + pieces")
        .selectExpr(
            "piece.*",
            "first_sequence + (position - first) div per_sequence AS sequence_id",
            "first_offset + (position - first) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate chunks into ``sequence_id, ids, doc_ids, lengths`` rows, zero-padding ``ids``.

    ``lengths`` gives the attention mask boundaries. A sequence has at most ``window`` chunks.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            call_function("rpad", token_ids, lit(window * ID_TYPE.itemsize)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _chunk_batch(batch: EncodedBatch, window: int) -> pa.RecordBatch:
    doc_lengths = np.diff(batch.offsets)
    chunk_counts = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": batch.doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(batch.ids, sizes_to_offsets(lengths)),
        }
    )


def _build_length_histogram(chunks: DataFrame, window: int) -> np.ndarray:
    length_bin = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces don't have a length of 1 to {window}")
    return histogram


def _build_slot_table(histogram: np.ndarray) -> pa.Table:
    """Build the packing plan as ranges of chunk row numbers, one per distinct length in each pack.

    The table size is bounded by the window: at most ``window`` packing strategies are used, each
    length splits only a few packs when its chunks run out, and a pack has fewer than
    ``sqrt(2 * window)`` distinct lengths.
    """
    next_row = (sizes_to_offsets(histogram) + 1).tolist()
    sequence_id = 0
    slots = []
    for lengths, repeats in plan_packs(histogram):
        offset = 0
        for length, count in Counter(lengths).items():
            slots.append(
                (length, next_row[length], count * repeats, count, sequence_id, offset)
            )
            next_row[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
