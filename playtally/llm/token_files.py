"""Read and write a corpus as binary shards of Simple-8b token ids, in ascending ``doc_id`` order.

A directory holds the shards and a Parquet table ``manifest`` of ``file, n_docs, n_tokens, start``,
where ``start`` is the shard's global token offset. Each task attempt writes unique file names and
Spark commits the manifest last, so shards orphaned by a lost executor are never read.

Shards are little-endian. The magic ``SIMPLE8B`` is followed by six uint64 counts: tokens,
documents, documents with a non-null id, blocks, words and escapes. Next are four int64 sections:
document ids, per-document token offsets, per-block word offsets and per-block escape offsets. Each
offset list ends with its total. The last two sections are the uint64 words and uint32 escaped ids.
"""

import struct
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from playtally.llm.arrays import to_binary_array, sizes_to_offsets, slices_by_size
from playtally.llm.simple8b import PackedSequence, decode, encode
from playtally.llm.tokenizer import (
    END_ID,
    ID_TYPE,
    EncodedBatch,
    encode_documents,
    broadcast_tokenizer,
    prepare_texts,
)
from playtally.operators.running import sum_before, with_running_aggregates
from playtally.sources import filesystem
from playtally.sources.scratch import materialize

SHARD_TOKENS = 2_000_000

_MAGIC = b"SIMPLE8B"
_HEADER_FORMAT = "<8s6Q"
_SECTION_TYPES = ("<i8", "<i8", "<i8", "<i8", "<u8", "<u4")
_SHARDS_PER_TASK = 8
_IDS_PER_BATCH = 500_000


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize ``doc_id, text`` rows, appending ``end_id`` to each, into a new shared directory.

    A shard holds whole documents and about ``shard_tokens`` tokens, or more for a longer document.
    A null or empty text is encoded as just ``end_id``. Rows that share an id are all written,
    ordered by text hash, and null ids sort last. Other columns are ignored, and empty input writes
    an empty manifest. Raises ``FileExistsError`` if the directory already has a manifest.
    """
    spark = docs.sparkSession
    manifest_path = f"{directory}/manifest"
    if filesystem.exists(spark, manifest_path):
        raise FileExistsError(f"{directory} already holds token files")
    write_partition = partial(
        _write_shards,
        uri=_qualify_uri(spark, directory),
        tokenizer=broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    shards = materialize(
        prepare_texts(docs)
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        .mapInArrow(
            write_partition,
            "task int, shard int, file string, n_docs bigint, n_tokens bigint",
        )
    )
    manifest = with_running_aggregates(
        shards, [], ["shard"], col("task"), start=sum_before(col("n_tokens"))
    )
    manifest.select("file", "n_docs", "n_tokens", "start").write.parquet(manifest_path)


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of shards as one ``doc_id, start, n_tokens, ids`` row per document.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian uint32 values.
    """
    manifest = spark.read.parquet(f"{directory}/manifest").select("file", "start")
    n_partitions = max(
        manifest.count() // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return manifest.repartition(n_partitions).mapInArrow(
        partial(_read_shards, uri=_qualify_uri(spark, directory)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def serialize_shard(documents: EncodedBatch) -> bytes:
    """Serialize documents to the shard format. Documents with a null id must come last."""
    packed = encode(documents.ids)
    non_null_ids = documents.doc_ids.drop_null().to_numpy()
    counts = (len(documents.doc_ids), len(non_null_ids), len(packed.word_offsets) - 1)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        packed.size,
        *counts,
        len(packed.words),
        len(packed.escapes),
    )
    offsets = (documents.offsets, packed.word_offsets, packed.escape_offsets)
    sections = zip(
        (non_null_ids, *offsets, packed.words, packed.escapes), _SECTION_TYPES
    )
    return b"".join(
        [header, *(values.astype(dtype).tobytes() for values, dtype in sections)]
    )


def deserialize_shard(data: bytes) -> tuple[pa.Array, np.ndarray, PackedSequence]:
    """Parse a shard into its document ids, document offsets and packed token ids."""
    magic, n_tokens, n_docs, n_non_null, n_blocks, n_words, n_escapes = (
        struct.unpack_from(_HEADER_FORMAT, data)
    )
    if magic != _MAGIC:
        raise ValueError("not a shard of token ids")
    counts = (n_non_null, n_docs + 1, n_blocks + 1, n_blocks + 1, n_words, n_escapes)
    sections = []
    position = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in zip(_SECTION_TYPES, counts):
        sections.append(np.frombuffer(data, dtype, count, position))
        position += sections[-1].nbytes
    non_null_ids, offsets, word_offsets, escape_offsets, words, escapes = sections
    doc_ids = pa.concat_arrays(
        [pa.array(non_null_ids), pa.nulls(n_docs - n_non_null, pa.int64())]
    )
    return (
        doc_ids,
        offsets,
        PackedSequence(n_tokens, words, escapes, word_offsets, escape_offsets),
    )


def _qualify_uri(spark: SparkSession, directory: str) -> str:
    """Return the directory's fully qualified URI, so that tasks don't treat it as a local path."""
    fs, path = filesystem.resolve_path(spark, directory)
    return fs.makeQualified(path).toUri().toASCIIString()


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex[:8]
    encoded = encode_documents(batches, tokenizer, end_id)
    for shard_index, documents in enumerate(_group_into_shards(encoded, shard_tokens)):
        filename = f"tokens-{partition_id:07d}-{shard_index:05d}-{attempt_id}.s8b"
        with fs.open_output_stream(f"{directory}/{filename}") as stream:
            stream.write(serialize_shard(documents))
        sizes = {"n_docs": [len(documents.doc_ids)], "n_tokens": [len(documents.ids)]}
        location = {
            "task": np.int32([partition_id]),
            "shard": np.int32([shard_index]),
            "file": [filename],
        }
        yield pa.record_batch(location | sizes)


def _group_into_shards(
    batches: Iterator[EncodedBatch], shard_tokens: int
) -> Iterator[EncodedBatch]:
    """Group documents into shards, ending each with the document that reaches ``shard_tokens``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else _concat_encoded(pending, batch)
        while pending.offsets[-1] >= shard_tokens:
            n_docs = pending.offsets.searchsorted(shard_tokens)
            n_tokens = pending.offsets[n_docs]
            yield EncodedBatch(
                pending.doc_ids[:n_docs],
                pending.ids[:n_tokens],
                pending.offsets[: n_docs + 1],
            )
            pending = EncodedBatch(
                pending.doc_ids[n_docs:],
                pending.ids[n_tokens:],
                pending.offsets[n_docs:] - n_tokens,
            )
    if pending is not None and len(pending.doc_ids):
        yield pending


def _concat_encoded(first: EncodedBatch, second: EncodedBatch) -> EncodedBatch:
    return EncodedBatch(
        pa.concat_arrays([first.doc_ids, second.doc_ids]),
        np.concatenate([first.ids, second.ids]),
        sizes_to_offsets(
            np.concatenate([np.diff(first.offsets), np.diff(second.offsets)])
        ),
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_stream(f"{directory}/{shard['file']}") as stream:
            doc_ids, offsets, packed = deserialize_shard(stream.read())
        for doc_slice in slices_by_size(np.diff(offsets), _IDS_PER_BATCH):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            ids = decode(packed, bounds[0], bounds[-1]).astype(ID_TYPE, copy=False)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_slice],
                    "start": shard["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds - bounds[0]),
                }
            )
