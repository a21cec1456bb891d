"""Executor-side text tokenization with the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from playtally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_binary_array,
    slices_by_size,
)
from playtally.llm.columns import valid_utf8_text

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
END_ID = 0

_MAX_DEFINITION_BYTES = 100_000_000
_BYTES_PER_BATCH = 1_000_000
_CHUNKS_PER_RUN = 128
_MOST_REMEMBERED = 200_000
_LONGEST_REMEMBERED = 64


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of documents, with per-document offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give a tokenizer file, or set TOKENIZER_DIR to the folder that has it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file, so that it only needs to exist on the driver."""
    if Path(path).stat().st_size > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` for ``encode_documents``, making the text non-null, valid UTF-8."""
    return docs.select(col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))


def encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[EncodedBatch]:
    """Encode batches of documents in order, a megabyte at a time."""
    for batch in batches:
        # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
        if "encoder" not in (worker_state := tokenizer.value):
            worker_state["encoder"] = Encoder(worker_state["definition"])
        for doc_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BATCH
        ):
            ids, offsets = worker_state["encoder"].encode(batch["text"][doc_slice])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield EncodedBatch(
                batch["doc_id"][doc_slice],
                terminated_ids,
                offsets + np.arange(len(offsets)),
            )
        pa.default_memory_pool().release_unused()


class Encoder:
    """Tokenizer wrapper that caches token ids per word, with the same output as whole-text encoding.

    A plain byte-level tokenizer never merges a word with the whitespace after it, so texts are
    split there and each chunk's ids are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._token_bytes = (
            _token_bytes(config) if _is_plain_byte_level(config) else None
        )
        self._known_chunks = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        if self._token_bytes is None:
            return self._encode_whole(texts.to_pylist())
        data, text_offsets = from_binary_array(texts, np.uint8)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, chunk_offsets = from_binary_array(
            self._recall(to_binary_array(data, boundaries)), ID_TYPE
        )
        return ids, chunk_offsets[boundaries.searchsorted(text_offsets)]

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return ids, sizes_to_offsets([len(encoding) for encoding in encodings])

    def _recall(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Look up or encode chunks. A full cache evicts its newer half, as common words occur early."""
        n_cached = len(self._known_chunks)
        indexed = pa.concat_arrays([self._known_chunks, chunks]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(indexed.dictionary[n_cached:])]
        )
        retained = slice(_MOST_REMEMBERED // 2 if len(ids) > _MOST_REMEMBERED else None)
        is_cacheable = pc.less_equal(
            pc.binary_length(indexed.dictionary), _LONGEST_REMEMBERED
        )
        self._known_chunks = indexed.dictionary.filter(is_cacheable)[retained]
        self._known_ids = ids.filter(is_cacheable)[retained]
        return ids.take(indexed.indices[n_cached:])

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Encode chunks, concatenating them at safe word boundaries to reduce per-call overhead."""
        data, offsets = from_binary_array(chunks, np.uint8)
        can_merge = _word_ends(data)[offsets]
        can_merge[::_CHUNKS_PER_RUN] = False
        runs = to_binary_array(data, offsets[~can_merge]).cast(pa.string())
        ids, _ = self._encode_whole(runs.to_pylist())
        return to_binary_array(
            ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check that tokens reproduce the text byte for byte and never extend past the end of a word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "dropout"),
            )
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Mark UTF-8 byte positions where a space or line feed follows known non-whitespace.

    Printable ASCII and two-byte characters from U+00C0 up are known to be non-whitespace. Positions
    after other characters aren't marked, which only makes chunks longer.
    """
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_word_end
