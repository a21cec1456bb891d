"""Test that token IDs round-trip through the tokenizer cache, Simple-8b codec and shard files."""

from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm.queries import stored_token_ids
from playtally.llm.simple8b import COUNTS, WIDTHS, decode, encode
from playtally.llm.token_files import (
    deserialize_shard,
    read_token_files,
    write_token_files,
)
from playtally.llm.tokenizer import Encoder, default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x85\u00a0\u2003\u3000\x1caé×漢😀1.'",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("playtally.llm.tokenizer._MOST_REMEMBERED", 40)
    monkeypatch.setattr("playtally.llm.tokenizer._LONGEST_REMEMBERED", 9)
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @deterministic_settings
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_packs_a_full_word(selector):
    max_id = min(2 ** int(WIDTHS[selector]) - 2, 2**32 - 2)
    ids = np.full(COUNTS[selector], max(max_id, 0), np.uint32)
    encoded = encode(ids, escape_bits=32)
    assert (encoded.words >> 60).tolist() == [selector]
    assert np.array_equal(decode(encoded), ids)


def test_large_id_is_escaped_without_increasing_bit_width():
    encoded = encode(np.array([5] * 7 + [2**32 - 1] + [6] * 12, np.uint32))
    assert (len(encoded.words), encoded.escapes.tolist()) == (1, [2**32 - 1])


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8), st.data()
)
def test_any_range_decodes_losslessly(runs, data):
    rng = np.random.default_rng(1)
    chunks = [rng.integers(2**bits, size=size, dtype=np.uint32) for bits, size in runs]
    ids = np.concatenate([np.empty(0, np.uint32), *chunks])
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    encoded = encode(ids)
    assert np.array_equal(decode(encoded), ids)
    assert np.array_equal(decode(encoded, start, stop), ids[start:stop])


def test_token_files_round_trip_documents_in_order(spark, tmp_path, as_on_a_cluster):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000), *map(prose, range(30))]
    rows = [
        (-5, "same"),
        (-5, "same"),
        *enumerate(texts),
        (None, "last"),
        (None, "last"),
    ]
    output_dir = tmp_path / "with space"
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(
        docs_df, str(output_dir), default_tokenizer_path(), shard_tokens=700
    )
    shards = sorted(output_dir.glob("*.s8b"))
    (output_dir / "left-by-a-lost-executor.s8b").write_bytes(
        shards[0].read_bytes()[:70]
    )
    actual = collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    ids = reference_token_ids(text for _, text in rows)
    assert len(shards) > 8 and actual == [
        (start, doc_id, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for start, (doc_id, _), token_ids in zip(
            accumulate(map(len, ids), initial=0), rows, ids
        )
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), default_tokenizer_path())
    with pytest.raises(ValueError):
        deserialize_shard(shards[0].read_bytes()[:-1])


@pytest.mark.parametrize("rows", [[], [(7, None)]])
def test_stored_token_ids_handles_empty_table_and_null_text(spark, tmp_path, rows):
    result_df = stored_token_ids(spark, stored(documents(spark, rows), tmp_path))
    assert collect_sorted_rows(result_df) == [(7, 0, 1, crc32(bytes(4)))] * len(rows)
