"""Detect and redact PII in a DataFrame of documents."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from playtally.defaults import SEED
from playtally.llm.arrays import slices_by_size
from playtally.llm.columns import valid_utf8_text, with_struct_fields
from playtally.llm.pii.examples import generate_labelled_examples
from playtally.llm.pii.network import Network
from playtally.llm.pii.patterns import KINDS, Span, pattern_spans
from playtally.llm.pii.tagger import (
    TRAINING_STEPS,
    filter_new_spans,
    tag_texts,
    train_tagger,
)
from playtally.operators.ranking import get_top_k

_PASSAGE_LENGTH = 300
_NUM_EXAMPLES = 8000
_BYTES_PER_BATCH = 2_000_000
_SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"


def fit_tagger(
    docs: DataFrame,
    sample_size: int = 1000,
    steps: int = TRAINING_STEPS,
    seed: int = SEED,
) -> Network:
    """Train a tagger on synthetic examples built from at most ``sample_size`` corpus passages.

    If hand-labelled spans are available, pass them to ``tagger.train_tagger`` instead.
    """
    text_hash = xxhash64("text", lit(seed))
    max_offset = length("text") - _PASSAGE_LENGTH
    start = pmod(F.hash(text_hash), greatest(max_offset, lit(1))) + 1
    sample_modulus = max(docs.count() // sample_size, 1)
    sample_df = (
        docs.filter((col("text") != "") & (text_hash % sample_modulus == 0))
        .select(
            text_hash.alias("draw"),
            substring("text", start, _PASSAGE_LENGTH).alias("passage"),
        )
        .distinct()
    )
    passages = [
        row.passage for row in get_top_k(sample_df, ["draw"], sample_size).collect()
    ]
    return train_tagger(
        generate_labelled_examples(passages, _NUM_EXAMPLES, seed), seed, steps
    )


def find_personal_data(docs: DataFrame, network: Network) -> DataFrame:
    """Detect PII in ``text``, adding ``pattern_spans`` (regex) and ``spans`` (regex and network).

    Both are arrays of ``kind, start, end`` with code point offsets, sorted in ``KINDS`` order and
    then by start. The network scans every character, and only ever adds to the regex matches.

    Null or empty text has no spans, and runtime is linear in text length. Rows are scanned
    independently, including duplicates, and empty input gives empty output. Existing columns are
    preserved unless an output column of the same name replaces them. No shuffle is required.
    """

    @arrow_udf(f"struct<pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_type = pa.list_(
            pa.struct({"kind": "string", "start": "int32", "end": "int32"})
        )
        results = [
            (regex_spans, all_spans)
            for _, regex_spans, all_spans in _scan(texts, network)
        ]
        return pa.array(
            results, pa.struct({"pattern_spans": spans_type, "spans": spans_type})
        )

    return with_struct_fields(docs, detect_spans(valid_utf8_text()))


def redact_personal_data(docs: DataFrame, network: Network) -> DataFrame:
    """Replace PII that ``find_personal_data`` finds in ``text`` with placeholders like ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Null text and all other data is unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        masked = [
            _mask_spans(text, spans) if spans else None
            for text, _, spans in _scan(texts, network)
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn("text", coalesce(redact(valid_utf8_text()), "text"))


def _scan(
    texts: pa.Array, network: Network
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield each text with its regex spans and its combined regex and network spans."""
    for batch_slice in slices_by_size(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
    ):
        batch = texts[batch_slice].to_pylist()
        for text, predicted_spans in zip(batch, tag_texts(network, batch)):
            regex_spans = pattern_spans(text)
            all_spans = regex_spans + filter_new_spans(predicted_spans, regex_spans)
            yield text, regex_spans, sorted(
                all_spans, key=lambda span: (KINDS.index(span.kind), span.start)
            )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
