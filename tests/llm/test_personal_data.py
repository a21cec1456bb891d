"""Test the PII patterns against reference regexes, and the tagger against held-out spans.

Every address, number and key here is synthetic test data.
"""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.pii import network as net
from playtally.llm.pii.examples import generate_labelled_examples
from playtally.llm.pii.patterns import KINDS, Span, is_valid, pattern_spans
from playtally.llm.pii.scan import find_personal_data, fit_tagger, redact_personal_data
from playtally.llm.pii.tagger import filter_new_spans, tag_texts
from playtally.llm.queries import personal_data_spans
from playtally.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

KEY = "9f2c4e7a1b3d5f60718293a4b5c6d7e8f9a0b1c2"
TEXT_FRAGMENTS = [
    *"a_@.-+ (é",
    "b@c.d",
    "1",
    "25",
    "256",
    "007",
    ".1.2.3",
    "4111 1111 1111 1111",
    "+1234",
]


def reference_spans(text: str) -> list[tuple]:
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(get_digits(value)[::-1])
        )
        return (
            16 <= len(get_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in detectors.items()
        for match in re.finditer(pattern, text)
        if validator(match[0])
    ]


@pytest.fixture(scope="module")
def network(spark, sample):
    return fit_tagger(read_corpus(spark, sample))


@pytest.fixture
def untrained():
    weights = net.init_network(3, np.random.default_rng(1))
    rng = np.random.default_rng(2)
    return net.Network(
        *(array + rng.normal(scale=0.5, size=array.shape) for array in weights)
    )


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4).map("".join))
def test_patterns_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a.", "+1 ", "1.", "0"])
def test_scans_repetitive_input_in_linear_time(unit):
    assert ("email", 0, 5) in pattern_spans("a@b.c " + unit * 200_000 + ".1.1.999")


@pytest.mark.parametrize("kind", KINDS)
def test_validation_rejects_ordinary_text(kind):
    assert not is_valid(kind, "meet at noon. Licensed under version 4.0")


def test_gradients_match_finite_differences(untrained):
    rng = np.random.default_rng(3)
    symbols = rng.integers(net.NUM_SYMBOLS, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    _, gradients = net.loss_and_gradients(untrained, symbols, tags)
    for name, gradient in gradients._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = (
            untrained._replace(**{name: getattr(untrained, name) + s})
            for s in (step, -step)
        )
        loss_plus, loss_minus = (
            net.loss_and_gradients(model, symbols, tags)[0] for model in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        ), name


def test_decode_returns_most_likely_tag_sequence(untrained):
    model = untrained._replace(transitions=untrained.transitions / 5)
    symbols = np.random.default_rng(4).integers(net.NUM_SYMBOLS, size=(4, 5))
    for window, decoded_tags in zip(
        symbols.T[:, :, None], net.decode(model, symbols).T
    ):
        losses = {
            tags: net.loss_and_gradients(model, window, np.array(tags)[:, None])[0]
            for tags in product(range(3), repeat=4)
        }
        assert min(losses, key=losses.get) == tuple(decoded_tags)
        assert np.exp(-np.array([*losses.values()])).sum() == pytest.approx(1)


def test_exact_match_precision_and_recall_on_held_out_spans(network):
    examples = generate_labelled_examples(
        [prose(seed) for seed in range(20)], 1000, seed=7
    )
    tagged = tag_texts(network, [text for text, _ in examples])
    predicted = {(i, span) for i, spans in enumerate(tagged) for span in spans}
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.95 * len(predicted)
    for kind in KINDS:
        expected_for_kind = {entry for entry in expected if entry[1].kind == kind}
        assert len(predicted & expected_for_kind) > 0.8 * len(expected_for_kind), kind


def test_detects_full_span_across_window_boundaries(network):
    filler = prose(1, 100)
    texts = [f'{filler[:size]} token = "{KEY}" {filler}' for size in range(150, 430, 3)]
    expected = [[("secret", text.index(KEY), text.index(KEY) + 40)] for text in texts]
    assert tag_texts(network, ["", *texts, filler]) == [[], *expected, []]


def test_tagger_spans_only_supplement_pattern_spans():
    known_spans = [Span("email", 0, 10), Span("card", 20, 36)]
    new_spans = [Span("secret", 15, 40), Span("email", 10, 14)]
    assert (
        filter_new_spans(
            [Span("email", 5, 12), Span("phone", 22, 34), *new_spans], known_spans
        )
        == new_spans
    )


def test_documents_without_pii_are_not_flagged(spark, sample, network):
    flagged_df = find_personal_data(read_corpus(spark, sample), network).filter(
        "size(spans) > 0"
    )
    actual = collect_sorted_rows(
        flagged_df.selectExpr("text", "size(spans) - size(pattern_spans)")
    )
    assert actual and all(
        reference_spans(text) or "token =" in text.lower() for text, _ in actual
    )
    assert sum(n_added for _, n_added in actual) > 0


def test_redaction_changes_only_pii_spans(spark, network):
    prefix = prose(1, 40_000)
    pii_text = (
        f'{prefix} ann@example.com or (212) 555-0147 with token = "{KEY}" 😀 10.0.0.1'
    )
    masked_text = f'{prefix} [EMAIL] or [PHONE] with token = "[SECRET]" 😀 [IP]'
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, pii_text, pii_text]]
        )
    )
    redacted_df = redact_personal_data(docs_df, network)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(redacted_df, "text"),
        [(text,) for text in [*EDGE_CASE_TEXTS, masked_text, masked_text]],
    )
    span_counts_df = find_personal_data(docs_df, network).selectExpr(
        "size(spans)", "record"
    )
    assert (
        collect_sorted_rows(span_counts_df)
        == [(0, "extra")] * len(EDGE_CASE_TEXTS) + [(4, "extra")] * 2
    )


def test_span_offsets_are_in_code_points(spark, tmp_path):
    rows = [(1, "😀 10.0.0.1 and ann@example.com"), (2, None)]
    result_df = personal_data_spans(spark, stored(documents(spark, rows), tmp_path))
    spans = "email:15:30,ip:2:10"
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, 0, 0, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert find_personal_data(docs_df, fit_tagger(docs_df, steps=2)).isEmpty()
