"""Train the PII tagger on labelled spans and run sliding-window inference over full texts."""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playtally.llm.arrays import sizes_to_offsets, concat_ranges
from playtally.llm.pii.examples import Example
from playtally.llm.pii.network import Network, decode, init_network, to_symbols, train
from playtally.llm.pii.patterns import KINDS, Span, is_valid

TRAINING_STEPS = 500

# Each window predicts tags for its core; the margins overlap adjacent cores to provide context.
_CORE, _MARGIN = 208, 24
_WINDOWS_PER_BATCH = 1024
_TRAINING_WINDOW, _TRAINING_BATCH = 64, 48


def train_tagger(
    examples: Sequence[Example], seed: int, steps: int = TRAINING_STEPS
) -> Network:
    """Train a new network on randomly sampled windows of the examples."""
    symbols = to_symbols(
        "\n".join(text for text, _ in examples).ljust(_TRAINING_WINDOW)
    )
    tags, offset = np.zeros(len(symbols), np.uint8), 0
    for text, spans in examples:
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 1 + KINDS.index(kind)
        offset += len(text) + 1
    rng = np.random.default_rng(seed)
    window_starts = rng.integers(
        len(symbols) - _TRAINING_WINDOW + 1, size=(steps, _TRAINING_BATCH)
    )
    indices = (
        starts + np.arange(_TRAINING_WINDOW)[:, None] for starts in window_starts
    )
    return train(
        init_network(1 + len(KINDS), rng),
        [(symbols[idx], tags[idx]) for idx in indices],
    )


def tag_texts(network: Network, texts: Sequence[str]) -> list[list[Span]]:
    """Return the valid predicted spans for each text, independent of other texts in the batch.

    Every character is in the core of one window, and those near a core boundary also appear in a
    second window. Predictions are merged over the full text: each character takes its tag from the
    window with the most surrounding context, tagged runs are joined across windows, and each run's
    kind is chosen by majority vote of its characters.
    """
    window_counts = np.array([-(-len(text) // _CORE) for text in texts], np.int64)
    widths = window_counts * _CORE + 2 * _MARGIN
    padded = "".join(
        (" " * _MARGIN + text).ljust(width) for text, width in zip(texts, widths)
    )
    starts = (
        np.repeat(sizes_to_offsets(widths)[:-1], window_counts)
        + concat_ranges(0 * window_counts, window_counts) * _CORE
    )
    windows = sliding_window_view(
        to_symbols(padded + " " * 2 * _CORE), _CORE + 2 * _MARGIN
    )
    core_tags = np.empty((len(starts), _CORE), np.uint8)
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(offset, offset + _WINDOWS_PER_BATCH)
        core_tags[batch] = decode(network, windows[starts[batch]].T.copy())[
            _MARGIN:-_MARGIN
        ].T
    tag_sequences = np.split(
        core_tags.ravel(), sizes_to_offsets(window_counts)[1:-1] * _CORE
    )
    return [
        _decode_spans(text, tags[: len(text)])
        for text, tags in zip(texts, tag_sequences)
    ]


def filter_new_spans(
    candidates: Sequence[Span], existing: Sequence[Span]
) -> list[Span]:
    """Drop candidates that are contained in an existing span or overlap one of the same kind.

    Within each kind, ``existing`` must be sorted and non-overlapping.
    """
    by_kind = (
        [[span for span in existing if span.kind == kind] for kind in KINDS]
        if candidates
        else []
    )

    def is_redundant(span: Span, others: list[Span]) -> bool:
        idx = bisect_left(others, span.end, key=lambda other: other.start)
        if not idx:
            return False
        kind, start, end = others[idx - 1]
        return (
            end > span.start
            if kind == span.kind
            else start <= span.start and span.end <= end
        )

    return [
        span
        for span in candidates
        if not any(is_redundant(span, others) for others in by_kind)
    ]


def _decode_spans(text: str, tags: np.ndarray) -> list[Span]:
    if not tags.any():
        return []
    span_bounds = np.flatnonzero(
        np.diff(tags > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    spans = (
        Span(KINDS[np.bincount(tags[start:end]).argmax() - 1], start, end)
        for start, end in span_bounds.tolist()
    )
    return [span for span in spans if is_valid(span.kind, text[span.start : span.end])]
