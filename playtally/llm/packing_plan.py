"""Plan sequence packing from a histogram of chunk lengths (Krell et al., 2021).

The cost depends only on the maximum sequence length, not on the number of chunks.
"""

from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import concat_ranges
from playtally.llm.nnls import solve_nnls

# Down-weight residuals for chunks below this fraction of the maximum length, as they waste little.
_SHORT_SHARE = 1 / 32


class Pack(NamedTuple):
    """A combination of chunk lengths used by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packs(histogram: np.ndarray) -> list[Pack]:
    """Return packs that contain exactly ``histogram[n]`` chunks of each length ``n``.

    The histogram's last index is the maximum sequence length. Repeat counts for all exact packings
    are fitted to the histogram, rounded, and capped by the available chunks. The remaining chunks
    are packed greedily.
    """
    max_length = len(histogram) - 1
    remaining = histogram.copy()
    packings = enumerate_exact_packings(max_length)
    weights = np.minimum(np.arange(max_length + 1) / (_SHORT_SHARE * max_length), 1)
    # Exclude full-length chunks: they need no fit, and their count would dominate the tolerance.
    repeats = solve_nnls(packings, weights, np.append(remaining[:-1], 0))
    packs = []
    for packing_idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = [length for length in packings[:, packing_idx].tolist() if length]
        max_repeats = min(
            int(remaining[length]) // lengths.count(length) for length in lengths
        )
        if num_sequences := min(round(repeats[packing_idx]), max_repeats):
            np.subtract.at(remaining, lengths, num_sequences)
            packs.append(Pack(tuple(lengths), num_sequences))
    return packs + _best_fit_decreasing(remaining)


def enumerate_exact_packings(max_length: int) -> np.ndarray:
    """Return all splits of ``max_length`` into 1-3 lengths, as descending, zero-padded columns."""
    shortest = np.arange(max_length // 3 + 1)
    num_choices = (max_length - shortest) // 2 - shortest + 1
    low = np.repeat(shortest, num_choices)
    middle = concat_ranges(shortest, num_choices)
    return np.stack([max_length - middle - low, middle, low])


def _best_fit_decreasing(histogram: np.ndarray) -> list[Pack]:
    """Pack chunks with best-fit decreasing, processing identical sequences in bulk."""
    max_length = len(histogram) - 1
    packs_by_gap: list[list[Pack]] = [[] for _ in range(max_length + 1)]

    def add_pack(lengths: tuple[int, ...], repeats: int) -> None:
        if repeats:
            packs_by_gap[max_length - sum(lengths)].append(Pack(lengths, repeats))

    add_pack((), int(histogram.sum()))
    for length in range(max_length, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            gap = next(
                gap for gap in range(length, max_length + 1) if packs_by_gap[gap]
            )
            best_pack = packs_by_gap[gap].pop()
            chunks_per_sequence = min(gap // length, remaining)
            num_sequences = min(best_pack.repeats, remaining // chunks_per_sequence)
            add_pack(best_pack.lengths + (length,) * chunks_per_sequence, num_sequences)
            add_pack(best_pack.lengths, best_pack.repeats - num_sequences)
            remaining -= chunks_per_sequence * num_sequences
    return [pack for bucket in packs_by_gap[:max_length] for pack in bucket]
