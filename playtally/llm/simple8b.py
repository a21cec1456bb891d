"""Simple-8b encoding of token ids (Anh and Moffat, 2010), vectorized with NumPy.

The top four bits of a 64-bit word are a selector, which gives the count and width of the codes in
the other 60. An id is encoded as id + 1. Code 0 is the *escape*: it refers to the next entry in a
separate list of large ids. It fits every width, so one rare id doesn't widen its neighbors. Words
never cross block boundaries, and each block's word and escape offsets are recorded, so all blocks
can be encoded at once and any range can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import sizes_to_offsets

# For each selector, the number of codes in a word and their width in bits.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 1024
ESCAPE_BITS = 15

_ESCAPE = 0
_PAYLOAD_BITS = 60

# The code repeated by the zero-width (run-length) selectors. It encodes id 0, as used for padding.
_RUN_CODE = 1


class PackedSequence(NamedTuple):
    """An encoded sequence of ``size`` ids. Offsets have one entry per block, plus the end."""

    size: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray, escape_bits: int = ESCAPE_BITS) -> PackedSequence:
    """Encode unsigned 32-bit ids, escaping those whose code needs more than ``escape_bits``."""
    escape_indices = np.flatnonzero(ids >= (1 << escape_bits) - 1)
    codes = ids.astype(np.uint32) + np.uint32(1)
    codes[escape_indices] = _ESCAPE
    best_selectors = _densest_selectors(codes)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << np.uint64(_PAYLOAD_BITS)
    for selector in np.unique(selectors[WIDTHS[selectors] > 0]):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _selector_layout(selector)
        words[word_indices] |= np.bitwise_or.reduce(
            codes[starts[word_indices] + slots] << shifts
        )
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    return PackedSequence(
        len(ids),
        words,
        ids[escape_indices],
        starts.searchsorted(bounds),
        escape_indices.searchsorted(bounds),
    )


def decode(
    packed: PackedSequence, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids in ``[start, stop)``, decoding only the blocks that contain them."""
    stop = packed.size if stop is None else stop
    first_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[first_block] : packed.word_offsets[end_block]
    ]
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    codes = np.full(starts[-1], _RUN_CODE, np.uint32)
    for selector in np.unique(selectors[WIDTHS[selectors] > 0]):
        word_indices = np.flatnonzero(selectors == selector)
        slots, shifts = _selector_layout(selector)
        mask = np.uint64((1 << WIDTHS[selector]) - 1)
        codes[starts[word_indices] + slots] = words[word_indices] >> shifts & mask
    ids = codes - np.uint32(1)
    ids[codes == _ESCAPE] = packed.escapes[
        packed.escape_offsets[first_block] : packed.escape_offsets[end_block]
    ]
    return ids[start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS]


def _selector_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a selector's slot indices and their bit offsets, as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _densest_selectors(codes: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most codes within the block."""
    remaining = np.resize(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), len(codes))
    best_selectors = np.full(len(codes), len(COUNTS) - 1, np.uint8)
    # If a selector fits, so does every selector with fewer, wider codes.
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        fits_width = codes < 1 << width if width else codes == _RUN_CODE
        fits = _is_run_start(fits_width, count) & (remaining >= count)
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors


def _is_run_start(flags: np.ndarray, length: int) -> np.ndarray:
    """Mark the positions that start a run of ``length`` set flags, using window doubling."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        flags = flags & np.append(flags, np.zeros(step, bool))[step:]
        window_size += step
    return flags


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return each word's start position under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
