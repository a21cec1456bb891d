"""Fuzzy hash keys from the perfect (23, 12, 7) Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its *nearest* codeword. Its
*nearby* codewords are the nearest codewords of the word itself and of all words at distance 1:
either one or six in total. Two words within distance 2 share a nearby codeword, the one nearest to
their midpoint. Within distance 1, each word's nearest codeword is a nearby codeword of the other.

A 64-bit fingerprint is split into three segments. By the pigeonhole principle, a difference of up
to four bits falls into one of two cases, each covered by a family of keys:

* One segment differs by three or four bits. Then another is identical and the third differs by at
  most one. The key combines one exact segment with a nearby codeword of another: 33 bits or more.
* No segment differs by more than two bits. The key combines a nearby codeword of each segment: 36
  bits. Each fingerprint reaches the midpoint by flipping two bits, which leaves one segment
  unchanged, so only triples that include a nearest codeword are needed.

Two fingerprints within Hamming distance 4 therefore always share a key. Each has 7 to 127 keys.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_MOST_NEARBY = 6

# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after polynomial division by the generator."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks of its nearby codewords, nearest first, padded with -1."""
    flip_masks = [0] + [1 << bit for bit in range(_WORD_BITS)]
    error_patterns = np.unique([0, *flip_masks, *map(sum, combinations(flip_masks, 3))])
    coset_leaders = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    syndromes = np.arange(len(coset_leaders))[:, None]
    nearby_masks = (
        coset_leaders[syndromes ^ _compute_syndromes(np.array(flip_masks))] ^ flip_masks
    )
    table = np.full((len(coset_leaders), _MOST_NEARBY), -1)
    for row, corrections in zip(table, nearby_masks.tolist()):
        unique_corrections = list(dict.fromkeys(corrections))
        row[: len(unique_corrections)] = unique_corrections
    return table


_CORRECTIONS = _build_correction_table()
_TRIPLES = np.array(
    [triple for triple in product(range(_MOST_NEARBY), repeat=3) if 0 in triple]
).T


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return each word's 12-bit nearby codeword indices, nearest first, padded to six with -1."""
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys of signed 64-bit fingerprints and the key count per fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    # The -1 padding propagates its sign bit, so any key built from it is negative and filtered out.
    high, middle, low = (
        indices[:, positions] for indices, positions in zip(codewords, _TRIPLES)
    )
    families = [high << 2 * _INDEX_BITS | middle << _INDEX_BITS | low]
    for family, (exact_index, fuzzy_index) in enumerate(
        permutations(range(3), 2), start=1
    ):
        prefix = family << 3 * _INDEX_BITS | segments[exact_index] << _INDEX_BITS
        families.append(prefix[:, None] | codewords[fuzzy_index])
    keys = np.hstack(families)
    return keys[keys >= 0], (keys >= 0).sum(axis=1)
