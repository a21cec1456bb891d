"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a unit direction, and a vector passes it if their dot product meets a threshold. Similar
vectors tend to pass the same filters. The directions are all concatenations of one codeword from
each of three small random subcodes, in a randomly rotated space. A vector's matching filters can
therefore be enumerated from ``words ** 3`` candidates with only ``3 * words`` dot products.
"""

import math
from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import sizes_to_offsets, concat_ranges

_BLOCKS, _BLOCK_WIDTH = 3, 32
_WIDTH = _BLOCKS * _BLOCK_WIDTH

# Directions per input vector in each code, set high so that unrelated vectors rarely collide.
_DIRECTIONS_PER_VECTOR = 1000
_MIN_CODEWORDS = 64
_FILTERS_PER_CODE = 4
_TRIAL_PAIRS, _TRIAL_WIDTH = 1000, 256
_SCORES_PER_BATCH = 500_000


class ProductCodes(NamedTuple):
    """``count`` independent codes with ``words`` codewords per subcode, generated from ``seed``."""

    count: int
    words: int
    threshold: float
    seed: int

    def draw(self, code_index: int, dim: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate one code's random projection (input space to code space) and its subcodes."""
        rng = np.random.default_rng([self.seed, code_index, dim])
        basis = np.linalg.qr(rng.normal(size=sorted([dim, _WIDTH])[::-1]))[0]
        subcodes = rng.normal(size=(_BLOCKS, _BLOCK_WIDTH, self.words))
        subcodes /= np.linalg.norm(subcodes, axis=1, keepdims=True) * math.sqrt(_BLOCKS)
        return basis if dim >= _WIDTH else basis.T, subcodes.astype(np.float32)

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and the ids of the filters those rows pass.

        Vectors must be non-zero and of equal dimension. Each combination of code and dimension
        uses a disjoint range of filter ids.
        """
        dim = vectors.shape[1]
        batch_size = max(_SCORES_PER_BATCH // (_BLOCKS * self.words), 1)
        row_indices, filter_ids = [], []
        for code_index in range(self.count):
            rotation, subcodes = self.draw(code_index, dim)
            id_offset = (dim * self.count + code_index) * self.words**_BLOCKS
            for start in range(0, len(vectors), batch_size):
                rotated = unit_rows(
                    vectors[start : start + batch_size] @ rotation
                ).astype(np.float32)
                scores = (
                    rotated.reshape(-1, _BLOCKS, _BLOCK_WIDTH).swapaxes(0, 1) @ subcodes
                )
                batch_rows, directions = list_decode(scores, self.threshold)
                row_indices.append(start + batch_rows)
                filter_ids.append(id_offset + directions)
        return np.concatenate(row_indices), np.concatenate(filter_ids)


def design_codes(
    vectors: int, min_cosine: float, recall: float, seed: int
) -> ProductCodes:
    """Size the codes so two vectors at ``min_cosine`` share a filter with probability ``recall``.

    Code size grows with the number of vectors, so the number of codes is calibrated by simulation
    to keep recall constant. Because the space is randomly rotated, synthetic pairs at the target
    cosine similarity are representative regardless of the data distribution.
    """
    num_words = max(
        math.ceil((vectors * _DIRECTIONS_PER_VECTOR) ** (1 / _BLOCKS)), _MIN_CODEWORDS
    )
    code = ProductCodes(
        1, num_words, _cap_threshold(_FILTERS_PER_CODE / num_words**_BLOCKS), seed
    )
    rng = np.random.default_rng(seed)
    anchors, noise = map(unit_rows, rng.normal(size=(2, _TRIAL_PAIRS, _TRIAL_WIDTH)))
    orthogonal = unit_rows(
        noise - anchors * np.sum(anchors * noise, axis=1, keepdims=True)
    )
    neighbors = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    collisions = set(zip(*code.filters(anchors))) & set(zip(*code.filters(neighbors)))
    recall_per_code = max(len({row for row, _ in collisions}), 1) / (_TRIAL_PAIRS + 1)
    return code._replace(
        count=math.ceil(math.log1p(-recall) / math.log1p(-recall_per_code))
    )


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all (row, direction) pairs whose block scores sum to at least ``threshold``.

    ``scores`` is indexed by block, row and codeword. A row with no match falls back to its best
    direction. Candidates are extended block by block and pruned once their cumulative loss
    relative to the best codewords makes the threshold unreachable.
    """
    max_scores = scores.max(axis=2)
    slack = np.maximum(max_scores.sum(axis=0) - np.float32(threshold), 0)
    rows = np.arange(len(slack))
    directions = np.zeros(len(slack), np.int64)
    remaining_slack = slack
    for block, block_max in zip(scores, max_scores):
        word_rows, words = np.divmod(
            np.flatnonzero(block >= (block_max - slack)[:, None]), block.shape[1]
        )
        losses = block_max[word_rows] - block[word_rows, words]
        counts = np.bincount(word_rows)
        candidates = concat_ranges(sizes_to_offsets(counts)[rows], counts[rows])
        parents = np.repeat(np.arange(len(rows)), counts[rows])
        is_feasible = losses[candidates] <= remaining_slack[parents]
        candidates = candidates[is_feasible]
        parents = parents[is_feasible]
        rows = rows[parents]
        remaining_slack = remaining_slack[parents] - losses[candidates]
        directions = directions[parents] * block.shape[1] + words[candidates]
    return rows, directions


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows. Exact pre-scaling avoids overflow and underflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt(np.sum(scaled * scaled, axis=1, keepdims=True))


def _cap_threshold(area_fraction: float) -> float:
    """Return the dot-product threshold of a cap covering ``area_fraction`` of the unit sphere."""
    cosines = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((_WIDTH - 3) / 2))
    return float(
        cosines[cumulative_area.searchsorted(area_fraction * cumulative_area[-1])]
    )
