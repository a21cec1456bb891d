"""Nearest-centroid language identification, with several TF-IDF centroids per language.

Each text is represented as a unit vector of hashed character n-grams. Each language's vectors are
clustered with spherical k-means, so that its scripts and registers each get a centroid. A text is
assigned to the centroid with the highest cosine similarity, and is rejected if it is an outlier for
that centroid's cluster.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    least,
    lit,
    xxhash64,
)

from playtally.defaults import SEED
from playtally.llm.columns import valid_utf8_text, with_struct_fields

UNDETERMINED = "und"

# These limit the size of the broadcast model, at 64 KiB per centroid.
MAX_CENTROIDS = 4096
_HASH_BITS = 14
_NUM_FEATURES = 1 << _HASH_BITS

_MAX_NGRAM_LENGTH = 4
_CHARACTERS_PER_STEP = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_CODE_POINT = ord(" ")
_ITERATIONS = 10
_SAMPLE_MARGIN = 1.2

# A centroid's rejection threshold is this fraction of its cluster's 5th-percentile similarity.
_REJECTION_SHARE = 0.5


class LanguageModel(NamedTuple):
    """IDF weights and centroids, with each centroid's language and minimum cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    clusters_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on ``text, lang`` rows, skipping those with no label or no letters.

    Document frequencies are computed over all remaining rows. Each language's centroids are fitted
    on at most ``sample_per_language`` distinct texts (those with the lowest hashes), regardless of
    how many rows the language has.
    """
    rows = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    rows = rows.select(
        "lang", valid_utf8_text().alias("text"), xxhash64("text").alias("draw")
    )
    idf = _compute_idf(rows.select("text"))

    @arrow_udf("binary")
    def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        for texts in batches:
            vectors = (
                _tfidf_unit_vector(counter.count(text.as_py()), idf) for text in texts
            )
            yield pa.array(
                [vector.astype(np.float16).tobytes() for vector in vectors], pa.binary()
            )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        packed = b"".join(
            sample.sort_by("draw")["vector"][:sample_per_language].to_pylist()
        )
        points = (
            np.frombuffer(packed, np.float16)
            .reshape(-1, _NUM_FEATURES)
            .astype(np.float32)
        )
        centroids, thresholds = _spherical_kmeans(points, clusters_per_language)
        columns = {
            "centroid": [centroid.tobytes() for centroid in centroids],
            "floor": thresholds,
        }
        return pa.table({"lang": sample["lang"][: len(thresholds)], **columns})

    centroid_rows = (
        _sample_by_language(
            rows, sample_per_language, MAX_CENTROIDS // clusters_per_language
        )
        .select("lang", "draw", vectorize("text").alias("vector"))
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary, floor double")
        .collect()
    )
    centroid_rows.sort()
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    return LanguageModel(
        idf,
        centroids.reshape(-1, _NUM_FEATURES),
        [row.lang for row in centroid_rows],
        np.array([row.floor for row in centroid_rows]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify ``text``, adding ``nearest_lang``, its cosine similarity ``score`` and ``language``.

    ``language`` is the nearest language, or ``und`` if the score is below the rejection threshold.
    Both are ``und``, with score 0, if the text is null or has no letters, or if the model is empty.
    Ties are broken by language in code point order. Texts are not truncated, and each row is
    classified independently, without a shuffle. Input columns are preserved unless an output column
    of the same name replaces them. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("struct<nearest_lang string, score double, language string>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        local_model = LanguageModel(*broadcast_model.value)
        result_type = pa.struct(
            {"nearest_lang": "string", "score": "double", "language": "string"}
        )
        for texts in batches:
            ngram_counts = (counter.count(text.as_py()) for text in texts)
            yield pa.array(
                [_classify(counts, local_model) for counts in ngram_counts], result_type
            )

    return with_struct_fields(docs, classify(valid_utf8_text()))


class _NgramCounter:
    """Counts hashed character n-grams, lowercasing and collapsing non-letter runs to one space."""

    def __init__(self) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def count(self, text: str) -> np.ndarray:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        symbols = self._symbols(text)
        if len(symbols) == 1:
            return counts
        for start in range(0, len(symbols), _CHARACTERS_PER_STEP):
            chunk = symbols[
                start : start + _CHARACTERS_PER_STEP + _MAX_NGRAM_LENGTH - 1
            ]
            hashes = [chunk * _HASH_MULTIPLIER]
            for shift in range(1, _MAX_NGRAM_LENGTH):
                hashes.append((hashes[-1][:-1] ^ chunk[shift:]) * _HASH_MULTIPLIER)
            ngrams = np.concatenate([h[:_CHARACTERS_PER_STEP] for h in hashes])
            counts += np.bincount(
                ngrams >> np.uint32(32 - _HASH_BITS), minlength=_NUM_FEATURES
            )
        return counts

    def _symbols(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        symbols = self._folded.take(code_points)
        if not symbols.all():
            for code in np.unique(code_points[symbols == 0]).tolist():
                self._folded[code] = (
                    ord(chr(code).lower()[0])
                    if chr(code).isalpha()
                    else _SPACE_CODE_POINT
                )
            symbols = self._folded.take(code_points)
        is_letter = symbols != _SPACE_CODE_POINT
        return symbols[np.append(True, is_letter[1:] | is_letter[:-1])]


def _tfidf_unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalized TF-IDF, using square-root counts so a repeated word can't dominate."""
    weighted = np.sqrt(counts, dtype=np.float32) * idf
    return weighted / np.linalg.norm(weighted)


def _classify(counts: np.ndarray, model: LanguageModel) -> tuple[str, float, str]:
    if not model.languages or not counts.any():
        return UNDETERMINED, 0.0, UNDETERMINED
    similarities = model.centroids @ _tfidf_unit_vector(counts, model.idf)
    best_idx = similarities.argmax()
    nearest_lang = model.languages[best_idx]
    score = min(float(similarities[best_idx]), 1.0)
    return (
        nearest_lang,
        score,
        nearest_lang if score >= model.floors[best_idx] else UNDETERMINED,
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature.

    Each task pre-aggregates document frequencies in an array whose last entry is its row count.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter()
        freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            freqs[-1] += len(batch)
            for text in batch["text"]:
                freqs[:-1] += counter.count(text.as_py()) > 0
        yield pa.record_batch(
            {"feature": np.flatnonzero(freqs), "documents": freqs[freqs > 0]}
        )

    partial_counts = texts.mapInArrow(
        count_doc_freqs, "feature bigint, documents bigint"
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    for feature, doc_count in (
        partial_counts.groupBy("feature").sum("documents").collect()
    ):
        doc_freqs[feature] = doc_count
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_by_language(rows: DataFrame, size: int, max_languages: int) -> DataFrame:
    """Sample slightly more than ``size`` distinct texts per language, by lowest ``draw`` hash.

    Hashes are uniform, so each language's cutoff can be estimated from its count, avoiding a sort.
    """
    fraction = least(_SAMPLE_MARGIN * size / approx_count_distinct("draw"), lit(1.0))
    cutoffs = rows.groupBy("lang").agg(((fraction - 0.5) * 2.0**64).alias("last_draw"))
    cutoffs = cutoffs.limit(max_languages + 1).toArrow()
    if len(cutoffs) > max_languages:
        raise ValueError(
            f"a model holds at most {max_languages} languages with these settings"
        )
    return (
        rows.join(broadcast(rows.sparkSession.createDataFrame(cutoffs)), "lang")
        .filter("draw <= last_draw")
        .dropDuplicates(["lang", "draw"])
    )


def _spherical_kmeans(
    points: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster unit vectors into up to ``num_clusters`` unit centroids with rejection thresholds."""
    seed_indices = np.random.default_rng(SEED).permutation(len(points))[:num_clusters]
    centroids = points[seed_indices]
    for _ in range(_ITERATIONS):
        assignments = (points @ centroids.T).argmax(axis=1)
        members = np.unique(assignments)[:, None] == assignments
        centroids = members.astype(np.float32) @ points
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    quantiles = [
        np.quantile(row[mask], 0.05) for row, mask in zip(centroids @ points.T, members)
    ]
    return centroids, _REJECTION_SHARE * np.array(quantiles, float)
