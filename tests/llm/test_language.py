"""Test language identification on held-out documents and on texts it should reject."""

import numpy as np
import pytest

from playtally.llm import language
from playtally.llm.language import fit_language_model, identify_languages
from playtally.llm.queries import document_languages
from playtally.llm.tables import read_corpus
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows

# Synthetic languages, the second of which is written in two scripts.
ALPHABETS = [("aa", "etaoin"), ("bb", "kuvwyz"), ("bb", "абвгде")]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(n, 80, letters), lang)
        for n in range(12)
        for lang, letters in ALPHABETS
    ]
    return documents(
        spark, [*rows, *rows[:5], (None, None, "cc"), (1, "123", "cc"), (2, "ab")]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(
        with_conflicting_columns(labelled), sample_per_language=16
    )


def test_predicts_language_of_held_out_documents(spark, sample):
    predictions_df = document_languages(spark, sample).join(
        read_corpus(spark, sample), "doc_id"
    )
    predictions = predictions_df.drop("text").toPandas()
    held_out = predictions[predictions.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.99
    assert predictions.score.between(0, 1).all() and predictions.rejected.mean() < 0.05


def test_identifies_known_scripts_and_rejects_unseen_script(spark, model):
    texts = [
        prose(99, 80, letters).upper() for _, letters in [*ALPHABETS, ("", "αβγδεζ")]
    ]
    texts.append("k " + prose(98, 200_000, "etaoin"))
    actual = collect_sorted_rows(
        identify_languages(documents(spark, enumerate(texts)), model).drop("text")
    )
    assert [row[-1] for row in actual] == ["aa", "bb", "bb", "und", "aa"]
    assert {row[-3] for row in actual} == set(model.languages) == {"aa", "bb"}


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in (None, "", "1 + 2 😀", "")])
    )
    result_df = identify_languages(docs_df, model).select(
        "nearest_lang", "score", "language", "record"
    )
    assert collect_sorted_rows(result_df) == [("und", 0.0, "und", "extra")] * 4


def test_model_is_independent_of_partitioning(labelled, model):
    refit = fit_language_model(labelled.repartition(3), sample_per_language=16)
    assert np.array_equal(refit.centroids, model.centroids) and np.array_equal(
        refit.idf, model.idf
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "abc")]), empty_model), "score"
    ) == [(0.0,)]
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected = language._NgramCounter().count(prose(1))
    for chunk_size in range(1, 9):
        monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", chunk_size)
        assert np.array_equal(language._NgramCounter().count(prose(1)), expected)
