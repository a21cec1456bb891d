"""Test that models return the expected rows, beat baselines on holdout data and avoid leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from playtally.models.clusters import listener_clusters
from playtally.models.embeddings import song_vectors
from playtally.models.forecast import genre_play_forecast
from playtally.models.labels import HOLDOUT_ID_SUFFIXES, missing_label_prediction
from playtally.models.lapse import build_churn_features, listener_lapse_prediction
from playtally.models.logistic import fit_logistic_regression
from playtally.models.skips import short_play_prediction
from playtally.sources.schemas import PLAY_COLUMNS
from playtally.sources.scratch import materialize
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    query_duckdb,
    collect_sorted_rows,
    write_tables,
)

HEARD_SONGS_CTE = """
    heard AS (
        SELECT DISTINCT user_id, song_id FROM listening_logs JOIN songs_metadata USING (song_id)
        WHERE user_id IS NOT NULL AND played_at < '2025-03-26'
    ), eligible AS (
        SELECT * FROM (
            SELECT * FROM (SELECT DISTINCT user_id FROM heard),
                (SELECT song_id, count(*) AS listeners FROM heard GROUP BY song_id)
        ) ANTI JOIN heard USING (user_id, song_id)
    ), popular AS (
        SELECT user_id, song_id,
            row_number() OVER (PARTITION BY user_id ORDER BY listeners DESC, song_id) AS rec_rank
        FROM eligible QUALIFY rec_rank <= 10
    ), later AS (
        SELECT DISTINCT user_id, song_id FROM listening_logs WHERE played_at >= '2025-03-26'
    )"""


@pytest.fixture(scope="module")
def result_of(spark):
    """Cache results across tests so that each job runs once per data directory."""
    cache = {}

    def run_job(job, data_dir):
        if (job, data_dir) not in cache:
            cache[job, data_dir] = materialize(job(spark, data_dir))
        return cache[job, data_dir]

    return run_job


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the edge-case tables with extra plays after the holdout date."""
    tables = make_edge_case_tables()
    logs = tables["listening_logs"]
    logs += [
        (user, song, datetime(2025, 3, 27, 9), 5) for user, song, *_ in logs[:1500]
    ]
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_features_compute_correct_recency_for_long_history(spark):
    cutoff = date(2025, 3, 26)
    epoch = date(1970, 1, 1)
    user_days = [("daily", cutoff - timedelta(days_ago)) for days_ago in range(1, 201)]
    user_days += [
        ("gone", cutoff - timedelta(150)),
        ("gone", epoch),
        ("wrong clock", epoch),
    ]
    schema = "user_id string, play_date date, play_count bigint"
    features = build_churn_features(
        make_df(spark, schema, [(*user_day, 1) for user_day in user_days]), cutoff
    )
    result = features.selectExpr(
        "user_id", "history_plays", "exp(silence)", "exp(regularity)"
    )
    expected = [("daily", 200, 1.0, 200 / 202), ("gone", 2, 150.0, 1 / 3)]
    assert_same_rows(
        collect_sorted_rows(result), [*expected, ("wrong clock", 1, 201.0, 1 / 3)]
    )


def test_logistic_regression_separates_small_feature_differences(spark):
    train_df = spark.range(200).selectExpr("id / 10000 AS tiny", "id >= 100 AS outcome")
    probability = fit_logistic_regression(train_df, ["tiny"], "outcome")
    assert train_df.where((probability > 0.5) != train_df.outcome).isEmpty()


def test_song_vectors_have_unit_length(result_of, any_tables):
    vectors = result_of(song_vectors, any_tables)
    expected = query_duckdb(
        any_tables,
        """SELECT song_id, genre, count(DISTINCT user_id) AS listeners
           FROM listening_logs JOIN songs_metadata USING (song_id)
           GROUP BY song_id, genre HAVING listeners >= 5""",
    )
    assert_same_rows(collect_sorted_rows(vectors.drop("vector")), expected.fetchall())
    for (vector,) in collect_sorted_rows(vectors, "vector"):
        assert len(vector) == 32 and np.linalg.norm(vector) == pytest.approx(
            1, abs=1e-5
        )


def test_nearest_song_vectors_share_a_genre(result_of, sample):
    songs = result_of(song_vectors, sample).dropna().toPandas()
    vectors = np.stack(songs.vector)
    genres = songs.genre.to_numpy()
    nearest_neighbors = (vectors @ vectors.T - 3 * np.eye(len(songs))).argmax(axis=1)
    random_match_rate = (songs.genre.value_counts(normalize=True) ** 2).sum()
    assert (genres[nearest_neighbors] == genres).mean() > 3 * random_match_rate


def query_habit_profiles(data_dir) -> dict[str, list[float]]:
    sql = """
        WITH shares AS (
            SELECT user_id, dimension, term,
                count(*) FILTER (term = if(dimension = 'genre', genre, mood)) / count(*) AS share,
                count(*) FILTER (hour(played_at) < 5) / count(*) AS night
            FROM listening_logs LEFT JOIN songs_metadata USING (song_id), catalog_terms
            WHERE user_id IS NOT NULL GROUP BY user_id, dimension, term
        )
        SELECT user_id, list(share ORDER BY dimension, term) || [night]
        FROM shares GROUP BY user_id, night"""
    return dict(query_duckdb(data_dir, sql).fetchall())


def test_cluster_distances_match_saved_centroids(spark, any_tables, tmp_path):
    assignments = listener_clusters(spark, any_tables, str(tmp_path)).toPandas()
    profiles = query_habit_profiles(any_tables)
    assert sorted(assignments.user_id) == sorted(profiles)
    clusters = collect_sorted_rows(spark.read.parquet(str(tmp_path / "clusters")))
    assert len(clusters) == assignments.cluster_id.nunique()
    for cluster_id, size, centroid, _ in clusters:
        members = assignments[assignments.cluster_id == cluster_id]
        points = np.array([profiles[user] for user in members.user_id])
        assert size == len(members) and np.allclose(points.mean(axis=0), centroid)
        assert np.allclose(np.linalg.norm(points - centroid, axis=1), members.distance)


@pytest.mark.parametrize("hours", [["01", "02"], ["01", "02", "12"]])
def test_fewer_profiles_than_clusters(spark, tmp_path, hours):
    logs = [(f"u{hour}", "s", at(f"03-10 {hour}:00"), 200) for hour in hours]
    assignments = collect_sorted_rows(
        listener_clusters(spark, write_tables(tmp_path, listening_logs=logs))
    )
    assert len({cluster_id for *_, cluster_id, _ in assignments}) == len(hours) - 1
    assert all(distance == 0 for *_, distance in assignments)


def test_clusters_converge_with_low_within_cluster_variance(result_of, sample):
    assignments = result_of(listener_clusters, sample).toPandas()
    profiles = query_habit_profiles(sample)
    points = np.array([profiles[user] for user in assignments.user_id])
    assert sorted(assignments.cluster_id.unique()) == list(range(8))
    centroids = np.array(
        [
            points[assignments.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(8)
        ]
    )
    nearest_cluster_ids = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_cluster_ids == assignments.cluster_id).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.75 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_labels_are_predicted_where_invalid_or_held_out(result_of, any_tables):
    predictions = result_of(missing_label_prediction, any_tables)
    expected = query_duckdb(
        any_tables,
        """SELECT song_id, labels.dimension, term
           FROM songs_metadata
           UNPIVOT INCLUDE NULLS (label FOR dimension IN (genre, mood)) AS labels
           LEFT JOIN catalog_terms AS t ON labels.dimension = t.dimension AND label = term
           WHERE term IS NULL OR right(song_id, 1) IN ('0', '1', '2')""",
    )
    assert_same_rows(
        collect_sorted_rows(predictions, "song_id", "dimension", "known_label"),
        expected.fetchall(),
    )
    valid_terms = query_duckdb(
        any_tables, "SELECT dimension, term FROM catalog_terms"
    ).fetchall()
    for *term, confidence in collect_sorted_rows(
        predictions, "dimension", "predicted_label", "confidence"
    ):
        assert tuple(term) in valid_terms and 0 <= confidence <= 1


def test_label_predictions_beat_majority_class_baseline(result_of, sample):
    holdout = result_of(missing_label_prediction, sample).dropna().toPandas()
    assert holdout.dimension.nunique() == 2
    for _, songs in holdout.groupby("dimension"):
        accuracy = (songs.known_label == songs.predicted_label).mean()
        assert accuracy > songs.known_label.value_counts(normalize=True).max() + 0.2


def test_holdout_labels_do_not_leak_into_predictions(spark, result_of, odd, tmp_path):
    tables = make_edge_case_tables()
    tables["songs_metadata"] = [
        (*song[:3], "Jazz", "Chill") if song[0].endswith(HOLDOUT_ID_SUFFIXES) else song
        for song in tables["songs_metadata"]
    ]
    relabelled = missing_label_prediction(spark, write_tables(tmp_path, **tables))
    original = result_of(missing_label_prediction, odd)
    assert_same_rows(
        collect_sorted_rows(relabelled.drop("known_label")),
        collect_sorted_rows(original.drop("known_label")),
    )


def test_predicted_label_is_null_without_training_labels(spark, tmp_path):
    songs = [("a", None, None, "Pop", None), ("b", None, None, None, "happy")]
    terms = [("Pop", "genre"), ("Rock", "genre"), ("Happy", "mood")]
    data_dir = write_tables(tmp_path, songs_metadata=songs, catalog_terms=terms)
    predictions = collect_sorted_rows(
        missing_label_prediction(spark, data_dir).drop("known_label", "confidence")
    )
    assert predictions == [
        ("a", "mood", None),
        ("b", "genre", "Pop"),
        ("b", "mood", None),
    ]


def test_every_holdout_play_has_short_play_probability(result_of, any_tables):
    plays = result_of(short_play_prediction, any_tables)
    expected = query_duckdb(
        any_tables,
        """SELECT DISTINCT *, duration_sec < 120 FROM listening_logs
           WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND duration_sec >= 0
               AND played_at >= '2025-03-26'""",
    )
    assert_same_rows(
        collect_sorted_rows(plays.drop("short_probability")), expected.fetchall()
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(plays, "short_probability")
    )


def test_short_play_model_meets_auc_and_calibration_thresholds(result_of, sample):
    plays = result_of(short_play_prediction, sample).toPandas()
    assert area_under_curve(plays.is_short, plays.short_probability) >= 0.65
    assert plays.short_probability.mean() == pytest.approx(
        plays.is_short.mean(), abs=0.03
    )


def test_every_user_active_before_cutoff_has_churn_probability(result_of, any_tables):
    users = result_of(listener_lapse_prediction, any_tables)
    expected = query_duckdb(
        any_tables,
        """SELECT user_id, count(*) FILTER (played_at < '2025-03-26') AS history_plays,
               count(*) FILTER (played_at::DATE BETWEEN '2025-03-26' AND '2025-04-01') = 0
           FROM listening_logs WHERE user_id IS NOT NULL
           GROUP BY user_id HAVING history_plays > 0""",
    )
    assert_same_rows(
        collect_sorted_rows(users.drop("lapse_probability")), expected.fetchall()
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(users, "lapse_probability")
    )


def test_churn_model_meets_auc_and_calibration_thresholds(result_of, sample):
    users = result_of(listener_lapse_prediction, sample).toPandas()
    assert area_under_curve(users.lapsed, users.lapse_probability) >= 0.8
    assert users.lapse_probability.mean() == pytest.approx(users.lapsed.mean(), abs=0.1)


def test_forecast_includes_actuals_and_baseline(result_of, any_tables):
    forecast = result_of(genre_play_forecast, any_tables)
    expected = query_duckdb(
        any_tables,
        """SELECT term, DATE '2025-03-26' + ahead::INT AS play_date,
               count(*) FILTER (played_at::DATE = DATE '2025-03-26' + ahead::INT),
               count(*) FILTER (played_at::DATE BETWEEN '2025-03-03' AND '2025-03-25') / 23
           FROM (SELECT * FROM catalog_terms, range(7) AS days(ahead) WHERE dimension = 'genre')
           LEFT JOIN (listening_logs JOIN songs_metadata USING (song_id)) ON genre = term
           GROUP BY term, ahead""",
    )
    assert_same_rows(
        collect_sorted_rows(forecast.drop("forecast_plays")), expected.fetchall()
    )
    assert all(
        0 <= plays < np.inf
        for (plays,) in collect_sorted_rows(forecast, "forecast_plays")
    )


def test_forecast_beats_historical_mean_baseline(result_of, sample):
    forecast = result_of(genre_play_forecast, sample).toPandas()
    errors = (
        forecast[["forecast_plays", "baseline_plays"]]
        .sub(forecast.actual_plays, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_plays < errors.baseline_plays


@pytest.mark.parametrize(
    ("job", "key", "prediction"),
    [
        (short_play_prediction, list(PLAY_COLUMNS), "short_probability"),
        (listener_lapse_prediction, ["user_id"], "lapse_probability"),
        (genre_play_forecast, ["genre", "play_date"], "forecast_plays"),
    ],
)
def test_holdout_plays_do_not_leak_into_predictions(
    result_of, odd, other_future, job, key, prediction
):
    before, after = (
        {
            row[:-1]: row[-1]
            for row in collect_sorted_rows(result_of(job, data_dir), *key, prediction)
        }
        for data_dir in (odd, other_future)
    )
    assert before and {
        row_key: after.get(row_key) for row_key in before
    } == pytest.approx(before, abs=1e-6)
