"""Test that approximate results stay within their error bounds of brute-force results."""

import math
from datetime import date

from playtally.plans.estimates.distributions import (
    DURATION_PERCENTILES,
    approx_duration_quantiles,
    approx_hit_songs,
    approx_loyalty_threshold,
    find_frequent_songs,
)
from playtally.plans.estimates.reach import (
    approx_song_listeners,
    approx_weekly_genre_reach,
    estimate_reach_between,
    estimate_song_reach,
)
from playtally.plans.estimates.twins import approx_similar_listeners
from tests.support import query_duckdb, collect_sorted_rows

PLAYS_JOIN_SQL = "listening_logs LEFT JOIN songs_metadata USING (song_id)"


def assert_audiences_close(estimated, exact):
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in sorted(exact)]
    for (*_, estimate), (*_, expected) in zip(estimated, sorted(exact)):
        assert estimate >= 1 and abs(estimate - expected) <= max(0.05 * expected, 2)


def assert_near_quantile(value, sorted_values, quantile, relative_error):
    min_rank = sorted_values.index(value) + 1
    max_rank = len(sorted_values) - sorted_values[::-1].index(value)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank - tolerance
        <= math.ceil(quantile * len(sorted_values))
        <= max_rank + tolerance
    )


def test_song_listeners(spark, any_tables):
    exact = query_duckdb(
        any_tables,
        """SELECT song_id, count(*), count(DISTINCT user_id) FROM listening_logs
           WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY song_id""",
    )
    assert_audiences_close(
        collect_sorted_rows(approx_song_listeners(spark, any_tables)), exact.fetchall()
    )


def test_song_listeners_when_cardinality_exceeds_sketch_size(spark):
    logs = spark.range(600_000).selectExpr(
        "string(id div 2) AS user_id", "'hit' AS song_id"
    )
    assert_audiences_close(
        collect_sorted_rows(estimate_song_reach(logs)), [("hit", 600_000, 300_000)]
    )


def test_weekly_genre_reach(spark, any_tables):
    exact = query_duckdb(
        any_tables,
        f"""WITH plays AS (
                SELECT genre, user_id, played_at::DATE AS played FROM {PLAYS_JOIN_SQL}
                WHERE user_id IS NOT NULL
            )
            SELECT genre, play_date, count(*), count(DISTINCT user_id)
            FROM (SELECT DISTINCT genre, played AS play_date FROM plays) JOIN plays USING (genre)
            WHERE played BETWEEN play_date - 6 AND play_date
            GROUP BY genre, play_date""",
    )
    assert_audiences_close(
        collect_sorted_rows(approx_weekly_genre_reach(spark, any_tables)),
        exact.fetchall(),
    )


def test_stored_sketches_support_arbitrary_date_ranges(spark, odd, tmp_path):
    approx_weekly_genre_reach(spark, odd, str(tmp_path))
    reach = estimate_reach_between(
        spark.read.parquet(str(tmp_path)), date(2025, 3, 4), date(2025, 3, 20)
    )
    exact = query_duckdb(
        odd,
        f"""SELECT genre, count(user_id), count(DISTINCT user_id) FROM {PLAYS_JOIN_SQL}
            WHERE genre IS NOT NULL AND played_at::DATE BETWEEN '2025-03-04' AND '2025-03-20'
            GROUP BY genre""",
    )
    assert_audiences_close(collect_sorted_rows(reach), exact.fetchall())


def test_loyalty_threshold(spark, any_tables):
    exact = query_duckdb(
        any_tables,
        f"""SELECT count(*) / sum(count(*)) OVER (PARTITION BY user_id) FROM {PLAYS_JOIN_SQL}
            WHERE user_id IS NOT NULL GROUP BY user_id, genre
            QUALIFY count(*) = max(count(*)) OVER (PARTITION BY user_id)""",
    )
    scores = sorted(score for (score,) in exact.fetchall())
    [(count, median, threshold)] = collect_sorted_rows(
        approx_loyalty_threshold(spark, any_tables)
    )
    assert (count, threshold) == (len(scores), max(0.33, 1.1 * (median or 0)))
    if scores:
        assert_near_quantile(median, scores, 0.5, 1e-4)
    else:
        assert median is None


def test_duration_quantiles(spark, any_tables):
    sql = f"SELECT genre, list(duration_sec) FROM {PLAYS_JOIN_SQL} WHERE duration_sec >= 0 GROUP BY genre"
    durations_by_genre = dict(query_duckdb(any_tables, sql).fetchall())
    result = collect_sorted_rows(approx_duration_quantiles(spark, any_tables))
    assert {row[0]: row[1] for row in result} == {
        genre: len(durations) for genre, durations in durations_by_genre.items()
    }
    for genre, _, *values in result:
        assert values == sorted(values)
        for percentile, value in zip(DURATION_PERCENTILES, values, strict=True):
            assert_near_quantile(
                value, sorted(durations_by_genre[genre]), percentile / 100, 1e-3
            )


def assert_hits_within_bounds(result, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {song: plays for song, plays, _ in result}
    assert all(row[2] == total for row in result)
    assert {
        song for song, plays in exact_counts.items() if 1000 * plays >= total
    } <= estimated_counts.keys()
    for song, plays in estimated_counts.items():
        assert (
            2000 * exact_counts[song] >= total >= 2000 * abs(plays - exact_counts[song])
        )


def test_hit_songs(spark, any_tables):
    sql = "SELECT song_id, count(*) FROM listening_logs WHERE song_id IS NOT NULL GROUP BY song_id"
    exact_counts = dict(query_duckdb(any_tables, sql).fetchall())
    assert_hits_within_bounds(
        collect_sorted_rows(approx_hit_songs(spark, any_tables)), exact_counts
    )


def test_hit_songs_when_cardinality_exceeds_sketch_size(spark):
    song_id_expr = "string(if(id % 3 = 0, -int(sqrt(id / 2)), id)) AS song_id"
    logs = spark.range(0, 300_000, 1, 7).selectExpr(song_id_expr)
    result = collect_sorted_rows(find_frequent_songs(logs))
    assert result
    assert_hits_within_bounds(
        result, dict(collect_sorted_rows(logs.groupBy("song_id").count()))
    )


def test_similar_listeners(spark, any_tables):
    exact = query_duckdb(
        any_tables,
        """WITH heard AS (
               SELECT user_id, song_id, count(*) OVER (PARTITION BY user_id) AS songs
               FROM listening_logs WHERE song_id IS NOT NULL GROUP BY user_id, song_id
           )
           SELECT a.user_id, b.user_id, count(*) AS shared,
               shared / (a.songs + b.songs - shared) AS similarity
           FROM heard AS a JOIN heard AS b ON a.song_id = b.song_id AND a.user_id < b.user_id
           GROUP BY a.user_id, b.user_id, a.songs, b.songs
           HAVING shared >= 5 AND similarity >= 0.5""",
    )
    expected = set(exact.fetchall())
    actual = collect_sorted_rows(approx_similar_listeners(spark, any_tables))
    false_negatives = expected - set(actual)
    assert len(actual) + len(false_negatives) == len(expected)
    assert len(false_negatives) <= math.ceil(len(expected) / 20)
    assert all(similarity < 0.8 for *_, similarity in false_negatives)
