import datetime as dt

import pytest

from reelrank.functions.sql import register_sql_functions
from reelrank.operators import enrich, recall
from tests import rows
from tests.rows import DAY, T0

CATALOGUE = [
    (1, "One (2001)", "Drama"),
    (2, "Two (2002)", "Action|Comedy|Drama"),
    (3, "Three (2003)", "Comedy"),
    (4, "Four (2004)", None),
    (5, "Five (2005)", "War|Drama|War"),
]


def enriched(spark, rating_rows, catalogue=CATALOGUE):
    return enrich.enrich_ratings(rows.ratings(spark, rating_rows), rows.movies(spark, catalogue))


def test_genre_weighting_changes_the_ranking(spark):
    e = enriched(spark, [(1, 1, 5.0, T0), (1, 2, 2.0, T0)])
    weighted = [tuple(r) for r in recall.weekly_top_rated(e).collect()]
    plain = [tuple(r) for r in recall.weekly_top_rated(e, genre_weighted=False).collect()]
    assert weighted == [(2, 6.0), (1, 5.0)]
    assert plain == [(1, 5.0), (2, 2.0)]


def test_repeated_label_counts_twice_in_weighting(spark):
    e = enriched(spark, [(1, 5, 1.5, T0)])
    assert [tuple(r) for r in recall.weekly_top_rated(e).collect()] == [(5, 4.5)]


def test_latest_days_skip_gaps(spark):
    e = enriched(spark, [(1, 1, 4.0, T0 + d * DAY) for d in range(0, 15, 2)])
    days = sorted(r["day"] for r in recall.latest_active_days(e).collect())
    assert days == [dt.date(2024, 1, d) for d in (3, 5, 7, 9, 11, 13, 15)]


def test_days_of_unlabelled_movies_do_not_count(spark):
    e = enriched(spark, [(1, 1, 4.0, T0), (1, 4, 4.0, T0 + DAY)])
    assert [r["day"] for r in recall.latest_active_days(e, 1).collect()] == [dt.date(2024, 1, 1)]


def test_empty_history_gives_empty_lists(spark):
    e = enriched(spark, [])
    assert recall.weekly_top_rated(e).count() == 0
    assert recall.quality_gated_top(recall.weekly_top_rated(e), e).count() == 0
    assert recall.weekly_top_rated(e).columns == ["item_id", "week_rating"]


def _gate(spark, rating_rows):
    e = enriched(spark, rating_rows)
    return {r["item_id"] for r in recall.quality_gated_top(recall.weekly_top_rated(e), e).collect()}


def test_gate_keeps_exactly_five_percent(spark):
    twenty = [(u, 1, 1.0 if u == 0 else 4.0, T0 + u) for u in range(20)]
    nineteen = [(u, 3, 1.0 if u == 0 else 4.0, T0 + u) for u in range(19)]
    assert _gate(spark, twenty + nineteen) == {1}


def test_bad_ratings_before_the_week_count(spark):
    old = [(u, 1, 0.5, T0 - 400 * DAY) for u in range(3)]
    week = [(u, 1, 5.0, T0) for u in range(10)]
    assert _gate(spark, old + week) == set()


def test_only_null_ratings_are_dropped_without_error(spark):
    assert _gate(spark, [(1, 1, None, T0), (2, 3, 4.0, T0)]) == {3}


def test_bad_means_at_most_one_star(spark):
    e = enriched(spark, [(1, 1, 0.5, T0), (2, 1, 1.0, T0), (3, 1, 1.5, T0), (4, 1, -2.0, T0)])
    stats = recall.bad_rating_stats(e).first()
    assert (stats["n_ratings"], stats["n_bad"]) == (4, 3)


def test_time_span_is_numeric(spark):
    e = enriched(spark, [(1, 1, 4.0, 999999000), (2, 1, 4.0, 1000000800), (3, 1, 4.0, None)])
    r = recall.item_time_span(e).first()
    assert (r["first_epoch_s"], r["last_epoch_s"], r["span_hours"]) == (999999000, 1000000800, 0.5)


# Decay scores at gravity 1.8, age 0, from the published hot list.
GOLDEN_SCORES = [(5.0, 1.148698354997035), (4.5, 1.0051110606224056), (4.0, 0.8615237662477763)]


@pytest.mark.parametrize("votes,score", GOLDEN_SCORES)
def test_golden_decay_scores_in_sql(spark, votes, score):
    register_sql_functions(spark)
    assert spark.sql(f"SELECT decay_score({votes}D, 0D) AS s").first()["s"] == score


def test_hourly_scores_and_window_bounds(spark):
    start = T0
    e = enriched(
        spark,
        [
            (1, 1, 0.5, start + 10),
            (1, 2, 4.0, start + 100),
            (2, 2, 5.0, start + 1900),
            (1, 3, 5.0, start - 1),
            (2, 3, 5.0, start + 3600),
            (3, 3, 5.0, start + 3599),
            (4, 4, 5.0, start),
        ],
    )
    got = {r["item_id"]: r["hot_score"] for r in recall.hourly_hot(e, start).collect()}
    assert got[1] == pytest.approx(-0.143587, abs=1e-6)
    assert got[2] == pytest.approx(1.537439, abs=1e-6)
    assert got[3] == pytest.approx(1.148698354997035)
    assert 4 in got  # movies without genres count in the hourly list


def test_ties_break_by_movie_id(spark):
    e = enriched(spark, [(1, 3, 4.0, T0), (1, 1, 4.0, T0), (1, 2, 4.0, T0)], [(i, "t", "Drama") for i in (1, 2, 3)])
    assert [r["item_id"] for r in recall.weekly_top_rated(e, k=2).collect()] == [1, 2]


def test_unknown_movies_drop_out(spark):
    e = enriched(spark, [(1, 99, 5.0, T0), (1, 1, 3.0, T0)])
    assert [r["item_id"] for r in e.collect()] == [1]


def test_as_of_backfill_uses_only_earlier_rows(spark):
    e = enriched(spark, [(1, 1, 4.0, T0), (1, 2, 1.0, T0 + DAY), (2, 2, 1.0, T0 + 2 * DAY)])
    got = recall.weekly_top_as_of(e, dt.date(2023, 12, 31), dt.date(2024, 1, 3)).collect()
    by_day = {}
    for r in got:
        by_day.setdefault(r["as_of"], []).append((r["item_id"], r["week_rating"], r["rank"]))
    assert dt.date(2023, 12, 31) not in by_day
    assert by_day[dt.date(2024, 1, 1)] == [(1, 4.0, 1)]
    assert sorted(by_day[dt.date(2024, 1, 2)]) == [(1, 4.0, 1), (2, 3.0, 2)]
    assert sorted(by_day[dt.date(2024, 1, 3)]) == [(1, 4.0, 2), (2, 6.0, 1)]
