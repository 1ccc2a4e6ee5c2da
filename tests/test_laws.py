"""Laws between queries, and invariance under partitioning, input order and session zone."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelrank.operators import enrich, profile, recall
from reelrank.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def enriched(tables):
    return enrich.enrich_ratings(tables.ratings, tables.movies)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gated_list_is_a_subset_and_agrees_with_the_gate(enriched):
    weekly = {r["item_id"]: r["week_rating"] for r in recall.weekly_top_rated(enriched).collect()}
    gated = {r["item_id"]: r["week_rating"] for r in recall.quality_gated_top(recall.weekly_top_rated(enriched), enriched).collect()}
    passes = {r["item_id"]: r["passes"] for r in recall.bad_rating_stats(enriched).collect()}
    assert gated.items() <= weekly.items()
    assert {i for i in weekly if passes[i]} == set(gated)
    fused = {r["item_id"]: r["week_rating"] for r in recall.gated_list(recall.weekly_top_with_gate(enriched)).collect()}
    assert fused == gated


def test_label_counts_sum_to_the_by_genre_rows(enriched):
    dist = profile.genre_distribution(enriched).agg(F.sum("n_ratings"), F.sum("share_pct")).first()
    assert dist[0] == enrich.genre_fact(enriched).count()
    assert dist[1] == pytest.approx(100.0)
    by_day = profile.genre_weekday_distribution(enriched).groupBy("weekday").agg(F.sum("share_pct").alias("s")).collect()
    assert all(r["s"] == pytest.approx(100.0) for r in by_day)


def test_one_hour_of_all_hours_equals_the_hour_query(enriched):
    start = 1704052800
    all_hours = recall.hourly_hot_all_hours(enriched).where(F.col("hour_start") == start).select("item_id", "hot_score")
    assert _rows(all_hours) == _rows(recall.hourly_hot(enriched, start))


def test_backfill_after_the_last_day_equals_rule_one(enriched):
    last = dt.date(2023, 12, 31)
    as_of = recall.weekly_top_as_of(enriched, last, last).select("item_id", "week_rating")
    assert _rows(as_of) == _rows(recall.weekly_top_rated(enriched))


def test_results_ignore_partitioning_and_order(tables):
    base = _rows(recall.weekly_top_rated(enrich.enrich_ratings(tables.ratings, tables.movies)))
    shuffled = tables.ratings.repartition(7).orderBy(F.xxhash64("user_id", "item_id", "epoch_s"))
    assert _rows(recall.weekly_top_rated(enrich.enrich_ratings(shuffled, tables.movies.repartition(3)))) == base


def test_results_ignore_the_session_zone(spark, tables):
    def run():
        e = enrich.enrich_ratings(tables.ratings, tables.movies)
        return _rows(recall.weekly_top_rated(e)), _rows(profile.daily_activity(e))

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
