"""Approximate queries against brute-force exact answers."""

import math
import os

from pyspark.sql import functions as F

from reelrank.operators import approx, enrich, profile
from reelrank.sources.tables import load_tables


def _enriched(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    return enrich.enrich_ratings(t.ratings, t.movies)


def test_distinct_raters_within_bounds(spark, data_root):
    e = _enriched(spark, data_root)
    exact = e.groupBy("item_id").agg(F.countDistinct("user_id").alias("exact"))
    est = approx.approx_distinct_raters(e)
    both = exact.join(est, "item_id", "full").collect()
    assert all(r["exact"] is not None and r["est_users"] is not None for r in both)
    errors = [abs(r["est_users"] - r["exact"]) / r["exact"] for r in both]
    assert sum(err <= 0.05 for err in errors) >= 0.99 * len(errors)
    assert all(abs(r["est_users"] - r["exact"]) <= math.ceil(0.10 * r["exact"]) for r in both)


def test_genre_share_counts_every_row(spark, data_root):
    e = _enriched(spark, data_root)
    exact = {r["genre"]: r["share_pct"] for r in profile.genre_distribution(e).collect()}
    assert {r["genre"]: r["share_pct"] for r in approx.approx_genre_share(e).collect()} == exact


def test_heavy_items_within_bounds(spark, data_root):
    e = _enriched(spark, data_root)
    total = e.count()
    exact = {r["item_id"]: 100.0 * r["n"] / total for r in e.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {r["item_id"]: r["share_pct"] for r in approx.approx_heavy_items(e).collect()}
    assert {i for i, s in exact.items() if s >= 1.0} <= set(est)
    assert all(exact[i] >= 0.9 and abs(est[i] - exact[i]) <= 0.1 for i in est)
