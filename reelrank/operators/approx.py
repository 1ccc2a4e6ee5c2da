"""Approximate statistics with bounded error.

Distinct raters per movie use HyperLogLog++ sketches, merged across tasks,
so no (movie, user) pair set is ever shuffled. Genre shares and heavy hitters
are keyed by genre label or movie, both bounded by the catalogue, so their
per-task partial aggregates are small and exact counts cost no more than a
sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.profile import label_counts

# Relative standard deviation of the distinct-count sketch: about 1.2% error,
# so a 5% error is over four standard deviations away.
DISTINCT_RSD = 0.015
HEAVY_MIN_SHARE_PCT = 1.0


def approx_distinct_raters(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per movie, from per-movie HyperLogLog++ sketches."""
    return enriched.groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("est_users")
    )


def approx_genre_share(enriched: DataFrame) -> DataFrame:
    """Share of rating-by-label rows per label.

    Rows are counted per ``genres`` text in each task, so counting all of them
    costs no more than a sample would.
    """
    counts = label_counts(enriched, [])
    total = F.sum("n_ratings").over(Window.partitionBy())
    return counts.select("genre", (F.lit(100.0) * F.col("n_ratings") / total).alias("share_pct"))


def approx_heavy_items(enriched: DataFrame, min_share_pct: float = HEAVY_MIN_SHARE_PCT) -> DataFrame:
    """Movies holding at least ``min_share_pct`` percent of enriched ratings.

    Counts per movie are partially aggregated in each task, so the blockbuster
    holding a tenth of all rows never meets a single task whole.
    """
    counts = enriched.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.select("item_id", (F.lit(100.0) * F.col("n") / total).alias("share_pct"))
    return shares.where(F.col("share_pct") >= F.lit(min_share_pct))
