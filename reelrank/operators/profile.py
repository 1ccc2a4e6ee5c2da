"""Dataset profiling: date-range lists, genre distributions and daily activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import (
    day_compact,
    day_iso,
    epoch_day,
    genre_labels,
    is_valid_stars,
    local_datetime,
    weekday_name,
)
from reelrank.functions.calendar import SECONDS_PER_DAY, is_utc, local_time_text
from reelrank.operators.ranking import top_k

DATE_RANGE_START = dt.date(2023, 6, 1)
DATE_RANGE_END = dt.date(2023, 6, 8)
DATE_RANGE_K = 10
PREVIEW_ROWS = 20
SHUFFLE_SEED = 42


def _epoch_of(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def date_range_top(
    enriched: DataFrame,
    start: dt.date = DATE_RANGE_START,
    end: dt.date = DATE_RANGE_END,
    k: int = DATE_RANGE_K,
) -> DataFrame:
    """The ``k`` movies with the greatest plain rating sum on days ``start <= day < end``.

    Besides the exact filter on ``day``, a looser filter on ``epoch_s`` (one
    day of margin on each side, enough for any zone) reaches the Parquet scan.
    """
    lo = _epoch_of(start) - SECONDS_PER_DAY
    hi = _epoch_of(end) + SECONDS_PER_DAY
    rows = enriched.where(
        (F.col("epoch_s") >= F.lit(lo))
        & (F.col("epoch_s") < F.lit(hi))
        & (F.col("day") >= F.lit(start))
        & (F.col("day") < F.lit(end))
    )
    scores = rows.groupBy("item_id").agg(F.sum("rating").alias("rating_sum"))
    return top_k(scores, "rating_sum", k).select("item_id", "rating_sum")


def label_counts(enriched: DataFrame, keys: list[str]) -> DataFrame:
    """Rating-by-label counts per ``keys`` and label, counted before exploding.

    Rows are counted per distinct ``genres`` text first; only those few
    aggregate rows are split into labels, never the rating rows themselves.
    """
    per_text = enriched.where(F.col("genres").isNotNull()).groupBy(*keys, "genres").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.select(*keys, F.explode(genre_labels("genres")).alias("genre"), "n")
        .groupBy(*keys, "genre")
        .agg(F.sum("n").alias("n_ratings"))
    )


def genre_distribution(enriched: DataFrame) -> DataFrame:
    """Rating-by-label rows per genre label, and each label's percentage share.

    The share's denominator is a window over the per-label table, which has
    one row per distinct label.
    """
    counts = label_counts(enriched, [])
    total = F.sum("n_ratings").over(Window.partitionBy())
    return counts.select("genre", "n_ratings", (F.lit(100.0) * F.col("n_ratings") / total).alias("share_pct"))


def genre_weekday_distribution(enriched: DataFrame) -> DataFrame:
    """Rating-by-label rows per weekday and label, with the label's share of its weekday."""
    counts = label_counts(enriched.where(F.col("weekday").isNotNull()), ["weekday"])
    total = F.sum("n_ratings").over(Window.partitionBy("weekday"))
    return counts.select(
        "weekday", "genre", "n_ratings", (F.lit(100.0) * F.col("n_ratings") / total).alias("share_pct")
    )


def daily_activity(enriched: DataFrame) -> DataFrame:
    """Per day with ratings: rating count, distinct users and movies, rating sum."""
    return (
        enriched.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("user_id").alias("n_users"),
            F.countDistinct("item_id").alias("n_items"),
            F.sum("rating").alias("rating_sum"),
        )
        .select("day", weekday_name("day").alias("weekday"), "n_ratings", "n_users", "n_items", "rating_sum")
    )


def rating_value_distribution(enriched: DataFrame) -> DataFrame:
    """Enriched ratings per stored star value (null and off-grid values included), with shares.

    The profile behind the quality gate: how much of the history sits at or
    below one star, and how many values are off the half-star grid.
    """
    counts = enriched.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy())
    return counts.select(
        "rating",
        "n_ratings",
        (F.lit(100.0) * F.col("n_ratings") / total).alias("share_pct"),
        is_valid_stars("rating").alias("valid"),
    )


def hourly_activity(enriched: DataFrame) -> DataFrame:
    """Enriched ratings per UTC weekday and hour of day: count, distinct movies, rating sum.

    Shows when ratings arrive, which is what the hourly hot list's hour is
    chosen by.
    """
    rows = enriched.where(F.col("epoch_s").isNotNull()).withColumn(
        "hour", (F.pmod(F.col("epoch_s"), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")
    )
    return rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("item_id").alias("n_items"),
        F.sum("rating").alias("rating_sum"),
    )


def rating_calendar_keys(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every rating with its local date-time text, ISO and compact day and weekday in ``tz``."""
    day = epoch_day("epoch_s", tz) if is_utc(tz) else local_datetime("epoch_s", tz).cast("date")
    return ratings.select(
        "user_id",
        "item_id",
        "epoch_s",
        local_time_text("epoch_s", tz).alias("local_time"),
        day.alias("_day"),
    ).select(
        "user_id",
        "item_id",
        "epoch_s",
        "local_time",
        day_iso("_day").alias("day_iso"),
        day_compact("_day").alias("day_compact"),
        weekday_name("_day").alias("weekday"),
    )


def preview_rows(enriched: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` enriched rows by user, movie, time and rating (nulls last)."""
    order = [F.col(c).asc_nulls_last() for c in ("user_id", "item_id", "epoch_s", "rating")]
    return enriched.orderBy(*order).limit(n)


def shuffle_rows(distribution: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """The genre distribution with a seeded random ``position`` 1..G.

    Positions come from a hash of the seed and the genre, so they do not
    depend on partitioning or input order. The window spans one row per label.
    """
    key = F.xxhash64(F.lit(seed), F.col("genre"))
    w = Window.orderBy(key, F.col("genre"))
    return distribution.select("genre", "n_ratings", F.row_number().over(w).alias("position"))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df`` (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("n"))
