"""The enriched rating table and the rating-by-genre table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import epoch_day, genre_labels, weekday_name
from reelrank.operators.joins import join_catalogue


def enrich_ratings(ratings: DataFrame, movies: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings of catalogued movies with title, genres, day and weekday.

    An inner join: ratings of unknown movies drop out; every other row,
    repeats included, stays once. ``day`` is the calendar date of ``epoch_s``
    in ``tz`` and ``weekday`` its English name; the session zone never
    matters. Columns the caller does not use are pruned by the optimizer, so
    downstream rules pay only for what they read.
    """
    joined = join_catalogue(ratings.select("user_id", "item_id", "rating", "epoch_s"), movies)
    return joined.select(
        "user_id",
        "item_id",
        "rating",
        "epoch_s",
        "title",
        "genres",
        epoch_day("epoch_s", tz).alias("day"),
    ).withColumn("weekday", weekday_name("day"))


def genre_fact(enriched: DataFrame) -> DataFrame:
    """One row per enriched rating and genre label of its movie.

    Labels are kept as stored (no trimming or de-duplication), so a repeated
    label gives two rows and null genres give none.
    """
    return enriched.select(
        "user_id",
        "item_id",
        "rating",
        "epoch_s",
        "title",
        F.explode(genre_labels("genres")).alias("genre"),
        "day",
        "weekday",
    )


def split_genres(movies: DataFrame) -> DataFrame:
    """Each catalogue entry's labels with their 1-based position."""
    return movies.select(
        "item_id", F.posexplode(genre_labels("genres")).alias("pos", "genre")
    ).select("item_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")
