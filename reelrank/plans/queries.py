"""Queries over a folder of input tables.

Each function takes a session and the folder holding ``ratings.parquet``,
``movies.parquet``, ``tags.parquet`` and ``rating_feed.parquet`` and returns a
lazy DataFrame with the query's documented columns. Nothing is collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.operators import activity, approx, bursts, enrich, feed, joins, profile, recall, search, tags
from reelrank.plans import jobs
from reelrank.sources.tables import load_tables
from reelrank.sources.workspace import output_folder


def _enriched(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    t = load_tables(spark, folder)
    return enrich.enrich_ratings(t.ratings, t.movies, tz)


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of catalogued movies with title, genres, UTC day and weekday."""
    return _enriched(spark, folder)


def genre_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched rating once per genre label of its movie."""
    return enrich.genre_fact(_enriched(spark, folder))


def split_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue entries' genre labels with their positions."""
    return enrich.split_genres(load_tables(spark, folder).movies)


def rating_calendar_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating's UTC date-time text, ISO day, compact day and weekday."""
    return profile.rating_calendar_keys(load_tables(spark, folder).ratings)


def latest_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """The 7 latest days with a rating of a movie that has genre labels."""
    return recall.latest_active_days(_enriched(spark, folder))


def weekly_top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1: top 500 movies by genre-weighted rating sum over the active days."""
    return recall.weekly_top_rated(_enriched(spark, folder))


def weekly_top_rated_plain(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1 with a plain (unweighted) rating sum."""
    return recall.weekly_top_rated(_enriched(spark, folder), genre_weighted=False)


def quality_gated_top(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 2: Rule 1's candidates with at most 5% bad ratings of all time."""
    return recall.gated_list(recall.weekly_top_with_gate(_enriched(spark, folder)))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of movies passing the quality gate."""
    return profile.row_count(quality_gated_top(spark, folder))


def bad_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: all-time rating and bad-rating counts, bad share and gate outcome."""
    return recall.bad_rating_stats(_enriched(spark, folder))


def item_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie: first and last rating time and the span in hours."""
    return recall.item_time_span(_enriched(spark, folder))


def hourly_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3: the 100 hottest movies of 2023-12-31 20:00 UTC."""
    return recall.hourly_hot(_enriched(spark, folder))


def hourly_hot_all_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3 for every clock hour of the history."""
    return recall.hourly_hot_all_hours(_enriched(spark, folder))


def weekly_top_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre label, the 50 best movies over the active days."""
    return recall.weekly_top_by_genre(_enriched(spark, folder))


def genre_cold_start_top(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre label, the 50 best movies of the whole history."""
    return recall.genre_cold_start_top(_enriched(spark, folder))


def weekly_top_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1 as computed on each day of December 2023."""
    return recall.weekly_top_as_of(_enriched(spark, folder))


def recall_candidate_union(spark: SparkSession, folder: str) -> DataFrame:
    """All three recall lists merged, with membership flags."""
    e = _enriched(spark, folder)
    return recall.recall_candidate_union(recall.weekly_top_with_gate(e), recall.hourly_hot(e))


def rating_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's latest rating beside the stars predicted from all earlier ones."""
    t = load_tables(spark, folder)
    return jobs.rating_model_job(quality_gated_top(spark, folder), t.ratings, t.movies, output_folder(spark, "rating_model", folder))


def personal_recall_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's list of 20 unseen movies: similar to those they rated, then the gated list's best."""
    t = load_tables(spark, folder)
    return jobs.personal_recall_job(quality_gated_top(spark, folder), t.ratings, t.movies, output_folder(spark, "personal_recall", folder))


def date_range_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 movies by plain rating sum from 2023-06-01 up to 2023-06-08."""
    return profile.date_range_top(_enriched(spark, folder))


def genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-by-label rows and share per genre label."""
    return profile.genre_distribution(_enriched(spark, folder))


def genre_weekday_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-by-label rows per weekday and label, with shares within the weekday."""
    return profile.genre_weekday_distribution(_enriched(spark, folder))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: ratings, distinct users and movies, rating sum."""
    return profile.daily_activity(_enriched(spark, folder))


def rating_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ratings per stored star value, with shares and a validity flag."""
    return profile.rating_value_distribution(_enriched(spark, folder))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ratings per UTC weekday and hour of day."""
    return profile.hourly_activity(_enriched(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 enriched ratings by user, movie, time and rating."""
    return profile.preview_rows(_enriched(spark, folder))


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The genre distribution in a seeded random order."""
    return profile.shuffle_rows(profile.genre_distribution(_enriched(spark, folder)))


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined ratings rows with the first rule each breaks; writes the valid rows and these."""
    t = load_tables(spark, folder)
    return jobs.validate_ratings(spark, t.ratings, t.movies, output_folder(spark, "validate_ratings", folder))


def validate_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined tag rows: null, blank or unknown movie; writes the usable rows and these."""
    t = load_tables(spark, folder)
    return jobs.validate_tags(spark, t.tags, t.movies, output_folder(spark, "validate_tags", folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of each normalised tag, with distinct users and movies."""
    return tags.tag_counts(load_tables(spark, folder).tags)


def top_tags_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used normalised tags of each catalogued movie."""
    t = load_tables(spark, folder)
    return tags.top_tags_per_item(t.tags, t.movies)


def candidate_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The quality-gated list with each candidate's five most used tags."""
    t = load_tables(spark, folder)
    gated = recall.gated_list(recall.weekly_top_with_gate(enrich.enrich_ratings(t.ratings, t.movies)))
    return tags.candidate_tags(gated, t.tags, t.movies)


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return approx.approx_distinct_raters(_enriched(spark, folder))


def approx_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rating-by-label rows per label."""
    return approx.approx_genre_share(_enriched(spark, folder))


def approx_heavy_items(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding at least 1% of enriched ratings, with their shares."""
    return approx.approx_heavy_items(_enriched(spark, folder))


def _combined_enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    combined = feed.combined_ratings(t.ratings, feed.earliest_deliveries(t.feed))
    return enrich.enrich_ratings(combined, t.movies)


def hourly_hot_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 3 on the feed's deduplicated events for 2024-01-03 18:00 UTC."""
    t = load_tables(spark, folder)
    events = feed.earliest_deliveries_between(t.feed, feed.FEED_HOT_START, recall.HOUR_SECONDS)
    return recall.hourly_hot(enrich.enrich_ratings(events, t.movies), start=feed.FEED_HOT_START)


def weekly_top_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1 over the history plus the feed's deduplicated events."""
    return recall.weekly_top_rated(_combined_enriched(spark, folder))


def gated_top_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rules 1 and 2 over the history plus the feed's deduplicated events."""
    return recall.gated_list(recall.weekly_top_with_gate(_combined_enriched(spark, folder)))


def rating_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a movie drew unusually many ratings, over the history plus the feed's events."""
    t = load_tables(spark, folder)
    combined = feed.combined_ratings(t.ratings, feed.earliest_deliveries(t.feed))
    return bursts.rating_bursts(joins.known_items(combined, t.movies))


def movie_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best movies for each distinct tag, taken as a search text, over titles and tags."""
    t = load_tables(spark, folder)
    index = output_folder(spark, "movie_search", folder)
    search.write_search_index(t.movies, t.tags, index)
    texts = tags.normalized_tag_counts(t.tags, []).select(F.col("tag").alias("search_text"))
    return search.search_movies(spark, texts, index).select("search_text", "item_id", "score", "rank")


def stage_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched table written partitioned by day to its stage and read back."""
    return jobs.stage_enriched(_enriched(spark, folder), output_folder(spark, "stage_roundtrip", folder))


def recall_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recall script end to end; returns the gated list, writes all three lists."""
    return jobs.recall_lists_job(
        spark, f"{folder}/ratings.parquet", f"{folder}/movies.parquet", output_folder(spark, "recall_lists_job", folder)
    )


def ratings_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """The profiling script end to end; returns the genre distribution."""
    return jobs.ratings_profile_job(
        spark,
        f"{folder}/ratings.parquet",
        f"{folder}/movies.parquet",
        f"{folder}/tags.parquet",
        output_folder(spark, "ratings_profile_job", folder),
    )
