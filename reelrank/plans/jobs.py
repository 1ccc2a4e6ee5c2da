"""Jobs that read files, write tables and read their results back.

Every job writes to locations it is given and replaces what they held, so a
rerun with the same inputs leaves exactly one complete copy of each output.
Each output is written once per run; a job never reads and overwrites the
same location in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas
from reelrank.functions import epoch_day
from reelrank.operators import audience, cleaning, enrich, profile, recall, similar, taste
from reelrank.operators.joins import fits_broadcast
from reelrank.operators.ranking import score_order, top_k_per_group
from reelrank.operators.spread import parts_for
from reelrank.sources.csv import read_movies_csv, read_ratings_csv, read_tags_csv
from reelrank.sources.stage import read_stage, write_stage

OUTCOME_VALID = "valid"
OUTCOME_QUARANTINE = "quarantine"


def _with_outcome(tagged: DataFrame) -> DataFrame:
    outcome = F.when(F.col("reason").isNull(), F.lit(OUTCOME_VALID)).otherwise(F.lit(OUTCOME_QUARANTINE))
    return tagged.withColumn("outcome", outcome)


def _read_outcome(spark: SparkSession, root: str, outcome: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/outcome={outcome}")


RATINGS_INGESTED = T.StructType([*schemas.RATINGS.fields, T.StructField("reason", T.StringType()), T.StructField("day", T.DateType())])
TAGS_INGESTED = T.StructType([*schemas.TAGS.fields, T.StructField("reason", T.StringType())])


def ingest_ratings(spark: SparkSession, csv_path: str, movies: DataFrame, table_root: str) -> DataFrame:
    """Load rating CSV files into a day-partitioned table of valid ratings.

    One pass parses the CSV, applies the rating rules and writes both outcomes
    in one job: ``<table_root>/outcome=valid/day=...`` holds the valid rows and
    ``<table_root>/outcome=quarantine/`` the failing rows with their reason.
    The write replaces the whole table, so a rerun after a completed or
    interrupted run leaves exactly one copy of every row. Returns the valid
    rows read back with ``day``.
    """
    raw = read_ratings_csv(spark, csv_path)
    tagged = cleaning.tag_rating_reasons(raw, movies)
    # Only valid rows are laid out by day; the quarantine is one partition.
    tagged = tagged.withColumn("day", F.when(F.col("reason").isNull(), epoch_day("epoch_s")))
    write_stage(_with_outcome(tagged), table_root, partition_by=["outcome", "day"])
    valid = _read_outcome(spark, table_root, OUTCOME_VALID, RATINGS_INGESTED)
    return valid.select("user_id", "item_id", "rating", "epoch_s", "day")


def ingested_rating_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    """The quarantined rows of an ingested rating table, with their reason."""
    q = _read_outcome(spark, table_root, OUTCOME_QUARANTINE, RATINGS_INGESTED)
    return q.select("user_id", "item_id", "rating", "epoch_s", "reason")


def ingest_tags(spark: SparkSession, csv_path: str, movies: DataFrame, table_root: str) -> DataFrame:
    """Load tag CSV files into a table of usable tags, quarantining the rest.

    Tags are stored exactly as read (not normalised). Both outcomes are
    written in one job under ``<table_root>/outcome=...``, replacing the table.
    """
    raw = read_tags_csv(spark, csv_path)
    tagged = _with_outcome(cleaning.tag_tag_reasons(raw, movies))
    write_stage(tagged, table_root, partition_by=["outcome"])
    usable = _read_outcome(spark, table_root, OUTCOME_VALID, TAGS_INGESTED)
    return usable.select("user_id", "item_id", "tag", "epoch_s")


def ingested_tag_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    q = _read_outcome(spark, table_root, OUTCOME_QUARANTINE, TAGS_INGESTED)
    return q.select("user_id", "item_id", "tag", "epoch_s", "reason")


def _split_outcomes(spark: SparkSession, tagged: DataFrame, table_root: str) -> DataFrame:
    """Write valid and failing rows in one job, replacing an earlier run's; return the failing ones."""
    split = _with_outcome(tagged)
    write_stage(split, table_root, partition_by=["outcome"])
    return read_stage(spark, table_root, like=split).where(F.col("outcome") == OUTCOME_QUARANTINE).drop("outcome")


def validate_ratings(spark: SparkSession, ratings: DataFrame, movies: DataFrame, table_root: str) -> DataFrame:
    """Split ratings under ``table_root`` into ``outcome=valid`` and ``outcome=quarantine``; return the latter."""
    return _split_outcomes(spark, cleaning.tag_rating_reasons(ratings, movies), table_root)


def validate_tags(spark: SparkSession, tags: DataFrame, movies: DataFrame, table_root: str) -> DataFrame:
    """Split tags under ``table_root`` into ``outcome=valid`` and ``outcome=quarantine``; return the latter."""
    return _split_outcomes(spark, cleaning.tag_tag_reasons(tags, movies), table_root)


def ingest_catalogue(spark: SparkSession, csv_path: str, table_root: str) -> DataFrame:
    """Load the catalogue CSV into ``<table_root>/catalogue`` and report issues.

    Entries with issues stay in the catalogue unchanged; the issue report of
    ``validate_movies`` is written to ``<table_root>/issues`` from the written
    catalogue, so the CSV is parsed once. Returns the catalogue read back.
    """
    catalogue_path = f"{table_root}/catalogue"
    write_stage(read_movies_csv(spark, csv_path), catalogue_path)
    catalogue = spark.read.schema(schemas.MOVIES).parquet(catalogue_path)
    write_stage(cleaning.validate_movies(catalogue), f"{table_root}/issues")
    return catalogue


def stage_enriched(enriched: DataFrame, path: str, dealt: bool = False) -> DataFrame:
    """Write the enriched table partitioned by day, replacing ``path``, and read it back.

    Rows with a null day go to Spark's default partition and read back with
    a null day. The read-back has the enriched table's columns and types.
    ``dealt`` says that the rows of a day already lie together.
    """
    write_stage(enriched, path, partition_by=["day"], dealt=dealt)
    return read_stage(enriched.sparkSession, path, like=enriched)


def recall_lists_job(spark: SparkSession, ratings_path: str, movies_path: str, out_root: str) -> DataFrame:
    """The rule-based recall script: enrich, then write the weekly, gated and hourly lists.

    Inputs are Parquet tables read with fixed schemas. The enriched table
    stays a lazy plan: each rule reads only the two or three rating columns it
    needs, which costs less than rewriting the whole history as a stage. The
    gate reads the written weekly list, so Rule 1 runs once. Outputs go to
    ``<out_root>/{weekly_top,gated_top,hourly_hot}``, each replaced on rerun.
    Returns the gated list read back.
    """
    ratings = spark.read.schema(schemas.RATINGS).parquet(ratings_path)
    movies = spark.read.schema(schemas.MOVIES).parquet(movies_path)
    enriched = enrich.enrich_ratings(ratings, movies)
    weekly_path = f"{out_root}/weekly_top"
    write_stage(recall.weekly_top_rated(enriched), weekly_path)
    weekly = spark.read.parquet(weekly_path)
    write_stage(recall.quality_gated_top(weekly, enriched), f"{out_root}/gated_top")
    write_stage(recall.hourly_hot(enriched), f"{out_root}/hourly_hot")
    return spark.read.parquet(f"{out_root}/gated_top")


def ratings_profile_job(
    spark: SparkSession, ratings_path: str, movies_path: str, tags_path: str, out_root: str
) -> DataFrame:
    """The dataset-profiling script: stage enriched and by-label tables, write the lists.

    Reads the three tables with fixed schemas (tags are only previewed: their
    first rows by user, movie and time are written to ``tags_preview``),
    stages the enriched table and the rating-by-label table in their own
    locations, writes the date-range top list, and returns the genre
    distribution computed from the staged enriched table.
    """
    ratings = spark.read.schema(schemas.RATINGS).parquet(ratings_path)
    movies = spark.read.schema(schemas.MOVIES).parquet(movies_path)
    tags = spark.read.schema(schemas.TAGS).parquet(tags_path)
    preview = tags.orderBy(*[F.col(c).asc_nulls_last() for c in ("user_id", "item_id", "epoch_s")]).limit(5)
    write_stage(preview, f"{out_root}/tags_preview")
    # Ratings are a few numbers: they move to their day before the catalogue's
    # texts join them and before each becomes a row per label. A catalogue too
    # large for that moves them again.
    dealt = fits_broadcast(movies)
    by_day = ratings.withColumn("day", epoch_day("epoch_s")).hint("rebalance", "day") if dealt else ratings
    rows = enrich.enrich_ratings(by_day, movies)
    enriched = stage_enriched(rows, f"{out_root}/enriched", dealt)
    write_stage(enrich.genre_fact(rows), f"{out_root}/by_label", partition_by=["day"], dealt=dealt)
    write_stage(profile.date_range_top(enriched), f"{out_root}/date_range_top")
    return profile.genre_distribution(enriched)


def rating_model_job(gated: DataFrame, ratings: DataFrame, movies: DataFrame, out_root: str) -> DataFrame:
    """Learn users' tastes, rank each user's recall list by them, and test the predictions.

    The model learns from every valid rating but each user's latest, which is
    held out. Writes the model's tables, ``held_out`` (with predicted stars),
    ``errors`` (the model's beside those of plain guesses) and ``user_lists``:
    ``gated`` as a list for each user, the movies ranked by predicted stars.
    Returns the held-out ratings with their predictions.
    """
    valid = cleaning.tag_rating_reasons(ratings, movies).where(F.col("reason").isNull())
    write_stage(taste.hold_out_latest(cleaning.latest_rating_per_pair(valid, parts_for(ratings))), f"{out_root}/ratings")
    latest = ratings.sparkSession.read.parquet(f"{out_root}/ratings")
    train = latest.where(~F.col("held_out"))
    model = taste.fit_taste_model(train, out_root)
    write_stage(model.predict(latest.where("held_out").select("user_id", "item_id", "rating")), f"{out_root}/held_out")
    predicted = ratings.sparkSession.read.parquet(f"{out_root}/held_out")
    write_stage(taste.prediction_errors(predicted, train), f"{out_root}/errors")
    lists = model.predict(audience.user_recall_lists(gated, ratings).drop("rank"))
    write_stage(top_k_per_group(lists, ["user_id"], score_order("predicted"), audience.USER_K), f"{out_root}/user_lists")
    return predicted.select("user_id", "item_id", "rating", "predicted")


def personal_recall_job(gated: DataFrame, ratings: DataFrame, movies: DataFrame, out_root: str) -> DataFrame:
    """Give every user of ``ratings`` a recall list of their own, and return the lists.

    A list starts with unseen movies that are similar to those the user rated,
    and is filled up from ``gated``. Writes ``similar_movies``, the lists'
    ``similar`` part and the whole ``user_lists``, replacing earlier ones.
    """
    spark = ratings.sparkSession
    latest = cleaning.latest_rating_per_pair(cleaning.valid_rows(cleaning.tag_rating_reasons(ratings, movies)))
    write_stage(similar.similar_movies(latest), f"{out_root}/similar_movies")
    near = audience.unseen_similar(spark.read.parquet(f"{out_root}/similar_movies"), latest, ratings)
    write_stage(near, f"{out_root}/similar")
    write_stage(audience.filled_lists(spark.read.parquet(f"{out_root}/similar"), gated, ratings), f"{out_root}/user_lists")
    return spark.read.parquet(f"{out_root}/user_lists")
