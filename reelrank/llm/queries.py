"""The corpus operators, each applied to the tables of one folder.

Every function takes a session and a folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    filter_audit,
    fingerprints,
    language_id,
    near_duplicates,
    neighbours,
    packing,
    quality,
    secrets,
    segmentation,
    sharding,
    toxicity,
    url_filter,
)

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held_out, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, and its share of the letters."""
    docs = read(spark, folder, "documents")
    held_out = fold(3, 1)
    model = language_id.train_language_model(docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(model, "text", with_spans=False).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read(spark, folder, "documents")
    held_out = fold(5, 0)
    model = toxicity.train_toxicity_model(docs, read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, judged by its URL."""
    return url_filter.filter_urls(read(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in training sequences of at most 1,024 tokens, with a checksum of their ids."""
    return packing.pack_documents(read(spark, folder, "documents")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, by three-word shingles at 85 %."""
    classes = near_duplicates.near_duplicate_classes(read(spark, folder, "documents"), words=3, percent=85)
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = read(spark, folder, "documents")
    held_out = fold(5, 0)
    model = quality.train_quality_model(docs, read(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.fingerprint_documents(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(read(spark, folder, "documents"))
    constant = {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    return placed.withColumns(constant).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The four best piece segmentations of every document."""
    return segmentation.segment_documents(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many each rule finds, a checksum of those, and all spans."""
    docs = read(spark, folder, "documents")
    model = secrets.secret_model(secrets.labelled_words(docs))
    found = secrets.find_secrets(docs, model)
    counts = [secrets.count_kind(F.col("found"), k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS[:3])]
    by_rule = secrets.spans_text(F.filter("found", lambda s: s["kind"] < 3))
    return found.select("doc_id", *counts, F.sha2(by_rule, 256).alias("base_sha256"), secrets.spans_text(F.col("found")).alias("spans"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in each of their 120 orders."""
    return filter_audit.audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
