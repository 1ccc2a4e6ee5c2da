"""Clean a corpus and pack it for training.

The stages drop toxic documents, then those of low quality, keep one document
of each near-duplicate class, and pack the rest into sequences. ``run`` writes
each stage's result to the shared folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality import quality_score, train_quality_model
from reelrank.llm.queries import read
from reelrank.llm.storage import stored
from reelrank.llm.toxicity import toxicity_score, train_toxicity_model

#: Documents are rejected at this toxicity or more, and below this quality.
TOXIC, GOOD = 0.5, 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that aren't toxic."""
    model = train_toxicity_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of good quality."""
    model = train_quality_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, by five-word shingles at 80 %."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
