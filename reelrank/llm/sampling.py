"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(rows: DataFrame, label: str) -> dict:
    """Rows of each class, null labels aside. The number of classes must be small."""
    return {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def class_sample(rows: DataFrame, label: str, counts: dict, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class (all of a smaller one), chosen by a hash of ``doc_id``."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen |= (F.col(label) == value) & (chance < per_class / count)
    return rows.where(chosen)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict]:
    """``doc_id``, ``text`` and ``label`` of a bounded sample, and the class counts of all ``labels``.

    Only the sampled ids, about ``per_class`` for each of the two classes, are broadcast.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    counts = class_counts(marked, "label")
    ids = class_sample(marked, "label", counts, per_class).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id"), counts
