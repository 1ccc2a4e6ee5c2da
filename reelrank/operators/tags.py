"""Tag statistics, counting spelling variants of one tag together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import tag_normal_form
from reelrank.operators.joins import known_items
from reelrank.operators.ranking import top_k_per_group

TOP_TAGS_K = 10
CANDIDATE_TAGS_K = 5


def normalized_tags(tags: DataFrame) -> DataFrame:
    """Tag rows with ``tag`` replaced by its normal form; null and blank tags dropped."""
    cols = [c for c in tags.columns if c != "tag"]
    out = tags.where(F.col("tag").isNotNull()).select(*cols, tag_normal_form("tag").alias("tag"))
    return out.where(F.col("tag") != F.lit(""))


def normalized_tag_counts(tags: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per ``keys`` and normal form, normalising each distinct raw tag once per key.

    Exact raw tags are counted in the JVM first (with partial aggregation), so
    the Python normalisation sees one row per distinct (key, raw tag) after
    the shuffle, spread over all tasks, instead of every tag row.
    """
    raw = tags.where(F.col("tag").isNotNull()).groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("n_raw"))
    normal = raw.select(*keys, tag_normal_form("tag").alias("tag"), "n_raw").where(F.col("tag") != F.lit(""))
    return normal.groupBy(*keys, "tag").agg(F.sum("n_raw").alias("n"))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per normal form: rows, distinct users and distinct movies (unknown movies included)."""
    per_pair = normalized_tag_counts(tags, ["user_id", "item_id"])
    return per_pair.groupBy("tag").agg(
        F.sum("n").alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
    )


def _ranked_tags(tags: DataFrame, k: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per movie, its ``k`` most used normal forms; ``carry`` columns ride along the key."""
    keys = ["item_id", *carry]
    order = [F.col("n").desc(), F.col("tag").asc()]
    ranked = top_k_per_group(normalized_tag_counts(tags, keys), ["item_id"], order, k)
    return ranked.select(*keys, "tag", "n", "rank")


def top_tags_per_item(tags: DataFrame, movies: DataFrame, k: int = TOP_TAGS_K) -> DataFrame:
    """The ``k`` most used normal forms of each catalogued movie; ties by tag text."""
    return _ranked_tags(known_items(tags, movies), k)


def candidate_tags(candidates: DataFrame, tags: DataFrame, movies: DataFrame, k: int = CANDIDATE_TAGS_K) -> DataFrame:
    """Each candidate's ``k`` most used tags, with its ``week_rating``.

    The candidate list is bounded, so it is broadcast into the tag scan first:
    only candidates' tags are normalised and counted, and the candidates'
    scores ride along, so the candidate plan runs once.
    """
    cand = F.broadcast(candidates.select("item_id", "week_rating"))
    own = known_items(tags, movies).join(cand, "item_id")
    return _ranked_tags(own, k, carry=("week_rating",)).select("item_id", "week_rating", "tag", "n", "rank")
