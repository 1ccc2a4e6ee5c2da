"""Top-k with a total order.

Scores tie often, so every ranking breaks ties by the item key ascending and
puts null scores last. A global top-k is ``orderBy().limit()``, which Spark
runs as a per-partition top-k followed by a merge (no full sort). A per-group
top-k filters ``row_number()``; Spark pushes that limit below the shuffle
(window group limit), so each task forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_order(score: str, key: str = "item_id") -> list[Column]:
    return [F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, score: str, k: int, key: str = "item_id") -> DataFrame:
    """The ``k`` rows with the greatest ``score``; ties by ``key`` ascending."""
    return df.orderBy(*score_order(score, key)).limit(k)


def sort_by_score(df: DataFrame, score: str, key: str = "item_id") -> DataFrame:
    """All rows, greatest ``score`` first; ties by ``key`` ascending."""
    return df.orderBy(*score_order(score, key))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with the rank in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
