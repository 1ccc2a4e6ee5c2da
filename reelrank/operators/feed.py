"""Batch views of the live rating feed.

The feed redelivers events (same ``event_id`` and payload, later
``received_at``) and holds exact copies. An event counts once, as its earliest
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import bounded_broadcast

# Event ids up to this many are broadcast to pick their deliveries.
BROADCAST_EVENTS = 2_000_000

FEED_HOT_START = 1704304800  # 2024-01-03 18:00 UTC

EVENT_COLUMNS = ("event_id", "user_id", "item_id", "rating", "epoch_s", "received_at")


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``event_id``: its delivery with the smallest ``received_at``.

    Each column is taken at the smallest ``received_at`` by a hash aggregation;
    deliveries tied on it are exact copies, so any of them is the same row.
    """
    payload = [F.min_by(c, "received_at").alias(c) for c in EVENT_COLUMNS[1:-1]]
    return feed.groupBy("event_id").agg(*payload, F.min("received_at").alias("received_at")).select(*EVENT_COLUMNS)


def earliest_deliveries_between(feed: DataFrame, start: int, seconds: int) -> DataFrame:
    """The earliest deliveries with an event time in ``[start, start + seconds)``.

    The time filter reaches the scan and finds the events that may qualify; only
    their deliveries are then aggregated. The filter applies again to the
    result, as a redelivery may carry another time than the first one.
    """
    within = (F.col("epoch_s") >= F.lit(start)) & (F.col("epoch_s") < F.lit(start + seconds))
    ids = feed.where(within).select("event_id").distinct()
    own = feed.join(bounded_broadcast(ids, BROADCAST_EVENTS), "event_id", "left_semi")
    return earliest_deliveries(own).where(within)


def combined_ratings(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """The rating history plus one rating row per distinct feed event."""
    cols = ["user_id", "item_id", "rating", "epoch_s"]
    return ratings.select(*cols).unionByName(events.select(*cols))
