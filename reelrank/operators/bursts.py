"""Periods in which a movie drew unusually many ratings."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import epoch_day
from reelrank.operators.joins import bounded_broadcast


def best_bursts(days: list[tuple[int, int, int, int]], share: float, cost: float) -> list[tuple[int, int, int, float]]:
    """The non-overlapping runs of days with the greatest total strength.

    ``days`` lists the days on which the movie was rated, in order: the day's
    place among all days, all ratings up to and with the day, the day's
    ratings, and the movie's. A run gains ``ln 2`` for each rating of the
    movie, loses ``ln(1 + share)`` for every rating of its days, and costs
    ``cost``. Of equally strong choices, the one with the fewest days wins.
    Returns first and last place in ``days``, ratings and strength of each run.

    Days without a rating of the movie only lose, so runs begin and end on
    rated days and the days between them enter as one sum.
    """
    loss = math.log1p(share)
    outside, inside = (0.0, 0), (-math.inf, 0)
    began, closed = [], []
    for i, (place, total, rated, own) in enumerate(days):
        longer = (-math.inf, 0)
        if i:
            longer = (inside[0] - loss * (total - rated - days[i - 1][1]), inside[1] - (place - days[i - 1][0] - 1))
        fresh = (outside[0] - cost, outside[1])
        began.append(i if fresh >= longer else began[-1])
        start = max(fresh, longer)
        inside = (start[0] + own * math.log(2) - rated * loss, start[1] - 1)
        closed.append(inside > outside)
        outside = max(outside, inside)
    found, i = [], len(days) - 1
    while i >= 0:
        if closed[i]:
            first = began[i]
            own = sum(day[3] for day in days[first : i + 1])
            spanned = days[i][1] - days[first][1] + days[first][2]
            found.append((first, i, own, own * math.log(2) - spanned * loss - cost))
            i = first
        i -= 1
    return found[::-1]


def rating_bursts(rated: DataFrame) -> DataFrame:
    """Each movie's bursts: runs of days on which its odds of being rated had doubled.

    ``rated`` holds ``item_id`` and ``epoch_s``, one row per rating; rows
    without a time after 1970 are left out. Returns ``item_id``, ``start_day``,
    ``end_day``, ``n_ratings`` and ``strength``; movies without a burst have no
    row. Ratings are counted per movie and day before anything else, so what
    one task holds of a movie is bounded by the calendar, however popular it is.
    """
    daily = rated.where("epoch_s > 0").groupBy("item_id", epoch_day("epoch_s").alias("day")).agg(F.count("*").alias("own"))
    ordered = Window.orderBy("day")
    days = daily.groupBy("day").agg(F.sum("own").alias("rated")).select(
        "day", "rated", F.row_number().over(ordered).alias("place"), F.sum("rated").over(ordered).alias("total")
    )
    whole = days.agg(F.max("place").alias("n_days"), F.max("total").alias("n_rows"))
    rows = daily.join(bounded_broadcast(days), "day").select(
        "item_id", "day", "place", "total", "rated", "own", *(whole.select(c).scalar().alias(c) for c in ("n_days", "n_rows"))
    )

    # A movie's days come one after the other, so Python holds one movie and one batch of rows at a time.
    rows = rows.repartition("item_id").sortWithinPartitions("item_id", "place")

    def bursts_of(movie: list[tuple]) -> Iterator[tuple]:
        item, n_days, n_rows = movie[0][0], *movie[0][6:]
        days = [row[2:6] for row in movie]
        for first, last, own, strength in best_bursts(days, sum(day[3] for day in days) / n_rows, math.log(n_days)):
            yield item, movie[first][1], movie[last][1], own, strength

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = chain.from_iterable(zip(*(frame[c].tolist() for c in frame), strict=True) for frame in frames)
        found = chain.from_iterable(bursts_of(list(movie)) for _, movie in groupby(lines, itemgetter(0)))
        for some in batched(found, 10_000):
            yield pd.DataFrame(some, columns=["item_id", "start_day", "end_day", "n_ratings", "strength"])

    return rows.mapInPandas(search, "item_id long, start_day date, end_day date, n_ratings long, strength double")
