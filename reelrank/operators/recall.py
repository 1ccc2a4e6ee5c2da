"""The rule-based recall lists and the per-movie statistics behind them.

Rule 1 ranks movies by their genre-weighted rating sum over the latest seven
days that have data; Rule 2 keeps Rule 1's candidates whose all-time share of
bad ratings is at most 5%; Rule 3 ranks the movies of one hour by a
time-decayed score of their rating sum.

All rules take the enriched table (``enrich_ratings``). None of them explodes
the genre labels: Rule 1's weighting multiplies each rating by its movie's
label count, which equals summing the rating-by-genre table row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import decay_score, genre_labels, hour_start, label_count
from reelrank.functions.calendar import SECONDS_PER_DAY
from reelrank.functions.scores import DEFAULT_GRAVITY, bad_share_pct
from reelrank.operators.ranking import score_order, sort_by_score, top_k, top_k_per_group
from reelrank.sources.workspace import shared_root

WEEK_DAYS = 7
WEEKLY_K = 500
HOURLY_K = 100
GENRE_K = 50
BAD_AT_MOST = 1.0
MAX_BAD_PCT = 5
# The hour of the near-real-time hot list: 2023-12-31 20:00 UTC.
HOURLY_START = 1704052800
HOUR_SECONDS = 3600


def _labelled(enriched: DataFrame) -> DataFrame:
    """Rows whose movie has at least one genre label (non-null ``genres``)."""
    return enriched.where(F.col("genres").isNotNull())


def latest_active_days(enriched: DataFrame, n: int = WEEK_DAYS) -> DataFrame:
    """The ``n`` latest days with a rating of a movie that has genre labels.

    Days without such rows are skipped, so the days may span more than ``n``
    calendar days. The result has at most ``n`` rows, which makes it safe to
    broadcast into the joins that use it.
    """
    return (
        _labelled(enriched)
        .where(F.col("day").isNotNull())
        .select("day")
        .distinct()
        .orderBy(F.col("day").desc())
        .limit(n)
    )


def _week_start(enriched: DataFrame, n_days: int) -> Column:
    """The time of the first labelled rating on the ``n_days`` latest active days, as a scalar subquery.

    Every labelled rating from then on is on an active day, since days without
    ratings are skipped. Null without such ratings.
    """
    per_day = _labelled(enriched).where(F.col("day").isNotNull()).groupBy("day").agg(F.min("epoch_s").alias("first"))
    return per_day.orderBy(F.col("day").desc()).limit(n_days).agg(F.min("first")).scalar()


def _week_rows(enriched: DataFrame, n_days: int) -> DataFrame:
    """Labelled ratings of the active days; the time filter reaches the Parquet scan."""
    return _labelled(enriched).where(F.col("epoch_s") >= _week_start(enriched, n_days))


def weekly_scores(enriched: DataFrame, n_days: int = WEEK_DAYS, genre_weighted: bool = True) -> DataFrame:
    """Per movie, its rating sum over the active days, optionally genre-weighted."""
    weight = F.col("rating") * label_count("genres") if genre_weighted else F.col("rating")
    return _week_rows(enriched, n_days).groupBy("item_id").agg(F.sum(weight).alias("week_rating"))


def weekly_top_rated(
    enriched: DataFrame,
    n_days: int = WEEK_DAYS,
    k: int = WEEKLY_K,
    genre_weighted: bool = True,
) -> DataFrame:
    """Rule 1: the ``k`` movies with the greatest weekly rating sum.

    With ``genre_weighted`` each rating counts once per genre label of its
    movie; without it the sum is plain.
    """
    return top_k(weekly_scores(enriched, n_days, genre_weighted), "week_rating", k).select(
        "item_id", "week_rating"
    )


def gate_counts(bad_at_most: float = BAD_AT_MOST) -> list:
    """Aggregates of the quality gate: non-null ratings and bad ratings."""
    return [
        F.count("rating").alias("n_ratings"),
        F.count(F.when(F.col("rating") <= F.lit(bad_at_most), F.lit(1))).alias("n_bad"),
    ]


def passes_gate(n_bad: str = "n_bad", n_ratings: str = "n_ratings", max_bad_pct: float = MAX_BAD_PCT):
    """``n > 0`` and a bad share of at most ``max_bad_pct`` percent, by cross-multiplying."""
    n = F.col(n_ratings)
    return (n > 0) & (F.lit(100) * F.col(n_bad) <= F.lit(max_bad_pct) * n)


def bad_rating_stats(enriched: DataFrame, bad_at_most: float = BAD_AT_MOST, max_bad_pct: float = MAX_BAD_PCT) -> DataFrame:
    """Per movie: all-time non-null and bad rating counts, bad share and gate outcome."""
    return (
        enriched.groupBy("item_id")
        .agg(*gate_counts(bad_at_most))
        .select(
            "item_id",
            "n_ratings",
            "n_bad",
            bad_share_pct("n_bad", "n_ratings").alias("bad_pct"),
            passes_gate(max_bad_pct=max_bad_pct).alias("passes"),
        )
    )


def gate_flags(
    candidates: DataFrame,
    enriched: DataFrame,
    bad_at_most: float = BAD_AT_MOST,
    max_bad_pct: float = MAX_BAD_PCT,
) -> DataFrame:
    """Candidates with a ``passes`` flag from their all-time bad-rating share.

    The candidate list is bounded (k rows), so it is broadcast into the rating
    scan and only the candidates' rows are aggregated, not the whole history.
    Candidates carry their score through the aggregation, so the candidate
    plan runs once.
    """
    stats = (
        _labelled(enriched)
        .join(F.broadcast(candidates.select("item_id", "week_rating")), "item_id")
        .groupBy("item_id", "week_rating")
        .agg(*gate_counts(bad_at_most))
    )
    return stats.select(
        "item_id", "week_rating", F.coalesce(passes_gate(max_bad_pct=max_bad_pct), F.lit(False)).alias("passes")
    )


def weekly_top_with_gate(
    enriched: DataFrame,
    n_days: int = WEEK_DAYS,
    k: int = WEEKLY_K,
    bad_at_most: float = BAD_AT_MOST,
    max_bad_pct: float = MAX_BAD_PCT,
) -> DataFrame:
    """Rule 1's list with Rule 2's ``passes`` flag, from one aggregation of the history.

    A first pass over the times finds the active days. The second one holds,
    per movie, both the weekly sum and the all-time gate counts. It is keyed
    by movie, which the catalogue bounds, and partial aggregation absorbs hot
    movies. Equal to ``gate_flags(weekly_top_rated(e), e)``.
    """
    rows = _labelled(enriched).withColumn("_active", F.col("epoch_s") >= _week_start(enriched, n_days))
    active = F.col("_active")
    per_item = rows.groupBy("item_id").agg(
        F.sum(F.when(active, F.col("rating") * label_count("genres"))).alias("week_rating"),
        F.count(F.when(active, F.lit(1))).alias("_week_rows"),
        *gate_counts(bad_at_most),
    )
    listed = top_k(per_item.where(F.col("_week_rows") > 0), "week_rating", k)
    return listed.select(
        "item_id", "week_rating", F.coalesce(passes_gate(max_bad_pct=max_bad_pct), F.lit(False)).alias("passes")
    )


def gated_list(flagged: DataFrame) -> DataFrame:
    """Rule 2's list from flagged candidates: the passing ones, best first."""
    return sort_by_score(flagged.where("passes").select("item_id", "week_rating"), "week_rating")


def quality_gated_top(
    candidates: DataFrame,
    enriched: DataFrame,
    bad_at_most: float = BAD_AT_MOST,
    max_bad_pct: float = MAX_BAD_PCT,
) -> DataFrame:
    """Rule 2: candidates whose all-time bad share is within the limit, best first.

    There is no refill: dropped candidates are not replaced.
    """
    kept = gate_flags(candidates, enriched, bad_at_most, max_bad_pct).where("passes")
    return sort_by_score(kept.select("item_id", "week_rating"), "week_rating")


def hot_scores(rows: DataFrame, keys: list[str], gravity: float = DEFAULT_GRAVITY) -> DataFrame:
    """Per group: votes (rating sum), age (first-to-last span in hours) and decay score."""
    return (
        rows.groupBy(*keys)
        .agg(
            F.sum("rating").alias("votes"),
            ((F.max("epoch_s") - F.min("epoch_s")) / F.lit(float(HOUR_SECONDS))).alias("age_hours"),
        )
        .withColumn("hot_score", decay_score("votes", "age_hours", gravity))
    )


def hourly_hot(
    enriched: DataFrame,
    start: int = HOURLY_START,
    seconds: int = HOUR_SECONDS,
    k: int = HOURLY_K,
    gravity: float = DEFAULT_GRAVITY,
) -> DataFrame:
    """Rule 3: the ``k`` hottest movies of ``[start, start + seconds)``.

    The window filter is on ``epoch_s`` itself, so it reaches the Parquet scan
    as a pushed filter. Movies without genres count.
    """
    window = enriched.where((F.col("epoch_s") >= F.lit(start)) & (F.col("epoch_s") < F.lit(start + seconds)))
    return top_k(hot_scores(window, ["item_id"], gravity), "hot_score", k).select("item_id", "hot_score")


def hourly_hot_all_hours(enriched: DataFrame, k: int = HOURLY_K, gravity: float = DEFAULT_GRAVITY) -> DataFrame:
    """Rule 3 for every clock hour with ratings: each hour's ``k`` hottest movies."""
    rows = enriched.where(F.col("epoch_s").isNotNull()).withColumn("hour_start", hour_start("epoch_s"))
    scores = hot_scores(rows, ["hour_start", "item_id"], gravity)
    ranked = top_k_per_group(scores, ["hour_start"], score_order("hot_score"), k)
    return ranked.select("hour_start", "item_id", "hot_score", "rank")


def weekly_top_by_genre(enriched: DataFrame, n_days: int = WEEK_DAYS, k: int = GENRE_K) -> DataFrame:
    """Per genre label, the ``k`` movies with the greatest rating sum over the active days.

    Ratings are summed per movie before the labels are exploded, so the
    explode runs over one row per movie instead of one per rating. A repeated
    label contributes the movie's sum twice, as two label rows would.
    """
    return _top_by_genre(_week_rows(enriched, n_days), "week_rating", k)


def genre_cold_start_top(enriched: DataFrame, k: int = GENRE_K) -> DataFrame:
    """Per genre label, the ``k`` movies with the greatest rating sum of all time.

    The fallback list for users without recent ratings; rows without a time count too.
    """
    return _top_by_genre(_labelled(enriched), "rating_sum", k)


def _top_by_genre(rows: DataFrame, score: str, k: int) -> DataFrame:
    per_item = rows.groupBy("item_id", "genres").agg(F.sum("rating").alias("item_sum"))
    per_genre = (
        per_item.select("item_id", F.explode(genre_labels("genres")).alias("genre"), "item_sum")
        .groupBy("genre", "item_id")
        .agg(F.sum("item_sum").alias(score))
    )
    ranked = top_k_per_group(per_genre, ["genre"], score_order(score), k)
    return ranked.select("genre", "item_id", score, "rank")


def as_of_active_days(days: DataFrame, first: dt.date, last: dt.date, n_days: int = WEEK_DAYS) -> DataFrame:
    """For each as-of date D in ``[first, last]``, the ``n_days`` latest ``days`` on or before D.

    ``days`` holds distinct dates. Dates and as-of markers are merged into one
    ordered sequence; a running count of dates gives each marker the index of
    the latest date on or before it, and the markers' index ranges are joined
    back to the dates. The ordered window spans only the distinct dates (one
    row per calendar day), never rating rows. That small indexed table feeds
    two branches, so it is checkpointed (eagerly, to the shared checkpoint
    folder) and the history is scanned for the dates once.
    """
    as_of = days.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of")
    )
    marks = days.select(F.col("day").alias("at"), F.lit(1).alias("is_day")).unionByName(
        as_of.select(F.col("as_of").alias("at"), F.lit(0).alias("is_day"))
    )
    running = Window.orderBy(F.col("at"), F.col("is_day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    shared_root(days.sparkSession)
    indexed = marks.withColumn("idx", F.sum("is_day").over(running)).checkpoint(eager=True)
    day_idx = indexed.where("is_day = 1").select(F.col("at").alias("day"), "idx")
    wanted = indexed.where("is_day = 0 AND idx > 0").select(
        F.col("at").alias("as_of"),
        F.explode(F.sequence(F.greatest(F.col("idx") - F.lit(n_days - 1), F.lit(1)), F.col("idx"))).alias("idx"),
    )
    return wanted.join(day_idx, "idx").select("as_of", "day")


def weekly_top_as_of(
    enriched: DataFrame,
    first: dt.date = dt.date(2023, 12, 1),
    last: dt.date = dt.date(2023, 12, 31),
    n_days: int = WEEK_DAYS,
    k: int = WEEKLY_K,
) -> DataFrame:
    """Rule 1 backfilled: the list as computed on each day D of ``[first, last]``.

    For each D only rows on or before D count. Each needed day is summed per
    movie once; the (as-of, day) pairs (at most ``n_days`` per as-of date) are
    broadcast onto those daily sums and re-summed per as-of date. Both passes
    are bounded in ``epoch_s`` too, a day wider than UTC days to fit any time
    zone, so that the scan skips files of other times.
    """
    end = (last - dt.date(1970, 1, 1)).days + 2
    labelled = _labelled(enriched).where(F.col("day").isNotNull() & (F.col("epoch_s") < F.lit(end * SECONDS_PER_DAY)))
    days = labelled.select("day").distinct()
    pairs = as_of_active_days(days, first, last, n_days)
    needed = pairs.select("day").distinct()
    start = pairs.agg((F.unix_date(F.min("day")).cast("long") - 1) * SECONDS_PER_DAY).scalar()
    daily = (
        labelled.where(F.col("epoch_s") >= start)
        .join(F.broadcast(needed), "day", "left_semi")
        .groupBy("day", "item_id")
        .agg(F.sum(F.col("rating") * label_count("genres")).alias("day_rating"))
    )
    per_as_of = (
        daily.join(F.broadcast(pairs), "day")
        .groupBy("as_of", "item_id")
        .agg(F.sum("day_rating").alias("week_rating"))
    )
    ranked = top_k_per_group(per_as_of, ["as_of"], score_order("week_rating"), k)
    return ranked.select("as_of", "item_id", "week_rating", "rank")


def item_time_span(enriched: DataFrame) -> DataFrame:
    """Per movie: first and last rating time and the span between them in hours."""
    return (
        enriched.where(F.col("epoch_s").isNotNull())
        .groupBy("item_id")
        .agg(F.min("epoch_s").alias("first_epoch_s"), F.max("epoch_s").alias("last_epoch_s"))
        .withColumn(
            "span_hours",
            (F.col("last_epoch_s") - F.col("first_epoch_s")).cast("double") / F.lit(float(HOUR_SECONDS)),
        )
    )


def recall_candidate_union(flagged: DataFrame, hourly: DataFrame) -> DataFrame:
    """One row per movie in any recall list, with membership flags and scores.

    ``flagged`` is Rule 1's list with Rule 2's ``passes`` flag (``gate_flags``);
    ``hourly`` is Rule 3's list. The lists are tagged, unioned and grouped by
    movie, so no full outer join is needed.
    """
    weekly = flagged.select(
        "item_id",
        F.lit(True).alias("in_weekly"),
        F.col("passes").alias("in_gated"),
        F.lit(False).alias("in_hourly"),
        "week_rating",
        F.lit(None).cast("double").alias("hot_score"),
    )
    hot = hourly.select(
        "item_id",
        F.lit(False).alias("in_weekly"),
        F.lit(False).alias("in_gated"),
        F.lit(True).alias("in_hourly"),
        F.lit(None).cast("double").alias("week_rating"),
        "hot_score",
    )
    return (
        weekly.unionByName(hot)
        .groupBy("item_id")
        .agg(
            F.bool_or("in_weekly").alias("in_weekly"),
            F.bool_or("in_gated").alias("in_gated"),
            F.bool_or("in_hourly").alias("in_hourly"),
            F.max("week_rating").alias("week_rating"),
            F.max("hot_score").alias("hot_score"),
        )
    )
