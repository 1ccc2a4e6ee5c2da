"""Who rated when: sessions of single users, and distinct raters of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import epoch_day
from reelrank.operators.joins import known_items
from reelrank.sources.segments import SegmentTable

#: A user who rates nothing for so many seconds has ended the session.
IDLE_SECONDS = 1800

#: 2^13 registers: a standard error of about 1.2 %.
SKETCH_SIZE = 13
#: Periods are put together from blocks of up to 2^8 days.
BLOCK_LEVELS = 9
PERIODS = (1, 7, 30, 365)
DAILY_RATERS = "day date, raters binary, batch bigint"


def partial_sessions(events: DataFrame) -> DataFrame:
    """A user's events of each half hour as one part of a session.

    Events of the same half hour are never idle apart, so however busy an
    account is, at most 48 rows a day remain to be put in order.
    """
    slot = F.floor(F.col("epoch_s") / IDLE_SECONDS)
    return events.groupBy("user_id", slot.alias("slot")).agg(
        F.min("epoch_s").alias("session_start"), F.max("epoch_s").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"), F.collect_set("item_id").alias("items"),
    ).drop("slot")


def join_sessions(parts: DataFrame) -> DataFrame:
    """Sessions made of ``parts``: one begins where a user was idle for ``IDLE_SECONDS``."""
    user = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(user.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") - reached >= IDLE_SECONDS, F.lit(True))
    numbered = parts.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(user))
    return numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    ).drop("session")


def store_daily_raters(ratings: DataFrame, movies: DataFrame, table: SegmentTable) -> None:
    """Add a summary of each day's distinct raters to ``table``, for days after those it holds.

    Ratings of unknown movies or without a time don't count, stars don't
    matter. Summaries of earlier days stay as they are.
    """
    last = table.read().agg(F.max("day")).first()[0]
    new = known_items(ratings.where(F.col("epoch_s").isNotNull()).select("user_id", "item_id", "epoch_s"), movies)
    new = new.select("user_id", epoch_day("epoch_s").alias("day"))
    if last is not None:
        new = new.where(F.col("day") > F.lit(last))
    daily = new.groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("raters"))
    batch = table.version().number
    table.append(daily, batch)


def raters_between(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``first_day``, ``last_day``, ...) with ``n_raters``, the estimated distinct raters of those days.

    Only the daily summaries are read. They are merged into blocks of 1, 2, 4,
    ... days, of which a few make up any period, so a year costs little more
    than a week. Periods without any rating have 0.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    leveled = daily.select(F.explode(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1))).alias("level"), number.alias("number"), "raters")
    block = F.expr("CAST(floor(number / power(2, level)) AS int)")
    blocks = leveled.groupBy("level", block.alias("block")).agg(F.hll_union_agg("raters").alias("raters"))

    columns = periods.columns
    asked = periods.select(F.monotonically_increasing_id().alias("period"), *columns)
    days = asked.select("period", *[F.datediff(c, F.lit("1970-01-01").cast("date")).alias(a) for c, a in (("first_day", "low"), ("last_day", "high"))])
    # At each level, an end that isn't the first or last half of the block above it is taken as a block of its own.
    needed, top = None, BLOCK_LEVELS - 1
    for level in range(BLOCK_LEVELS):
        own = F.sequence("low", "high") if level == top else F.array_distinct(
            F.array_compact(F.array(F.when(F.pmod("low", F.lit(2)) == 1, F.col("low")), F.when(F.pmod("high", F.lit(2)) == 0, F.col("high"))))
        )
        taken = days.where(F.col("low") <= F.col("high")).select("period", F.lit(level).alias("level"), F.explode(own).alias("block"))
        needed = taken if needed is None else needed.unionByName(taken)
        days = days.select("period", F.expr("CAST(ceil(low / 2) AS int)").alias("low"), F.expr("CAST(floor((high - 1) / 2) AS int)").alias("high"))
    found = needed.join(blocks, ["level", "block"]).groupBy("period").agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("n_raters"))
    return asked.join(found, "period", "left").select(*columns, F.coalesce("n_raters", F.lit(0)).alias("n_raters"))


def active_raters(daily: DataFrame) -> DataFrame:
    """For each day with ratings, the distinct raters of the ``PERIODS`` that end with it."""
    ends = daily.select("day", F.explode(F.array(*map(F.lit, PERIODS))).alias("length"))
    periods = ends.select("length", F.date_sub("day", F.col("length") - 1).alias("first_day"), F.col("day").alias("last_day"))
    counted = raters_between(daily, periods).groupBy(F.col("last_day").alias("day"))
    return counted.agg(*[F.max(F.when(F.col("length") == p, F.col("n_raters"))).alias(f"raters_{p}d") for p in PERIODS])
