"""The rating-feed pipeline: one streaming job feeding every near-real-time table.

The feed is read with ``readStream`` from a folder of Parquet files in arrival
order. Each micro-batch runs through ``foreachBatch``, which:

1. quarantines deliveries with unknown movies or invalid stars;
2. keeps each event once, as its earliest delivery, by an anti join against
   the accepted events with ids near those of the batch;
3. appends the accepted events, enriched with catalogue and calendar columns;
4. sets apart the events that are too late for their hour's hot list, keeps
   partial sums per five minutes, and publishes the top list of each one-hour
   window, one starting every five minutes, once the arrival clock passes the
   window's deadline;
5. follows users' rating sessions and publishes each once it is over;
6. adds the batch's genre counts and per-day movie sums, and republishes the
   running genre distribution and the weekly top list.

Exactly once: every table takes a micro-batch completely or not at all, and
knows which ones it holds (``sources.segments``). Spark replays a batch with the
same input files after a failure; the tables that hold it already skip it, and
the others derive the same rows from those. So nothing is lost or doubled
however the job is stopped and restarted from its checkpoint.

Every few batches the tables are compacted, so a batch reads as few files after
a year as on the first day.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelrank import schemas
from reelrank.functions import epoch_day, genre_labels, hour_start, is_valid_stars, label_count, weekday_name
from reelrank.functions.scores import DEFAULT_GRAVITY, decay_score
from reelrank.operators import activity, recall
from reelrank.operators.feed import earliest_deliveries
from reelrank.operators.joins import catalogue_keys, join_catalogue
from reelrank.operators.ranking import score_order, top_k_per_group
from reelrank.operators.spread import parts_for
from reelrank.sources.segments import SegmentTable
from reelrank.sources.together import together

LATENESS_SECONDS = 7200
# A hot list covers an hour, and a new one starts every five minutes.
WINDOW_SECONDS, STEP_SECONDS = 3600, 300
HISTORY_BATCH = -1
COMPACT_EVERY = 10
# The ids of a batch are looked up among earlier ones in up to this many ranges.
ID_RANGES = 64
MICROS = 1_000_000

EVENTS = T.StructType([*schemas.FEED.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
QUARANTINE = T.StructType([*schemas.FEED.fields, T.StructField("reason", T.StringType()), T.StructField("batch", T.LongType())])
ENRICHED = T.StructType(
    [
        *schemas.FEED.fields,
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("hour_start", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
LATE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("hour_start", T.LongType()),
        T.StructField("late_s", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ]
)
SLOT_PARTIALS = T.StructType(
    [
        T.StructField("slot_start", T.LongType()),
        T.StructField("first_window", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("votes", T.DoubleType()),
        T.StructField("first_epoch_s", T.LongType()),
        T.StructField("last_epoch_s", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
HOT_LISTS = T.StructType(
    [
        T.StructField("hour_start", T.LongType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("hot_score", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("batch", T.LongType()),
    ]
)
CLOCK = T.StructType(
    [T.StructField("before_us", T.LongType()), T.StructField("clock_us", T.LongType()), T.StructField("batch", T.LongType())]
)
GENRE_COUNTS = T.StructType(
    [
        T.StructField("genre", T.StringType()),
        T.StructField("n_ratings", T.LongType()),
        T.StructField("share_pct", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ]
)
DAILY_SUMS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("week_part", T.DoubleType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)
ACTIVE_DAYS = T.StructType([T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
WEEKLY = T.StructType(
    [T.StructField("item_id", T.LongType()), T.StructField("week_rating", T.DoubleType()), T.StructField("batch", T.LongType())]
)
MERGED = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)

OPEN_SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("items", T.ArrayType(T.LongType())),
        T.StructField("batch", T.LongType()),
    ]
)
SESSIONS = T.StructType([*OPEN_SESSIONS.fields[:4], T.StructField("n_items", T.LongType()), T.StructField("batch", T.LongType())])

#: Schema of each table, and the columns that it is sorted by for readers that filter on them.
TABLES = {
    "events": (EVENTS, ("event_id",)),
    "quarantine": (QUARANTINE, ()),
    # By time, and so by day as well: one number is sorted much faster, and a busy day is split.
    "enriched": (ENRICHED, ("epoch_s",)),
    "late": (LATE, ()),
    "slot_partials": (SLOT_PARTIALS, ("slot_start",)),
    "clock": (CLOCK, ()),
    "genre_counts": (GENRE_COUNTS, ()),
    "daily_sums": (DAILY_SUMS, ("day", "item_id")),
    "active_days": (ACTIVE_DAYS, ("day",)),
    "weekly": (WEEKLY, ()),
    "sessions": (SESSIONS, ("session_start",)),
    "open_sessions": (OPEN_SESSIONS, ()),
    "too_late": (EVENTS, ()),
    "history": (MERGED, ("epoch_s",)),
}


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed folder as a stream, oldest files first: all new files per micro-batch, or ``files_per_batch``."""
    reader = spark.readStream.schema(schemas.FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _near_ids(events: DataFrame) -> Column:
    """Whether ``event_id`` lies in one of the few ranges that hold the ids of ``events``.

    Ids follow time, so the ranges reach the Parquet scan and leave out most of
    the files of a table sorted by id, whatever day a redelivery claims.
    """
    low, high = events.agg(F.min("event_id"), F.max("event_id")).first()
    if low is None:
        return F.lit(False)
    part = F.floor((F.col("event_id") - low) / ((high - low) // ID_RANGES + 1))
    found = events.groupBy(part).agg(F.min("event_id"), F.max("event_id")).collect()
    return reduce(or_, [F.col("event_id").between(first, last) for _, first, last in found])


@dataclass
class FeedPipeline:
    """State and outputs of the feed pipeline under ``root``.

    ``movies`` is the catalogue; ``history`` the rating history the weekly list
    and the merged table build on (optional); ``lateness`` the seconds after an
    hour's end during which its events still count.
    """

    spark: SparkSession
    root: str
    movies: DataFrame
    history: DataFrame | None = None
    lateness: int = LATENESS_SECONDS
    gravity: float = DEFAULT_GRAVITY
    hot_k: int = recall.HOURLY_K
    week_days: int = recall.WEEK_DAYS
    week_k: int = recall.WEEKLY_K
    _ready: bool = field(default=False, init=False)

    def __post_init__(self) -> None:
        self.tables = {
            name: SegmentTable(self.spark, f"{self.root}/{name}", schema, sort_by) for name, (schema, sort_by) in TABLES.items()
        }

    def table(self, table: str, batch: int | None = None) -> DataFrame:
        """A table's rows as of now, of all batches or of one."""
        return self.tables[table].read(batch)

    # -- set-up ---------------------------------------------------------------

    def prepare(self) -> None:
        """Load the history once; a load that was cut short goes on where it stopped."""
        if not self._ready and self.history is not None:
            self._load_history()
        self._ready = True

    def _load_history(self) -> None:
        """Copy the history into the merged table and its per-day movie sums (batch -1)."""
        if self.tables["active_days"].version().holds(HISTORY_BATCH):
            return
        h = self.history.select("user_id", "item_id", "rating", "epoch_s")
        merged = h.withColumns({"event_id": F.lit(None).cast("bigint"), "day": epoch_day("epoch_s")})
        # Range-partitioned so each file covers a span of time, and a busy day, or
        # the ratings without a time, are split across several tasks.
        dealt = merged.repartitionByRange(*parts_for(h), "epoch_s", "item_id", "user_id")
        self.tables["history"].append(dealt, HISTORY_BATCH)
        # A movie's ratings of one day now lie together, so a task that reads a
        # span of time sums most of them up, and few rows are moved.
        stars = self.table("history", HISTORY_BATCH).where(F.col("day").isNotNull()).groupBy("day", "item_id").agg(F.sum("rating").alias("rating"))
        labelled = join_catalogue(stars, self.movies.withColumn("labels", label_count("genres")), ("labels",))
        day_parts = self._day_parts(labelled).withColumnRenamed("part", "week_part")
        self.tables["daily_sums"].append(day_parts.repartitionByRange("day", "item_id"), HISTORY_BATCH)
        self._add_active_days(HISTORY_BATCH)

    def _add_active_days(self, batch_id: int) -> None:
        """Distinct days of one batch's per-day sums: one row per day, so choosing the
        latest active days never reads the sums themselves."""
        self.tables["active_days"].append(self.table("daily_sums", batch_id).select("day").distinct(), batch_id)

    def compact(self) -> None:
        """Compact every table that grows by batches."""
        together(*[table.compact for table in self.tables.values()])

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start the streaming job; with ``available_now`` it stops once the folder is drained."""
        self.prepare()
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    # -- one micro-batch ------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # Each step writes tables of its own, so those that need the same rows run side by side.
            accepted, *_ = together(
                lambda: self._accept(batch, batch_id),
                lambda: self._quarantine(batch, batch_id),
                lambda: self._move_clock(batch, batch_id),
            )
            together(
                lambda: self._sessions(accepted, batch_id),
                lambda: self._merge(accepted, batch_id),
                lambda: self._lists(self._enrich(accepted, batch_id), batch_id),
            )
        finally:
            batch.unpersist()
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.compact()

    def _lists(self, enriched: DataFrame, batch_id: int) -> None:
        together(
            lambda: self._late(enriched, batch_id),
            lambda: self._hot_lists(enriched, batch_id),
            lambda: self._genre_counts(enriched, batch_id),
            lambda: self._weekly(enriched, batch_id),
        )

    def _quarantine(self, batch: DataFrame, batch_id: int) -> None:
        cols = list(schemas.FEED.fieldNames())
        known = batch.join(catalogue_keys(self.movies), "item_id", "left")
        reason = (
            F.when(F.col("_known").isNull(), F.lit("unknown_item"))
            .when(F.col("rating").isNull(), F.lit("null_rating"))
            .when(~is_valid_stars("rating"), F.lit("bad_rating"))
        )
        failing = known.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())
        self.tables["quarantine"].append(failing, batch_id)

    def _accept(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Events first seen in this batch, as their earliest delivery."""
        if not self.tables["events"].version().holds(batch_id):
            earliest = earliest_deliveries(batch)
            known = self.table("events").where(_near_ids(batch)).select("event_id")
            new = earliest.join(known, "event_id", "left_anti").withColumn("day", epoch_day("epoch_s"))
            self.tables["events"].append(new, batch_id)
        return self.table("events", batch_id)

    def _enrich(self, accepted: DataFrame, batch_id: int) -> DataFrame:
        """Accepted events of catalogued movies with title, genres, calendar keys and hour."""
        payload = accepted.select(*schemas.FEED.fieldNames())
        joined = join_catalogue(payload, self.movies)
        out = (
            joined.select(*schemas.FEED.fieldNames(), "title", "genres", epoch_day("epoch_s").alias("day"))
            .withColumn("weekday", weekday_name("day"))
            .withColumn("hour_start", hour_start("epoch_s"))
        )
        self.tables["enriched"].append(out, batch_id)
        return self.table("enriched", batch_id)

    def _deadline_us(self) -> F.Column:
        return (F.col("hour_start") + F.lit(WINDOW_SECONDS + self.lateness)) * F.lit(MICROS)

    def _first_open_window(self) -> F.Column:
        """Start of the first window whose deadline is after the event's arrival."""
        closed_us = F.unix_micros("received_at") - F.lit((WINDOW_SECONDS + self.lateness) * MICROS)
        step_us = F.lit(STEP_SECONDS * MICROS)
        return ((closed_us - F.pmod(closed_us, step_us) + step_us) / F.lit(MICROS)).cast("bigint")

    def _move_clock(self, batch: DataFrame, batch_id: int) -> None:
        """Set the arrival clock to the latest delivery seen so far.

        Deliveries arrive in order, so a window whose deadline the clock has passed is closed.
        """
        if not self.tables["clock"].version().holds(batch_id):
            before = self.clock()
            latest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
            after = max((us for us in (before, latest) if us is not None), default=None)
            self.tables["clock"].replace(self.spark.createDataFrame([(before, after)], "before_us long, clock_us long"), batch_id)

    def _late(self, enriched: DataFrame, batch_id: int) -> None:
        received_us = F.unix_micros("received_at")
        on_time = received_us < self._deadline_us()
        late = enriched.where(~on_time).select(
            "event_id", "item_id", "epoch_s", "received_at", "hour_start",
            ((received_us - (F.col("hour_start") + F.lit(3600)) * F.lit(MICROS)) / F.lit(float(MICROS))).alias("late_s"),
        )
        self.tables["late"].append(late, batch_id)

    def _hot_lists(self, enriched: DataFrame, batch_id: int) -> None:
        # An event is in every window from 55 minutes before its slot up to the
        # slot's own, but for those that had closed when it arrived.
        slotted = enriched.withColumns(
            {"slot_start": F.col("epoch_s") - F.pmod("epoch_s", F.lit(STEP_SECONDS)), "_open": self._first_open_window()}
        )
        partials = (
            slotted.where(F.col("_open") <= F.col("slot_start"))
            .withColumn("first_window", F.greatest("_open", F.col("slot_start") - F.lit(WINDOW_SECONDS - STEP_SECONDS)))
            .groupBy("slot_start", "first_window", "item_id")
            .agg(
                F.sum("rating").alias("votes"),
                F.min("epoch_s").alias("first_epoch_s"),
                F.max("epoch_s").alias("last_epoch_s"),
            )
        )
        self.tables["slot_partials"].append(partials, batch_id)
        for row in self.table("clock", batch_id).where(F.col("clock_us").isNotNull()).collect():
            self._publish_windows(batch_id, row["before_us"], row["clock_us"])

    def clock(self) -> int | None:
        """The latest arrival seen so far, in microseconds."""
        return self.table("clock").agg(F.max("clock_us")).first()[0]

    def _publish_windows(self, batch_id: int, before: int | None, after: int | None) -> None:
        """Rank the windows whose deadline falls in ``(before, after]`` microseconds; None sets no bound.

        Lists are replaced by the hour that their windows start in, so a partly
        published hour is ranked again from its first window. The bounds become
        literal bounds on ``slot_start``, which reach the Parquet scan as pushed filters.
        """
        slots = self.table("slot_partials").where(F.col("batch") <= F.lit(batch_id))
        window = F.explode(F.sequence("first_window", "slot_start", F.lit(STEP_SECONDS).cast("bigint")))
        closing = F.lit(True)
        if before is not None:
            first = before // MICROS - WINDOW_SECONDS - self.lateness + 1
            first -= first % 3600
            slots = slots.where(F.col("slot_start") >= F.lit(first))
            closing = F.col("window_start") >= F.lit(first)
        if after is not None:
            last = after // MICROS - WINDOW_SECONDS - self.lateness
            slots = slots.where(F.col("slot_start") < F.lit(last + WINDOW_SECONDS))
            closing = closing & (F.col("window_start") <= F.lit(last))
        per_item = (
            slots.withColumn("window_start", window)
            .where(closing)
            .groupBy("window_start", "item_id")
            .agg(
                F.sum("votes").alias("votes"),
                ((F.max("last_epoch_s") - F.min("first_epoch_s")) / F.lit(3600.0)).alias("age_hours"),
            )
            .withColumn("hot_score", decay_score("votes", "age_hours", self.gravity))
        )
        ranked = top_k_per_group(per_item, ["window_start"], score_order("hot_score"), self.hot_k)
        out = ranked.select(
            hour_start("window_start").alias("hour_start"), "window_start", "item_id", "hot_score", "rank",
            F.lit(batch_id).cast("bigint").alias("batch"),
        )
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour_start").parquet(f"{self.root}/hot_lists")

    def close_open_hours(self, final_batch: int) -> None:
        """Publish every window that is still open, when the feed is known to be complete."""
        self._publish_windows(final_batch, self.clock(), None)

    def _sessions(self, accepted: DataFrame, batch_id: int) -> None:
        """Add the batch to the open sessions, and publish those that no event can reach any more.

        Later events arrive after the clock, and count only if they arrive
        within the lateness limit. So a session is over once the clock is that
        far past the time at which its user counts as idle.
        """
        if self.tables["open_sessions"].version().holds(batch_id):
            return
        in_time = F.unix_micros("received_at") < (F.col("epoch_s") + self.lateness) * F.lit(MICROS)
        self.tables["too_late"].append(accepted.where(~in_time), batch_id)
        still_open = self.table("open_sessions").drop("batch")
        sessions = activity.join_sessions(still_open.unionByName(activity.partial_sessions(accepted.where(in_time)))).persist()
        try:
            over = (F.col("session_end") + activity.IDLE_SECONDS + self.lateness) * F.lit(MICROS) <= F.lit(self.clock() or 0)
            self.tables["sessions"].append(sessions.where(over).withColumn("n_items", F.size("items").cast("bigint")), batch_id)
            self.tables["open_sessions"].replace(sessions.where(~over), batch_id)
        finally:
            sessions.unpersist()

    def _genre_counts(self, enriched: DataFrame, batch_id: int) -> None:
        per_text = enriched.where(F.col("genres").isNotNull()).groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
        partial = (
            per_text.select(F.explode(genre_labels("genres")).alias("genre"), "n")
            .select("genre", F.col("n").alias("n_ratings"))
        )
        before = self.table("genre_counts").select("genre", "n_ratings")
        totals = partial.unionByName(before).groupBy("genre").agg(F.sum("n_ratings").alias("n_ratings"))
        share = F.lit(100.0) * F.col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy())
        self.tables["genre_counts"].replace(totals.select("genre", "n_ratings", share.alias("share_pct")), batch_id)

    def _day_parts(self, enriched: DataFrame) -> DataFrame:
        """What each rating adds to its movie's sum of the day: its stars for each of the movie's ``labels``."""
        labelled = enriched.where(F.col("labels").isNotNull() & F.col("day").isNotNull())
        return labelled.select("day", "item_id", (F.col("rating") * F.col("labels")).alias("part"))

    def _sum_days(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy("day", "item_id").agg(F.sum("part").alias("week_part"))

    def _weekly(self, enriched: DataFrame, batch_id: int) -> None:
        if self.history is None:
            return
        self.tables["daily_sums"].append(self._sum_days(self._day_parts(enriched.withColumn("labels", label_count("genres")))), batch_id)
        self._add_active_days(batch_id)
        active = self.table("active_days").select("day").distinct()
        latest = [r["day"] for r in active.orderBy(F.col("day").desc()).limit(self.week_days).collect()]
        # At most n_days dates: a literal filter the Parquet scan uses to skip
        # row groups of the day-sorted sums.
        week = self.table("daily_sums").where(F.col("day").isin(latest)).groupBy("item_id").agg(F.sum("week_part").alias("week_rating"))
        self.tables["weekly"].replace(week.orderBy(*score_order("week_rating")).limit(self.week_k), batch_id)

    def _merge(self, accepted: DataFrame, batch_id: int) -> None:
        if self.history is not None:
            self.tables["history"].append(accepted, batch_id)

    # -- results --------------------------------------------------------------

    def deduplicated_events(self) -> DataFrame:
        return self.table("events").select(*schemas.FEED.fieldNames())

    def enriched_events(self) -> DataFrame:
        return self.table("enriched").drop("batch")

    def quarantined_deliveries(self) -> DataFrame:
        return self.table("quarantine").drop("batch")

    def late_events(self) -> DataFrame:
        return self.table("late").drop("batch")

    def hot_lists(self) -> DataFrame:
        """The hot list of each clock hour."""
        on_the_hour = self._published().where(F.col("window_start") == F.col("hour_start"))
        return on_the_hour.select("hour_start", "item_id", "hot_score", "rank")

    def rolling_hot_lists(self) -> DataFrame:
        """The hot list of each one-hour window, one starting every five minutes."""
        return self._published().select("window_start", "item_id", "hot_score", "rank")

    def rating_sessions(self, complete: bool = False) -> DataFrame:
        """Users' sessions that are over; all of them, if the feed is known to be complete."""
        sessions = self.table("sessions").drop("batch")
        if complete:
            still_open = self.table("open_sessions").withColumn("n_items", F.size("items").cast("bigint"))
            sessions = sessions.unionByName(still_open.select(*sessions.columns))
        return sessions

    def _published(self) -> DataFrame:
        self.spark.createDataFrame([], HOT_LISTS).write.mode("append").parquet(f"{self.root}/hot_lists")
        return self.spark.read.schema(HOT_LISTS).parquet(f"{self.root}/hot_lists")

    def genre_distribution(self) -> DataFrame:
        return self.table("genre_counts").drop("batch")

    def weekly_top(self) -> DataFrame:
        return self.table("weekly").drop("batch")

    def merged_ratings(self) -> DataFrame:
        return self.table("history").select("user_id", "item_id", "rating", "epoch_s", "event_id")
