import datetime as dt

from reelrank import schemas
from reelrank.operators.feed import combined_ratings, earliest_deliveries, earliest_deliveries_between
from tests import rows
from tests.rows import T0


def _ts(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(T0 + seconds, tz=dt.timezone.utc)


def test_earliest_delivery_keeps_its_own_values(spark):
    # Made-up deliveries: the earliest one of event 1 carries a null rating,
    # its redelivery a value; event 2 arrives twice as exact copies.
    feed = spark.createDataFrame(
        [
            (1, 5, 7, 2.5, T0, _ts(3600)),
            (1, 5, 7, None, T0, _ts(10)),
            (2, 6, 8, 4.0, T0 + 1, _ts(20)),
            (2, 6, 8, 4.0, T0 + 1, _ts(20)),
        ],
        schemas.FEED,
    )
    got = sorted(
        (r["event_id"], r["rating"], r["received_at"].astimezone(dt.timezone.utc)) for r in earliest_deliveries(feed).collect()
    )
    assert got == [(1, None, _ts(10)), (2, 4.0, _ts(20))]


def test_combined_ratings_add_one_row_per_event(spark):
    history = rows.ratings(spark, [(1, 1, 3.0, T0), (1, 1, 3.0, T0)])
    events = earliest_deliveries(
        spark.createDataFrame([(9, 2, 2, 5.0, T0, _ts(5)), (9, 2, 2, 5.0, T0, _ts(50))], schemas.FEED)
    )
    assert combined_ratings(history, events).count() == 3


def test_hour_of_the_feed_uses_earliest_deliveries_of_any_time(spark):
    # Made-up deliveries: event 1 first carried a time outside the hour, event 2 one inside it.
    feed = spark.createDataFrame(
        [
            (1, 5, 7, 2.0, T0 - 1, _ts(10)),
            (1, 5, 7, 2.0, T0, _ts(20)),
            (2, 5, 7, 3.0, T0 + 3599, _ts(10)),
            (2, 5, 7, 3.0, T0 + 3600, _ts(20)),
        ],
        schemas.FEED,
    )
    got = earliest_deliveries_between(feed, T0, 3600)
    assert [(r["event_id"], r["epoch_s"]) for r in got.collect()] == [(2, T0 + 3599)]
