"""Sessions and distinct raters against plain versions, on made-up ratings."""

import datetime as dt
import random

from pyspark.sql.types import StructType

from reelrank import schemas
from reelrank.operators import activity
from reelrank.streaming.feed import FeedPipeline
from tests.rows import T0, movies, ratings


def test_sessions_split_where_a_user_was_idle(spark):
    times = [0, 1799, 1800, 3599, 5399, 7199, 7199, 20_000]
    events = spark.createDataFrame([(u, i % 3, T0 + t) for u in (1, 2) for i, t in enumerate(times)], "user_id long, item_id long, epoch_s long")
    parts = activity.partial_sessions(events)
    got = sorted((r.user_id, r.session_start - T0, r.session_end - T0, r.n_events, len(r["items"])) for r in activity.join_sessions(parts).collect())
    assert got == [(u, *s) for u in (1, 2) for s in ((0, 3599, 4, 3), (5399, 5399, 1, 1), (7199, 7199, 2, 2), (20_000, 20_000, 1, 1))]


def test_published_sessions_never_change_and_late_events_stay_out(spark, scratch):
    rng = random.Random(6)
    events = []
    for event_id in range(120):
        at = rng.randrange(0, 40_000)
        delay = rng.choice([1, 5, 300, 7199, 7200, 9000])
        events.append((event_id, event_id % 3, rng.randrange(5), None, T0 + at, at + delay))
    events.sort(key=lambda e: e[5])
    pipeline = FeedPipeline(spark, scratch, movies(spark, [(1, "A", "Drama")]))
    published = set()
    for batch in range(4):
        rows = [(*e[:5], dt.datetime.fromtimestamp(T0 + e[5], tz=dt.timezone.utc)) for e in events[30 * batch : 30 * batch + 30]]
        for _ in range(2):
            pipeline.process_batch(spark.createDataFrame(rows, schemas.FEED), batch)
        now = {tuple(r) for r in pipeline.rating_sessions().collect()}
        assert published <= now
        published = now
    assert published
    expected = set()
    for user in range(3):
        session = []
        for e in [*sorted((e for e in events if e[1] == user and e[5] < e[4] - T0 + 7200), key=lambda e: e[4]), None]:
            if session and (e is None or e[4] - session[-1][4] >= 1800):
                expected.add((user, session[0][4], session[-1][4], len(session), len({x[2] for x in session})))
                session = []
            session.append(e)
    got = pipeline.rating_sessions(complete=True).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert pipeline.table("too_late").count() == sum(e[5] >= e[4] - T0 + 7200 for e in events)
