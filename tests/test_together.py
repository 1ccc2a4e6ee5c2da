"""Steps that don't need each other run at the same time, and all of them end."""

import datetime as dt
from functools import partial
from threading import Barrier

import pytest

from reelrank import schemas
from reelrank.sources.together import together
from reelrank.streaming.feed import FeedPipeline
from tests.rows import T0, movies


def test_every_step_ends_before_an_error_is_raised():
    ended = []

    def fail():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        together(fail, partial(ended.append, 1), partial(ended.append, 2))
    assert sorted(ended) == [1, 2]
    assert together(lambda: "a", lambda: "b") == ["a", "b"]


def test_a_batch_fills_tables_that_need_the_same_rows_side_by_side(spark, scratch, monkeypatch):
    pipeline = FeedPipeline(spark, scratch, movies(spark, [(1, "A", "Drama")]))
    met = Barrier(2, timeout=60)
    for step in ("_sessions", "_genre_counts"):
        monkeypatch.setattr(pipeline, step, lambda *_: met.wait())
    # Made-up delivery.
    delivered = (1, 7, 1, 4.0, T0, dt.datetime.fromtimestamp(T0 + 5, tz=dt.timezone.utc))
    pipeline.process_batch(spark.createDataFrame([delivered], schemas.FEED), 0)
    assert pipeline.deduplicated_events().count() == 1
