"""Appending and compacting: nothing lost, nothing twice, few files."""

import datetime as dt

import pytest

from reelrank import schemas
from reelrank.streaming.feed import FeedPipeline
from tests.rows import DAY, T0, movies, ratings


def rows(spark, first, n=5):
    return spark.range(first, first + n)


def test_feed_counts_a_redelivery_with_another_day_once_and_replays_add_nothing(spark, scratch):
    def delivered(event_id, item_id, epoch_s, second):
        return (event_id, 7, item_id, 4.0, epoch_s, dt.datetime.fromtimestamp(T0 + second, tz=dt.timezone.utc))

    # Made-up deliveries; event 1 comes again with the time of another day.
    batches = [
        [delivered(1, 1, T0, 5), delivered(900, 1, T0 + 60, 70)],
        [delivered(1, 1, T0 + 3 * DAY, 90), delivered(2, 2, T0 + 80, 95), delivered(2, 2, T0 + 80, 95)],
        [delivered(900, 1, T0 - DAY, 99)],
    ]
    catalogue = movies(spark, [(1, "A", "Drama"), (2, "B", "War|Drama")])
    pipeline = FeedPipeline(spark, scratch, catalogue, ratings(spark, [(1, 1, 4.0, T0)]))
    pipeline.prepare()
    for batch_id, batch in enumerate(batches):
        for _ in range(2):
            pipeline.process_batch(spark.createDataFrame(batch, schemas.FEED), batch_id)
        pipeline.compact()
        pipeline.process_batch(spark.createDataFrame(batch, schemas.FEED), batch_id)
    assert sorted((r.event_id, r.epoch_s) for r in pipeline.deduplicated_events().collect()) == [(1, T0), (2, T0 + 80), (900, T0 + 60)]
    assert {r.genre: r.n_ratings for r in pipeline.genre_distribution().collect()} == {"Drama": 3, "War": 1}
    assert {r.item_id: r.week_rating for r in pipeline.weekly_top().collect()} == {1: 12.0, 2: 8.0}
    assert pipeline.merged_ratings().count() == 4
