"""What the jobs write, and where."""

import datetime as dt
import os

import pytest

from reelrank import schemas
from reelrank.plans import queries
from reelrank.sources.csv import read_movies_csv, read_ratings_csv, read_tags_csv
from reelrank.streaming.feed import FeedPipeline
from tests.rows import T0, movies, ratings

HEADERS = {read_ratings_csv: "userId,movieId,rating,timestamp", read_movies_csv: "movieId,title,genres", read_tags_csv: "userId,movieId,tag,timestamp"}
GOOD = {read_ratings_csv: "1,2,3.5,100", read_movies_csv: "1,Film,Drama", read_tags_csv: "1,2,dark,100"}


@pytest.mark.parametrize("read", list(HEADERS))
def test_malformed_csv_fails_whatever_is_read(spark, scratch, read):
    good, header = GOOD[read], HEADERS[read]
    # Deliberately broken files, made up for the test.
    broken = {
        "header": f"{header}x\n{good}\n",
        "short": f"{header}\n{good}\n{good.rsplit(',', 1)[0]}\n",
        "long": f"{header}\n{good}\n{good},9\n",
        "text": f"{header}\n{good}\nx{good}\n",
    }
    for name, content in broken.items():
        path = os.path.join(scratch, f"{name}.csv")
        with open(path, "w") as f:
            f.write(content)
        for use in (lambda df: df.count(), lambda df: df.select(df.columns[1]).collect()):
            with pytest.raises(Exception, match="(?i)malformed|header"):
                use(read(spark, path))


def test_rolling_lists_equal_brute_force_also_when_the_feed_goes_on_after_closing(spark, scratch):
    start = T0 - T0 % 3600
    # Made-up events: the third one arrives after the deadline of some of its windows, the last one after all of them.
    events = [
        (1, 5, 1, 4.0, start + 100, 160),
        (2, 6, 1, 5.0, start + 3500, 3560),
        (3, 7, 1, 3.0, start + 1000, 11_300),
        (4, 7, 2, None, start + 3600, 11_300),
        (5, 8, 1, 2.0, start + 200, 11_400),
    ]
    rows = [(*e[:5], dt.datetime.fromtimestamp(start + e[5], tz=dt.timezone.utc)) for e in events]
    pipeline = FeedPipeline(spark, scratch, movies(spark, [(1, "A", "Drama"), (2, "B", "War")]))
    pipeline.prepare()
    for batch, part in enumerate((rows[:2], rows[2:])):
        pipeline.process_batch(spark.createDataFrame(part, schemas.FEED), batch)
        pipeline.close_open_hours(batch + 1)

    expected = {}
    for window in range(start - 3600, start + 7200, 300):
        for item in (1, 2):
            seen = [e for e in events if e[2] == item and window <= e[4] < window + 3600 and start + e[5] < window + 10_800]
            votes = [e[3] for e in seen if e[3] is not None]
            age = (max(e[4] for e in seen) - min(e[4] for e in seen)) / 3600 if seen else 0
            if seen:
                expected[window, item] = pytest.approx((sum(votes) - 1) / (age + 2) ** 1.8) if votes else None
    found = pipeline.rolling_hot_lists().collect()
    assert len(found) == len(expected)
    assert {(r["window_start"], r["item_id"]): r["hot_score"] for r in found} == expected
    hourly = {(r["hour_start"], r["item_id"]) for r in pipeline.hot_lists().collect()}
    assert hourly == {(start, 1), (start + 3600, 2)}
