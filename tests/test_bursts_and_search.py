"""Rating bursts and catalogue search against slow versions, on made-up rows."""

import datetime as dt
import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from reelrank.operators import bursts, search
from tests.rows import DAY, T0, movies, ratings, tags


def all_choices(gains, cost, start=0):
    """Every set of non-overlapping runs from ``start`` on, as total strength, minus its days, and runs."""
    yield 0.0, 0, ()
    for first in range(start, len(gains)):
        for last in range(first, len(gains)):
            strength = sum(gains[first : last + 1]) - cost
            for rest, days, runs in all_choices(gains, cost, last + 1):
                yield strength + rest, days - (last - first + 1), ((first, last, strength), *runs)


def test_bursts_equal_trying_every_choice(spark):
    rng = random.Random(4)
    n_days, rows = 9, []
    for movie in range(12):
        for day in range(n_days):
            busy = 12 if rng.random() < 0.25 else 1
            rows += [(1, movie, 3.0, T0 + 2 * day * DAY + rng.randrange(DAY)) for _ in range(rng.randrange(0, 2 * busy))]
    per_day = Counter((r[3] - T0) // (2 * DAY) for r in rows)
    assert len(per_day) == n_days
    expected = {}
    for movie in range(12):
        own = Counter((r[3] - T0) // (2 * DAY) for r in rows if r[1] == movie)
        loss = math.log(1 + own.total() / len(rows))
        gains = [own[d] * math.log(2) - per_day[d] * loss for d in range(n_days)]
        for first, last, strength in max(all_choices(gains, math.log(n_days)))[2]:
            start, end = (dt.date(2024, 1, 1) + dt.timedelta(days=2 * d) for d in (first, last))
            expected[movie, start] = (end, sum(own[d] for d in range(first, last + 1)), pytest.approx(strength))
    assert len(expected) > 5
    untimed = [(1, 3, 5.0, None), (1, 3, 5.0, 0)]
    got = bursts.rating_bursts(ratings(spark, rows + untimed)).collect()
    assert {(r.item_id, r.start_day): (r.end_day, r.n_ratings, r.strength) for r in got} == expected
    assert bursts.rating_bursts(ratings(spark, [])).count() == 0


def test_burst_search_takes_single_days_not_whole_movies(spark):
    found = bursts.rating_bursts(ratings(spark, [(u, 1, 3.0, T0 + u * DAY) for u in range(9)]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInPandas" in plan
    assert "collect_list" not in plan


def words(text):
    text = unicodedata.normalize("NFC", text).lower()
    return re.findall(r"[^\W_]+", text)


def test_search_equals_scoring_every_movie(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_MOVIES", 3)
    monkeypatch.setattr(search, "LONG_TEXT", 3)
    for size in ("TEXTS_AT_ONCE", "MOVIES_AT_ONCE", "WORDS_AT_ONCE"):
        monkeypatch.setattr(search, size, 7)
    rng = random.Random(2)
    pool = [w for i, w in enumerate("river night cold été star war house blue 7 москва moon the".split()) for _ in range(i + 1)]
    catalogue = [(i, " ".join(rng.choices(pool, k=rng.randrange(1, 5))), None) for i in range(150)] + [(150, "...", None)]
    tagged = [(u, rng.randrange(170), " ".join(rng.choices(pool, k=rng.randrange(1, 4))), T0) for u in range(400)]
    tagged += [(1, 5, None, T0), (1, 5, " ", T0), (1, 6, "ÉTÉ", T0), (1, 6, "ÉTÉ", T0)]
    held = {i: Counter(words(title)) for i, title, _ in catalogue}
    for _, item, tag, _ in tagged:
        if item in held:
            held[item].update(words(tag or ""))
    mean = sum(c.total() for c in held.values()) / len(held)
    texts = sorted({" ".join(rng.choices(pool, k=rng.randrange(1, 6))) for _ in range(80)}) + ["!?", "unknown", "river, unknown river"]
    expected = set()
    for text in texts:
        scores = Counter()
        for word in set(words(text)):
            n = sum(word in c for c in held.values())
            for item, c in held.items():
                if word in c:
                    rarity = math.log(1 + (len(held) - n + 0.5) / (n + 0.5))
                    scores[item] += rarity * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * c.total() / mean)
        best = sorted((-round(s, 9), i) for i, s in scores.items())[:10]
        expected |= {(text, item, rank) for rank, (_, item) in enumerate(best, 1)}
    search.write_search_index(movies(spark, catalogue), tags(spark, tagged), scratch)
    got = search.search_movies(spark, spark.createDataFrame([(t,) for t in texts + texts[:3]], "search_text string"), scratch).collect()
    assert {(r.search_text, r.item_id, r["rank"]) for r in got} == expected
    assert len(got) == len(expected)
