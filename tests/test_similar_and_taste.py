"""Similar movies, twin accounts and predicted stars on made-up ratings."""

import math
import random

import pytest
from reelrank.plans import jobs
from tests.rows import T0, movies, ratings


def test_model_beats_plain_guesses_and_never_sees_held_out_stars(spark, scratch):
    rng = random.Random(1)
    leaning = {u: rng.choice([-1, 0, 1]) for u in range(150)}
    good = {i: rng.choice([-1, 0, 1]) for i in range(40)}
    history = [
        (u + (1 << 40), i, min(5.0, max(0.5, 3.0 + leaning[u] + good[i] + rng.choice([-0.5, 0, 0.5]))), T0 + rng.randrange(9999))
        for u in range(150) for i in rng.sample(range(40), 12)
    ]
    history += [(7, 1, 4.0, T0), (8, 1, 4.0, T0), (8, 39, None, T0 + 1), (9, 2, 4.0, T0), (9, 41, 1.0, T0 + 5)]
    catalogue = movies(spark, [(i, "t", "Drama") for i in range(42)])
    listed = spark.createDataFrame([(i, 9.0) for i in range(5)], "item_id long, week_rating double")
    predicted = jobs.rating_model_job(listed, ratings(spark, history), catalogue, scratch).collect()
    assert len(predicted) == 151
    assert next(r for r in predicted if r.user_id == 9).item_id == 41  # a movie that no other row rates
    assert all(0.5 <= r.predicted <= 5 for r in predicted)
    errors = spark.read.parquet(f"{scratch}/errors").first()
    assert errors.n_held_out == 151
    assert errors.model_error < 0.85 * min(errors.user_mean_error, errors.movie_mean_error)
    lists = spark.read.parquet(f"{scratch}/user_lists").collect()
    assert {r.user_id for r in lists} >= {7, 8, 9}
    for user in (7, 8, 9):
        ranked = sorted((r["rank"], r.predicted) for r in lists if r.user_id == user)
        assert [p for _, p in ranked] == sorted((p for _, p in ranked), reverse=True)
