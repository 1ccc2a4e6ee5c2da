from reelrank.operators import enrich, recall
from tests import rows
from tests.rows import T0


def _candidates(spark, pairs):
    return spark.createDataFrame(pairs, "item_id long, week_rating double")


def _union(spark, flags):
    return spark.createDataFrame(flags, "item_id long, in_weekly boolean, in_gated boolean, in_hourly boolean")


def test_cold_start_list_counts_undated_ratings_and_repeated_labels(spark):
    catalogue = rows.movies(spark, [(1, "t", "War|Drama|War"), (2, "t", "War"), (3, "t", "War"), (4, "t", None)])
    history = rows.ratings(spark, [(1, 1, 2.0, None), (1, 2, 4.0, T0), (1, 3, None, T0), (1, 4, 5.0, T0)])
    got = sorted(tuple(r) for r in recall.genre_cold_start_top(enrich.enrich_ratings(history, catalogue)).collect())
    assert got == [("Drama", 1, 2.0, 1), ("War", 1, 4.0, 1), ("War", 2, 4.0, 2), ("War", 3, None, 3)]
