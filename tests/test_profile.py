from reelrank.operators import enrich, profile
from tests import rows
from tests.rows import T0


def test_shares_and_null_or_repeated_labels(spark):
    e = enrich.enrich_ratings(
        rows.ratings(spark, [(1, 1, 4.0, T0)] + [(u, 2, 4.0, T0) for u in range(7)] + [(1, 3, 2.0, T0)]),
        rows.movies(spark, [(1, "a", "Drama"), (2, "b", "Comedy"), (3, "c", None)]),
    )
    got = {r["genre"]: (r["n_ratings"], r["share_pct"]) for r in profile.genre_distribution(e).collect()}
    assert got == {"Drama": (1, 12.5), "Comedy": (7, 87.5)}
    fact = enrich.genre_fact(
        enrich.enrich_ratings(rows.ratings(spark, [(1, 5, 4.0, T0)]), rows.movies(spark, [(5, "x", "War|Drama|War")]))
    )
    assert sorted(r["genre"] for r in fact.collect()) == ["Drama", "War", "War"]


def test_split_genres_positions(spark):
    m = rows.movies(spark, [(1, "a", "A|B|"), (2, "b", ""), (3, "c", None), (4, "d", "(no genres listed)")])
    got = sorted(tuple(r) for r in enrich.split_genres(m).collect())
    assert got == [(1, 1, "A"), (1, 2, "B"), (1, 3, ""), (2, 1, ""), (4, 1, "(no genres listed)")]


def test_shuffle_positions_ignore_partitioning(spark):
    dist = spark.createDataFrame([(f"g{i}", i) for i in range(30)], "genre string, n_ratings long")
    one = {r["genre"]: r["position"] for r in profile.shuffle_rows(dist.coalesce(1)).collect()}
    many = {r["genre"]: r["position"] for r in profile.shuffle_rows(dist.repartition(8)).collect()}
    other = {r["genre"]: r["position"] for r in profile.shuffle_rows(dist, seed=7).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 31))
    assert one != other


def test_date_range_is_half_open(spark):
    import datetime as dt

    e = enrich.enrich_ratings(
        rows.ratings(spark, [(1, 1, 4.0, T0 - 1), (1, 1, 3.0, T0), (1, 2, 5.0, T0 + 86400 - 1), (1, 3, 5.0, T0 + 86400)]),
        rows.movies(spark, [(1, "a", "A"), (2, "b", "B"), (3, "c", "C")]),
    )
    got = [tuple(r) for r in profile.date_range_top(e, dt.date(2024, 1, 1), dt.date(2024, 1, 2)).collect()]
    assert got == [(2, 5.0), (1, 3.0)]


def test_daily_activity_counts(spark):
    e = enrich.enrich_ratings(
        rows.ratings(spark, [(1, 1, 4.0, T0), (1, 1, 4.0, T0), (2, 2, None, T0 + 5), (3, 1, 1.0, None)]),
        rows.movies(spark, [(1, "a", "A"), (2, "b", "B")]),
    )
    r = profile.daily_activity(e).collect()
    assert len(r) == 1
    assert tuple(r[0])[1:] == ("Monday", 3, 2, 2, 8.0)


def test_preview_orders_with_nulls_last(spark):
    e = enrich.enrich_ratings(
        rows.ratings(spark, [(2, 1, 4.0, T0), (1, 1, 4.0, None), (1, 1, 3.0, T0)]),
        rows.movies(spark, [(1, "a", "A")]),
    )
    got = [(r["user_id"], r["epoch_s"]) for r in profile.preview_rows(e, 2).collect()]
    assert got == [(1, T0), (1, None)]
