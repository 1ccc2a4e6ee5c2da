"""Larger tables are dealt out to more tasks, and only the columns that must move do."""
from reelrank.plans import jobs
from tests.rows import DAY, T0, movies, ratings, tags


def many_ratings(spark):
    return ratings(spark, [(u, u % 7, 3.0, T0 + u * DAY) for u in range(200)])


def test_profile_job_moves_ratings_before_texts_and_labels_join_them(spark, scratch, monkeypatch):
    many_ratings(spark).where("user_id < 9").write.parquet(f"{scratch}/ratings")
    movies(spark, [(1, "A", "Drama|War"), (2, "B", "War")]).write.parquet(f"{scratch}/movies")
    tags(spark, [(1, 1, "good", T0)]).write.parquet(f"{scratch}/tags")
    plans, write = {}, jobs.write_stage

    def noting(df, path, *args, **kwargs):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_stage", noting)
    genres = jobs.ratings_profile_job(spark, *(f"{scratch}/{name}" for name in ("ratings", "movies", "tags", "out")))
    assert {(r.genre, r.n_ratings) for r in genres.collect()} == {("Drama", 2), ("War", 3)}
    for table in ("enriched", "by_label"):
        assert 0 < plans[table].index("Join") < plans[table].index("RebalancePartitions")
    assert plans["by_label"].index("Generate") < plans["by_label"].index("RebalancePartitions")
    assert spark.read.parquet(f"{scratch}/out/by_label").count() == 5
