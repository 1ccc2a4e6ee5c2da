"""Plan shape: built-in expressions only, pushed filters, no explode where not needed."""

import os

from reelrank.operators import enrich, recall
from reelrank.plans import queries
from tests import rows
from tests.rows import DAY, T0


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recall_rules_run_without_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for q in (queries.weekly_top_rated, queries.quality_gated_top, queries.hourly_hot, queries.genre_distribution):
        text = plan(q(spark, folder))
        assert "Python" not in text and "ArrowEval" not in text


def test_weekly_rules_do_not_explode(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for q in (queries.weekly_top_rated, queries.quality_gated_top):
        assert "Generate" not in plan(q(spark, folder))


def test_hour_filter_reaches_the_scan(spark, data_root):
    df = queries.hourly_hot(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "epoch_s" in text
    physical = plan(df)
    assert "PushedFilters: [IsNotNull(epoch_s), GreaterThanOrEqual(epoch_s,1704052800)" in physical


def test_catalogue_is_broadcast(spark, data_root):
    assert "BroadcastHashJoin" in plan(queries.enrich_ratings(spark, os.path.join(data_root, "sf0.001")))


def test_broadcast_only_within_the_size_bound(spark):
    from reelrank.operators.joins import bounded_broadcast, fits_broadcast

    small = spark.range(10)
    assert fits_broadcast(small, max_rows=20)
    assert not fits_broadcast(small, max_rows=5)
    facts = spark.range(1000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        over = facts.join(bounded_broadcast(small.withColumnRenamed("id", "k"), max_rows=5), "k")
        under = facts.join(bounded_broadcast(small.withColumnRenamed("id", "k"), max_rows=20), "k")
        assert "BroadcastHashJoin" not in plan(over)
        assert "BroadcastHashJoin" in plan(under)
        assert over.count() == under.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def rows_scanned(df) -> int:
    """Rows that the Parquet scans of a plan read when it ran, those of its subqueries aside."""

    def scanned(node) -> int:
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan":
            return scanned(node.executedPlan())
        if name.endswith("QueryStage"):
            return scanned(node.plan())
        below = node.children()
        return sum(scanned(below.apply(i)) for i in range(below.size()))

    return scanned(df._jdf.queryExecution().executedPlan())


def test_weekly_sums_read_only_the_end_of_a_history_laid_out_by_time(spark, scratch):
    history = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id user_id", "1L item_id", "4.0D rating", f"{T0}L + floor(id / 1000) * {DAY} epoch_s"
    )
    history.write.option("maxRecordsPerFile", 10_000).parquet(f"{scratch}/history")
    enriched = enrich.enrich_ratings(spark.read.parquet(f"{scratch}/history"), rows.movies(spark, [(1, "t", "Drama")]))
    top = recall.weekly_top_rated(enriched)
    assert [tuple(r) for r in top.collect()] == [(1, 28_000.0)]
    assert rows_scanned(top) == 10_000
