import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelrank.functions import epoch_day, local_time_text, weekday_name
from reelrank.functions.sql import register_sql_functions
from reelrank.operators.profile import rating_calendar_keys
from tests import rows

# Golden calendar keys in UTC, from the published sample of the rating dataset.
GOLDEN = [
    (1112486027, "20050402", "Saturday"),
    (851527569, "19961225", "Wednesday"),
    (849082742, "19961127", "Wednesday"),
    (835562174, "19960623", "Sunday"),
    (846509384, "19961028", "Monday"),
]


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Shanghai", "America/Los_Angeles"])
def test_golden_keys_ignore_session_zone(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = rows.ratings(spark, [(1, 2, 3.5, e) for e, _, _ in GOLDEN] + [(1, 2, 3.5, None), (1, 2, 3.5, 0)])
        got = {r["epoch_s"]: (r["day_compact"], r["weekday"], r["local_time"]) for r in rating_calendar_keys(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for e, compact, weekday in GOLDEN:
        assert got[e][:2] == (compact, weekday)
    assert got[1112486027][2] == "2005-04-02 23:53:47"
    assert got[None] == (None, None, None)
    assert got[0] == ("19700101", "Thursday", "1970-01-01 00:00:00")


def test_zone_parameter_moves_the_day(spark):
    df = spark.createDataFrame([(1112486027,)], "e long")
    r = df.select(
        epoch_day("e", "Asia/Shanghai").alias("d"),
        weekday_name(epoch_day("e", "Asia/Shanghai")).alias("w"),
        local_time_text("e", "Asia/Shanghai").alias("t"),
    ).first()
    assert (r["d"], r["w"], r["t"]) == (dt.date(2005, 4, 3), "Sunday", "2005-04-03 07:53:47")


def test_null_day_has_null_weekday_inside_generated_code(spark):
    # A null index into a literal array yields its last element in generated
    # code; the weekday must stay null, also after an aggregation.
    df = spark.createDataFrame([(1,), (None,), (None,)], "e long")
    counts = df.groupBy(weekday_name(epoch_day("e")).alias("w")).count().collect()
    assert {r["w"]: r["count"] for r in counts} == {"Thursday": 1, None: 2}


def test_sql_weekday_function(spark):
    register_sql_functions(spark)
    r = spark.sql(
        "SELECT weekday_name(1112486027) a, weekday_name(1112486027, 'Asia/Shanghai') b, "
        "weekday_name(835562174) c, weekday_name(CAST(NULL AS BIGINT)) d"
    ).first()
    assert tuple(r) == ("Saturday", "Sunday", "Sunday", None)


def test_utc_arithmetic_day_equals_zone_conversion(spark):
    df = spark.range(0, 400).select((F.col("id") * 98765 + 799999000).alias("e"))
    bad = df.where(epoch_day("e", "UTC") != F.to_date(local_time_text("e", "UTC"))).count()
    assert bad == 0
