"""SQL-callable versions of the calendar and score expressions.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN <expr>``), not
Python UDFs: the analyzer inlines their bodies, so queries that call them keep
whole-stage code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WEEKDAY_FUNCTION = "weekday_name"
DECAY_FUNCTION = "decay_score"

_WEEKDAY_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {WEEKDAY_FUNCTION}(epoch_s BIGINT, tz STRING DEFAULT 'UTC')
RETURNS STRING
RETURN CASE dayofweek(CAST(convert_timezone('UTC', tz,
        timestampadd(SECOND, epoch_s, TIMESTAMP_NTZ'1970-01-01 00:00:00')) AS DATE))
    WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday'
    WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END
"""

_DECAY_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {DECAY_FUNCTION}(votes DOUBLE, age_hours DOUBLE, gravity DOUBLE DEFAULT 1.8)
RETURNS DOUBLE
RETURN (votes - 1) / pow(age_hours + 2, gravity)
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``weekday_name(epoch_s[, tz])`` and ``decay_score(votes, age[, gravity])``."""
    spark.sql(_WEEKDAY_SQL)
    spark.sql(_DECAY_SQL)
