"""Small hand-made input tables for the tests (all rows are made up for the tests)."""

from __future__ import annotations

from reelrank import schemas


def ratings(spark, rows):
    return spark.createDataFrame(rows, schemas.RATINGS)


def movies(spark, rows):
    return spark.createDataFrame(rows, schemas.MOVIES)


def tags(spark, rows):
    return spark.createDataFrame(rows, schemas.TAGS)


DAY = 86400
# 2024-01-01 00:00:00 UTC
T0 = 1704067200
