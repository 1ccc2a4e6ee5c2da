"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from reelrank.sources.workspace import shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor never repeats the work behind them.
    """
    path = shared_folder(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
