"""Deals rows out to as many tasks as their number needs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows that one task sorts or aggregates: some hundred megabytes of ratings.
TASK_ROWS = 1 << 22


def parts_for(rows: DataFrame) -> list[int]:
    """The first arguments of ``repartition`` that give each task at most about ``TASK_ROWS`` of ``rows``.

    Empty if the session's number of shuffle partitions is enough: Spark then
    merges small ones. That number is fixed, so without this a task's share,
    and the memory it takes, would grow with the table.
    """
    needed = math.ceil(rows.count() / TASK_ROWS)
    return [needed] if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
