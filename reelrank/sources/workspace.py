"""Shared work folders for staged and published tables.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. The setting is read
from the session; a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir"
    )
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="reelrank-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared root: ``<root>/reelrank/<parts...>``."""
    return "/".join([shared_root(spark), "reelrank", *parts])


def output_folder(spark: SparkSession, job: str, inputs: str) -> str:
    """Where a job on the folder ``inputs`` writes: the same place each time, and another for each folder."""
    return shared_folder(spark, job, hashlib.sha256(inputs.rstrip("/").encode()).hexdigest()[:16])
