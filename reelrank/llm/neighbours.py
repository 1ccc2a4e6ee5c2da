"""Nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, made of fast Hadamard transforms and sign flips,
turns each vector, and the signed axis nearest to it is its bucket. Near
vectors often share a bucket, so several rotations give as many tables, and a
query also looks into its next nearest axes. Exact cosines rank what it finds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelrank.llm.storage import stored

#: Sixteen tables and six probes find over 0.95 of the five nearest even among independent random vectors of 64 components.
TABLES, PROBES = 16, 6
#: The most vectors, and the most queries, that one task compares.
BLOCK = 4_096


def nearest_axes(vectors: np.ndarray, probes: int) -> np.ndarray:
    """For each vector and table the ``probes`` nearest signed axes, nearest first."""
    n, size = vectors.shape
    width = 1 << max(1, size - 1).bit_length()
    signs = np.random.RandomState(5).choice(np.array([-1, 1], np.float32), (TABLES, 3, width))
    padded = np.zeros((n, width), np.float32)
    padded[:, :size] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = np.empty((n, TABLES, probes), np.int32)
    for table in range(TABLES):
        turned = padded
        for flips in signs[table]:
            turned = turned * flips
            step = 1
            while step < width:
                pair = turned.reshape(n, -1, 2, step)
                turned = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(n, width)
                step *= 2
        out[:, table] = np.argsort(np.concatenate([-turned, turned], 1), 1, kind="stable")[:, np.arange(probes) % (2 * width)]
    return out


def _buckets(vector: Column, probes: int) -> Column:
    """Bucket numbers, ``probes`` for each table in turn; they also tell vectors of different sizes apart."""

    @F.pandas_udf("array<long>")
    def hashed(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            axes = nearest_axes(np.stack(vectors.iloc[at].to_list()), probes).astype(np.int64)
            keys = (size * TABLES + np.arange(TABLES))[None, :, None] * (4 * size) + axes
            for i, row in zip(at, keys.reshape(len(at), -1), strict=True):
                out.iat[i] = row
        return out

    return hashed(vector)


def _compare(queries: DataFrame, base: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query among the vectors in its buckets: ``query_id``, ``vec_id``, ``score``.

    Large buckets are dealt into blocks, and each block of queries meets each block of vectors.
    """
    counts = [side.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name)) for side, name in ((base, "parts"), (queries, "query_parts"))]
    parts = stored(counts[0].join(counts[1], "bucket"), "buckets")
    own, asked = F.pmod(F.xxhash64("id"), F.col("parts")), F.pmod(F.xxhash64("id"), F.col("query_parts"))
    every, every_asked = [F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("parts", "query_parts")]
    placed = base.join(parts, "bucket").select("bucket", "id", "vector", own.cast("int").alias("part"), every_asked.alias("query_part"))
    sought = queries.join(parts, "bucket").select(
        F.col("bucket").alias("sought"), F.col("id").alias("query"), F.col("vector").alias("asked"), every.alias("of"), asked.cast("int").alias("asked_part")
    )

    def best(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(found):
            found = found.sort_values("id")
            ids = found["id"].to_numpy()
            firsts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))  # where each id's rows begin
            vectors = np.stack(found["vector"].to_list()).astype(np.float64)
            norms = np.sqrt((vectors * vectors).sum(1))
            for query, vector in zip(asked["query"], asked["asked"], strict=True):
                vector = np.asarray(vector, np.float64)
                rough = vectors @ vector / norms / np.sqrt((vector * vector).sum())
                rough[ids == query] = -np.inf
                each = np.maximum.reduceat(rough, firsts)
                few = min(k, len(each))
                near = np.flatnonzero((rough >= np.partition(each, -few)[-few] - 1e-9) & (rough > -np.inf))
                # Row by row, so that equal vectors get equal scores wherever they stand.
                score = (vectors[near] * vector).sum(1) / (norms[near] * np.sqrt((vector * vector).sum()))
                order = np.lexsort([ids[near], -score])
                order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])][:k]  # the best row of each id
                columns["query_id"].append(np.full(len(order), query))
                columns["vec_id"].append(ids[near][order])
                columns["score"].append(score[order])
        return pd.DataFrame({c: np.concatenate(v) if v else [] for c, v in columns.items()})

    groups = sought.groupBy("sought", "of", "asked_part").cogroup(placed.groupBy("bucket", "part", "query_part"))
    return groups.applyInPandas(best, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows, by cosine, of each row of ``vectors`` where ``is_query`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``. Rows without an id, and vectors that are null, zero
    or hold a null or a value that isn't finite, take no part. Vectors of
    different sizes are never compared; repeated rows count once. A query that
    finds fewer than ``k`` in its buckets is compared with every row.
    """
    number = F.col("embedding").cast(T.ArrayType(T.DoubleType()))
    sound = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    asked = rows.where("asks")
    found = _compare(
        asked.select("id", "vector", F.explode(_buckets(F.col("vector"), PROBES)).alias("bucket")),
        rows.select("id", "vector", F.explode(_buckets(F.col("vector"), 1)).alias("bucket")),
        k,
    )
    found = stored(_ranked(found, k), "neighbours")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(asked.join(enough, "id", "left_anti"), "short")
    if short.isEmpty():
        return found
    size = F.size("vector").cast("long").alias("bucket")
    rest = _ranked(_compare(short.select("id", "vector", size), rows.select("id", "vector", size), k), k)
    return found.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
