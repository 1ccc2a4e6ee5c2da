"""Prefix trie of conversations, built as a burst trie.

Conversations that begin alike share the work of their common turns, for
instance in a model's cache. Each distinct run of first turns is a node. The
distinct conversations lie in containers beneath the nodes known so far. A
container with too many of them bursts: the turns that all of them share become
nodes, and the next turn deals the rest into new containers. The containers
that remain are small; each is sorted and swept into nodes by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import stored
from reelrank.operators.joins import bounded_broadcast

#: A container bursts if it holds more distinct conversations than this.
CONTAINER = 500
#: Burst containers up to this many are broadcast; more are joined by a shuffle.
BROADCAST_BURSTS = 100_000
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)
_SWEPT = pa.schema([("head", pa.string())] + [(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in NODE.split(", ")])


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Each ``conv_id`` with its ``turns`` in order, as ``id`` (a digest of role and text) and ``size`` (the text's bytes).

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. A null turn
    number comes first; turns of the same number are ordered by their digest,
    so equal rows stay equal however they are stored. A null role or text is
    empty. The texts themselves go no further than this.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    row = F.struct("turn", digest.alias("id"), F.octet_length(text).cast("long").alias("size"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["id"], t["size"])))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's ``ids``, which arrive in order and may span batches."""
    key = digest = None
    for batch in batches:
        keys, hashes = [], []
        for row_key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if row_key != key:
                if digest:
                    keys.append(key)
                    hashes.append(digest.hexdigest())
                key, digest = row_key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "ends": pa.array(hashes, pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends": [digest.hexdigest()]})


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """One row per distinct ``turns``: ``n`` conversations, the ``first`` of them, and ``ends``, the hash of all their ids."""
    keyed = stored(sequences.select("conv_id", "turns", F.md5(F.array_join("turns.id", "")).alias("key")), "sequences")
    # A hash must see its ids in order. Runs of ids are joined first, each by its own task, so that many copies of one
    # conversation reach the last task as a few long texts.
    runs = keyed.select("key", "conv_id").repartitionByRange("key", "conv_id").withColumn("run", F.spark_partition_id())
    runs = runs.groupBy("key", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    runs = stored(runs, "runs")
    hashed = runs.select("key", "first", "ids").repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hash_ids, "key string, ends string")
    counted = runs.groupBy("key").agg(F.sum("n").alias("n"), F.min("first").alias("first")).join(hashed, "key")
    return keyed.select(F.col("conv_id").alias("first"), "turns").join(counted.drop("key"), "first")


def _burst(rows: DataFrame, container: int) -> DataFrame | None:
    """The nodes that take the place of oversized containers; None if there are none.

    Sorted by their turns, the first and the last conversation of a container
    share exactly the turns that all of them do, so one step passes them all.
    """
    sizes = rows.groupBy("head", "next").agg(F.count(F.lit(1)).alias("distinct"))
    oversized = stored(sizes.where(F.col("distinct") > container).select("head", "next"), "oversized")
    if oversized.isEmpty():
        return None
    spans = rows.join(bounded_broadcast(oversized, BROADCAST_BURSTS), ["head", "next"]).groupBy("head", "next").agg(
        F.any_value("above").alias("above"), F.any_value("head_depth").alias("head_depth"), F.any_value("head_first").alias("parent_first"),
        F.sum("n").alias("n"), F.min("first").alias("first"),
        F.min("rest").alias("low"), F.max("rest").alias("high"), F.min_by("ends", "rest").alias("low_ends"),
    )
    differs = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False).cast("int")
    shared = F.slice("low", F.lit(1), F.when(differs > 0, differs - 1).otherwise(F.size("low")))
    spans = spans.withColumn("shared", shared)
    return stored(
        spans.select(
            F.md5(F.concat("head", F.array_join("shared.id", ""))).alias("id"), "head", "next", "above", "parent_first", "n", "first",
            (F.col("head_depth") + 1).alias("depth"), F.col("shared.size").alias("sizes"),
            F.when(F.size("low") == F.size("shared"), F.col("low_ends")).otherwise(F.lit(NOTHING)).alias("ends"),
        ),
        "bursts",
    )


def _below(rows: DataFrame, burst: DataFrame) -> DataFrame:
    """The conversations of burst containers, with the turns that follow the new nodes."""
    heads = burst.select(
        "head", "next", F.col("id").alias("new_head"), F.array_append("above", F.col("id")).alias("new_above"),
        (F.col("depth") + F.size("sizes") - 1).alias("new_depth"), F.col("first").alias("new_first"), F.size("sizes").alias("passed"),
    )
    inside = rows.join(bounded_broadcast(heads, BROADCAST_BURSTS), ["head", "next"]).where(F.size("rest") > F.col("passed"))
    rest = F.slice("rest", F.col("passed") + 1, F.size("rest"))
    return inside.select(
        F.col("new_head").alias("head"), F.col("new_above").alias("above"), F.col("new_depth").alias("head_depth"), F.col("new_first").alias("head_first"),
        rest.alias("rest"), rest[0]["id"].alias("next"), "n", "first", "ends",
    )


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted conversations into nodes, keeping open only those on the way to the current one.

    A node is given once its parent closes, since only then is the parent's
    smallest conversation known; so one container's nodes wait at most. The
    topmost nodes of a container carry its ``head``, the others null.
    """
    given: list[tuple] = []
    path: list[dict] = []
    ids: list[str] = []
    container = None

    def close(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            leaves, saved = node["leaves"] or 1, node["saved"] + (node["n"] - 1) * node["size"]
            given.extend((None, *child[:2], node["first"], *child[2:]) for child in node["children"])
            closed = (node["first"], node["depth"], node["n"], len(node["children"]), leaves, saved, node["ends"])
            if path:
                parent = path[-1]
                parent["n"] += node["n"]
                parent["first"] = min(parent["first"], node["first"])
                parent["leaves"] += leaves
                parent["saved"] += saved
                parent["children"].append(closed)
            else:
                given.append((node["head"], *closed[:2], node["head_first"], *closed[2:]))

    def table() -> pa.RecordBatch:
        columns = zip(*given, strict=True) if given else [[]] * len(_SWEPT)
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SWEPT.types, strict=True)], schema=_SWEPT)
        given.clear()
        return out

    for batch in batches:
        for head, head_depth, head_first, turns, sizes, n, first, ends in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            common = 0
            if (head, turns[0]) == container:
                common = next(i for i in count() if i == len(ids) or ids[i] != turns[i])
            close(common)
            container, ids = (head, turns[0]), turns
            for i in range(common, len(turns)):
                path.append(
                    {"head": head, "head_first": head_first, "depth": head_depth + i + 1, "size": sizes[i], "n": 0,
                     "first": first, "leaves": 0, "saved": 0, "children": [], "ends": NOTHING}
                )
            path[-1].update(n=n, ends=ends)
        yield table()
    close(0)
    yield table()


def _head_nodes(heads: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes above the containers, with what lies beneath them summed up."""
    beneath = swept.where(F.col("head").isNotNull()).select("head", "n_leaves", "saved_tokens").unionByName(
        heads.where(F.col("head").isNotNull()).select(
            "head", F.lit(0).cast("long").alias("n_leaves"),
            ((F.col("n") - 1) * F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("saved_tokens"),
        )
    )
    direct = beneath.groupBy(F.col("head").alias("id")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    placed = heads.join(direct, "id", "left")
    totals = placed.select(F.explode(F.array_append("above", F.col("id"))).alias("id"), "leaves", "saved").groupBy("id").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    nodes = placed.drop("leaves", "saved").join(totals, "id").select("*", F.posexplode("sizes").alias("at", "size"))
    from_here = F.sum("size").over(Window.partitionBy("id").orderBy(F.desc("at")))
    last = F.col("at") == F.size("sizes") - 1
    return nodes.select(
        F.col("first").alias("conv_id"), (F.col("depth") + F.col("at")).alias("depth"),
        F.when(F.col("at") == 0, F.col("parent_first")).otherwise(F.col("first")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(last, F.coalesce("children", F.lit(0))).otherwise(1).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), (F.coalesce("saved", F.lit(0)) + (F.col("n") - 1) * from_here).alias("saved_tokens"),
        F.when(last, F.col("ends")).otherwise(F.lit(NOTHING)).alias("ends_sha256"),
    )


def prefix_trie(sequences: DataFrame, container: int = CONTAINER) -> DataFrame:
    """The nodes of the trie of ``sequences`` (``conv_id``, and ``turns`` as ``turn_sequences`` gives them).

    A node's members are the conversations that start with its turns; the root
    has no turns, and all conversations are its members. Returns per node
    ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, the
    parent's ``conv_id`` (null for the root); ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree, itself included;
    ``saved_tokens``, summed over its subtree, the bytes of each node's last
    text times its members but one; and ``ends_sha256``, the hash of the ids of
    the conversations that end at the node, in order and joined by commas.
    Conversations without turns end at the root. Without any conversation
    there are no nodes. ``conv_id`` must be unique and not null.
    """
    distinct = stored(_distinct_sequences(sequences), "distinct")
    n, first, ends = distinct.agg(F.sum("n"), F.min("first"), F.max(F.when(F.size("turns") == 0, F.col("ends")))).first()
    spark = sequences.sparkSession
    if not n:
        return spark.createDataFrame([], NODE)
    root = "id string, head string, next string, above array<string>, parent_first long, n long, first long, depth int, sizes array<long>, ends string"
    heads = [spark.createDataFrame([("", None, None, [], None, n, first, 0, [0], ends or NOTHING)], root)]
    rows = distinct.where(F.size("turns") > 0).select(
        F.lit("").alias("head"), F.array(F.lit("")).alias("above"), F.lit(0).alias("head_depth"), F.lit(first).cast("long").alias("head_first"),
        F.col("turns").alias("rest"), F.col("turns")[0]["id"].alias("next"), "n", "first", "ends",
    )
    small = []
    while (burst := _burst(rows, container)) is not None:
        heads.append(burst)
        small.append(rows.join(bounded_broadcast(burst.select("head", "next"), BROADCAST_BURSTS), ["head", "next"], "left_anti"))
        rows = stored(_below(rows, burst), "below")
    small.append(rows)
    contained = reduce(DataFrame.unionByName, small).repartition("head", "next").sortWithinPartitions("head", "rest")
    contained = contained.select("head", "head_depth", "head_first", "rest.id", "rest.size", "n", "first", "ends")
    swept = stored(contained.mapInArrow(_sweep, f"head string, {NODE}"), "swept")
    return swept.drop("head").unionByName(_head_nodes(reduce(DataFrame.unionByName, heads), swept))
