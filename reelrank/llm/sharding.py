"""Sharding by best-fit-decreasing bin packing of indivisible groups.

Equal texts form a group that stays together. Groups enter shards in order of
size, each into the fullest shard that still has room.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.llm.storage import partitions, stored

#: Bytes that each document takes besides its text.
OVERHEAD = 16
#: Groups over this share of a shard are packed one by one, the others in as many bundles.
FINE = 1 / 500


def best_fit_decreasing(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, for the smallest capacity found at which ``shards`` suffice.

    An item as large as the fair share of what is left has a shard of its own.
    For the others, free room is kept in an ordered list, where a binary search
    finds the tightest fit.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    place, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= left:
        place[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    order = order[alone:]

    def pack(capacity: int) -> list[int] | None:
        rooms, found = [(capacity, s) for s in range(alone, shards)], []
        for i in order:
            at = bisect_left(rooms, (sizes[i], -1))
            if at == len(rooms):
                return None
            room, shard = rooms.pop(at)
            found.append(shard)
            insort(rooms, (room - sizes[i], shard))
        return found

    low = high = -(-left // (shards - alone))
    best = pack(low)
    while best is None:
        low, high = high + 1, high + max(1, high // 50)
        best = pack(high)
    while low < high:
        middle = (low + high) // 2
        tighter = pack(middle)
        if tighter is None:
            low = middle + 1
        else:
            high, best = middle, tighter
    for i, shard in zip(order, best, strict=True):
        place[i] = shard
    return place


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put all documents into ``shards`` shards of nearly equal bytes; equal texts share one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``size`` (UTF-8 bytes and ``OVERHEAD``), ``text_crc32``,
    ``shard`` and ``slot``, the gapless position in the shard from 0. Null
    texts count as empty. A group larger than a shard's fair share has a
    shard of its own, which is then larger than the others.

    Only large groups, of which a corpus can't have more than ``shards /
    FINE``, and bundles of the small ones, numbered by a hash, are packed in
    the driver. No text is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("key", "text_crc32", "size").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") > FINE * total / shards).select("key", "text_crc32", "size", "bytes")
    bundles = int(shards / FINE)
    large = stored(large, "groups").withColumn("item", F.concat_ws(":", "key", "text_crc32", "size"))
    bundle = F.pmod(F.col("key"), F.lit(bundles)).cast("string")
    mark = large.select("key", "text_crc32", "size", "item")
    rows = rows.join(F.broadcast(mark), ["key", "text_crc32", "size"], "left").withColumn("item", F.coalesce("item", bundle))
    items = sorted(tuple(r) for r in rows.groupBy("item").agg(F.sum("size")).collect())
    placed = best_fit_decreasing([size for _, size in items], shards)
    where = docs.sparkSession.createDataFrame([(item, shard) for (item, _), shard in zip(items, placed, strict=True)], "item string, shard int")
    return with_slots(rows.join(F.broadcast(where), "item").select("doc_id", "size", "text_crc32", "shard"), "shard")


def with_slots(rows: DataFrame, shard: str | Column) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    Each shard is numbered in parts, so that no task sorts a whole one, and each part starts where the one before it ends.
    """
    parts = partitions(rows)
    rows = stored(rows.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")), "placed")
    before = Window.partitionBy(shard).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, "part").count().select(shard, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(shard, "part").orderBy("doc_id"))
    numbered = rows.withColumn("within", within).join(F.broadcast(starts), [shard, "part"])
    return numbered.select(*[c for c in rows.columns if c != "part"], (F.col("start") + F.col("within") - 1).alias("slot"))
