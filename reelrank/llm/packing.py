"""Packing of tokenised documents into fixed-length sequences by a grouping genetic algorithm.

A solution is a set of bins. Crossover injects a parent's well-filled bins
whole, removes the bins that hold the same pieces, and best-fits the displaced
pieces. Islands evolve apart and send each other their best solutions.
"""

from __future__ import annotations

import base64
import functools
import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from reelrank.llm.storage import partitions, stored
from reelrank.llm.textbytes import in_batches

#: Byte-level split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
END_ID = 2
#: Pieces that are packed together; more gain little, as the last sequence of each block is the only one that must stay open.
BLOCK = 8_192
ISLANDS, EPOCHS, POPULATION = 2, 2, 4
#: An epoch ends after so many generations that save no sequence.
PATIENCE = 4


@functools.cache
def slow_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary in its JSON form, which lies beside the file of ranks."""
    return Tokenizer.from_file(f"{os.path.splitext(path)[0]}.json")


@functools.cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The text's token ids."""
    try:
        return tokenizer(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its split pattern gives up on very long white space, which the slower library takes
        return np.array(slow_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids)


def tokenised_pieces(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """Each document's tokens with a closing ``END_ID``, cut into pieces of ``length`` if longer.

    The first piece takes the remainder, all others are full. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` and ``ids_crc32``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in in_batches(texts):
                rows, tokens, bounds, before = [], [], [0], 0
                for doc_id, text in zip(batch.column("doc_id")[part].to_pylist(), texts[part], strict=True):
                    ids = np.append(token_ids(text or "", vocabulary), END_ID).astype("<i4")
                    start = 0
                    for piece, end in enumerate(range((len(ids) - 1) % length + 1, len(ids) + 1, length)):
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                        bounds.append(before + end)
                        start = end
                    tokens.append(ids)
                    before += len(ids)
                doc_ids, numbers, starts, lengths, checksums = zip(*rows, strict=True)
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "piece": pa.array(numbers, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(tokens))),
                    "ids_crc32": pa.array(checksums, pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


Bins = list[list[int]]


def best_fit(bins: Bins, loose: list[int], sizes: list[int], capacity: int) -> Bins:
    """Add the items ``loose``, in their order, each to the fullest bin with room, or to a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin has room r
    for number, items in enumerate(bins):
        room = capacity - sum(sizes[i] for i in items)
        by_room[room].append(number)
        open_rooms |= 1 << room
    for item in loose:
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(number)
        open_rooms |= 1 << (room - size)
    return bins


def crossover(base: Bins, donor: Bins, sizes: list[int], capacity: int, rng: random.Random) -> Bins:
    """``base`` with some of the donor's full bins injected."""
    full = [b for b in donor if sum(sizes[i] for i in b) >= 0.99 * capacity]
    injected = [list(b) for b in full if rng.random() < 0.5]
    taken = {i for b in injected for i in b}
    kept, displaced = injected, []
    for b in base:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    # The emptiest bins are dissolved too, since only their items can save a bin.
    kept.sort(key=lambda b: -sum(sizes[i] for i in b))
    for b in kept[max(0, len(kept) - 3) :]:
        displaced += b
    del kept[max(0, len(kept) - 3) :]
    return best_fit(kept, sorted(displaced, key=lambda i: -sizes[i]), sizes, capacity)


def fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def evolve(sizes: list[int], capacity: int, seed: int, guests: list[Bins]) -> Bins:
    """The best packing that an island finds, starting from best-fit orders and the ``guests``."""
    rng = random.Random(seed)
    fewest = -(-sum(sizes) // capacity)
    population = [*guests]
    while len(population) < POPULATION:
        blur = 0.0 if not population else 0.1
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + blur * rng.random()))
        population.append(best_fit([], order, sizes, capacity))
        if len(population[-1]) == fewest:
            return population[-1]
    population.sort(key=lambda b: fitness(b, sizes, capacity), reverse=True)
    idle = 0
    while idle < PATIENCE and len(population[0]) > fewest:
        before = len(population[0])
        children = [crossover(*rng.sample(population, 2), sizes, capacity, rng) for _ in range(POPULATION // 2)]
        population = sorted(population + children, key=lambda b: fitness(b, sizes, capacity), reverse=True)[:POPULATION]
        idle = 0 if len(population[0]) < before else idle + 1
    return population[0]


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which need a ``length`` from 1 to ``length``.

    Full pieces are sequences by themselves. The others are dealt evenly into
    blocks of about ``BLOCK``. The islands of each block evolve in different
    tasks and pass their best solution on after each epoch.
    """
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    open_pieces = pieces.where(F.col("length") < length)
    blocks = max(1, round(open_pieces.count() / BLOCK))
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")
    members = open_pieces.groupBy(block).agg(F.sort_array(F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "row"))).alias("members"))
    members = stored(members, "blocks")
    islands = members.select("block", F.col("members.length").alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    islands = islands.withColumns({"own": F.lit(None).cast("array<int>"), "guest": F.lit(None).cast("array<int>")})

    def epoch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples():
                sizes = row.sizes.tolist()
                guests = [_bins(places) for places in (row.own, row.guest) if places is not None]
                bins = evolve(sizes, length, row.island, guests)
                places = np.zeros(len(sizes), np.int32)
                for number, items in enumerate(bins):
                    places[items] = number
                found.append((places, len(bins)))
            yield frame[["block", "sizes", "island"]].assign(own=[p for p, _ in found], bins=[n for _, n in found])

    ring = Window.partitionBy("block").orderBy("island")
    everyone = Window.partitionBy("block")
    for _ in range(EPOCHS):
        spread = islands.repartition(partitions(islands), "block", "island")  # a given number isn't merged by size
        islands = stored(spread.mapInPandas(epoch, "block long, sizes array<int>, island int, own array<int>, bins int"), "islands")
        islands = islands.withColumn("guest", F.coalesce(F.lag("own").over(ring), F.last("own").over(everyone)))
    best = islands.groupBy("block").agg(F.min_by("own", F.struct("bins", "island")).alias("places"))
    placed = members.join(best, "block").select("block", F.explode(F.arrays_zip("members", "places")).alias("at"))
    placed = placed.select("block", F.col("at.members.row").alias("row"), F.col("at.members.length").cast("long").alias("size"), F.col("at.places").alias("place"))
    before = Window.partitionBy("block", "place").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    packed = placed.select(
        "row",
        (F.col("block") * (1 << 32) + F.col("place")).alias("sequence_id"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
    )
    alone = pieces.where(F.col("length") >= length).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    return open_pieces.join(packed, "row").unionByName(alone).drop("row")


def _bins(places: np.ndarray) -> Bins:
    bins: Bins = [[] for _ in range(int(places.max()) + 1)] if len(places) else []
    for item, place in enumerate(places.tolist()):
        bins[place].append(item)
    return bins


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = 1_024) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as the search finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text is its end token alone. ``vocabulary`` is a file of
    byte-level ranks, by default ``byte_bpe_50k.tiktoken`` in the folder that
    ``TOKENIZER_DIR`` names; its JSON form must lie beside it. Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, its token ``ids``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``. A
    sequence is the ids of its pieces by ``offset``. Repeated rows are packed
    each.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(tokenised_pieces(docs, vocabulary, length), length)
