"""Near-duplicate documents by SetSketch registers and exact confirmation.

A document is the set of its distinct word shingles. Its sketch holds, for
each of ``REGISTERS`` hash functions, the smallest hash over the set on an
exponentially spaced scale. Equal registers are as likely as two sets are
alike, so documents that agree on a whole band of registers become candidates.
Among the candidates of a band, the registers' joint likelihood picks the pairs
worth confirming, and their full sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.storage import stored
from reelrank.llm.textbytes import TextBatch, in_batches, mix, powers
from reelrank.operators.joins import bounded_broadcast

REGISTERS = 256
#: The most pairs, as a share of those exactly at the threshold, that may have no band in common.
MISSED = 0.0003
# Scale of the registers: value k stands for minima near RATE * BASE ** -k.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 2

_SEEDS = np.random.RandomState(7).randint(1, 1 << 31, (2, REGISTERS)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
#: The most a block of candidates holds, in documents and in shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 1_000, 1_000_000
#: Up to this many ids, or places of candidates, are broadcast to pick their texts.
BROADCAST_IDS = 5_000_000
#: How far below the threshold an estimate may fall: over five standard errors.
SLACK = 0.12


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``words`` consecutive words.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    out = []
    for part in in_batches(texts):
        batch = TextBatch(texts[part])
        hashes = batch.word_hashes()
        n = max(0, len(hashes) - words + 1)
        rolled = np.zeros(n, np.uint64)
        for k, factor in enumerate(powers(words + 1)[1:]):
            rolled += hashes[k : k + n] * factor
        rolled = mix(rolled)
        for a, b in zip(batch.first[:-1], batch.first[1:], strict=True):
            if b - a >= words:
                out.append(np.unique(rolled[a : b - words + 1]))
            else:
                out.append(mix(np.dot(hashes[a:b], powers(words + 1)[1 : b - a + 1]).reshape(1)) if b > a else rolled[:0])
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each non-empty set, one row per set."""
    out = np.zeros((len(sets), REGISTERS), np.uint32)
    step = 1 << 15
    start = 0
    while start < len(sets):
        stop, size = start, 0
        while stop < len(sets) and (size == 0 or size + len(sets[stop]) <= step):
            size += len(sets[stop])
            stop += 1
        values = (np.concatenate(sets[start:stop]) >> np.uint64(32)).astype(np.uint32)
        ends = np.cumsum([len(s) for s in sets[start:stop]])
        begins = np.concatenate([[0], ends[:-1]])
        room = np.empty_like(values)
        for k in range(REGISTERS):
            np.bitwise_xor(values, _SEEDS[0, k], out=room)
            np.multiply(room, _SEEDS[1, k], out=room)
            out[start:stop, k] = np.minimum.reduceat(room, begins)
        start = stop
    share = (out + 0.5) / 2.0**32
    level = np.floor(1 - np.log(-np.log1p(-share) / RATE) / np.log(BASE))
    return np.clip(level, 0, TOP).astype(np.uint16)


def band_size(percent: int) -> int:
    """The most registers a band can have if at most ``MISSED`` of the pairs at ``percent`` similarity are to share none.

    Larger bands give fewer false candidates.
    """
    fitting = (k for k in range(REGISTERS, 1, -1) if (1 - (percent / 100) ** k) ** (REGISTERS // k) <= MISSED)
    return next(fitting, 1)


def band_keys(registers: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each band of ``size`` registers of each row; registers left over are in none."""
    count = REGISTERS // size
    bands = registers[:, : count * size].reshape(len(registers), count, size).astype(np.uint64) + np.uint64(1)
    return mix(bands @ powers(size + 1)[1:] + np.arange(count, dtype=np.uint64)).view(np.int64)


def likely_similarity(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of every pair, from equal, larger and smaller registers.

    With set sizes as shares u and v of their sum, a register of the first set
    is larger with probability near u - v * J, smaller with v - u * J, equal
    with J. The likelihood is highest on a grid of J.
    """
    n = len(registers)
    equal, larger = np.zeros((n, n), np.int32), np.zeros((n, n), np.int32)
    for column in registers.T:
        equal += column[:, None] == column[None, :]
        larger += column[:, None] > column[None, :]
    smaller = REGISTERS - equal - larger
    u = (sizes[:, None] / (sizes[:, None] + sizes[None, :])).astype(np.float32)
    best, likely = np.full((n, n), -np.inf, np.float32), np.zeros((n, n), np.float32)
    for j in np.arange(0.5, 1.0, 0.03, np.float32):
        score = equal * np.log(j) + larger * np.log(np.maximum(u - (1 - u) * j, 1e-6)) + smaller * np.log(np.maximum(1 - u - u * j, 1e-6))
        better = score > best
        best[better], likely[better] = score[better], j
    return likely


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that links of at least ``percent`` similarity lead to.

    Pairs that the registers rule out are left alone. The rest are counted
    exactly: a matrix of sets by shared shingles, times its transpose.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    likely = likely_similarity(sketches(sets), sizes) >= percent / 100 - SLACK
    np.fill_diagonal(likely, False)
    group = np.arange(len(sets))
    rows = np.flatnonzero(likely.any(1))
    if not len(rows):
        return group
    owner = np.repeat(np.arange(len(rows)), sizes[rows])
    _, column, seen = np.unique(np.concatenate([sets[i] for i in rows]), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(rows)), np.float64)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        block = np.zeros((len(rows), width), np.float32)
        block[owner[part], column[part] - at] = 1
        common += block @ block.T
    total = sizes[rows][:, None] + sizes[rows][None, :] - common
    link = (100 * common >= percent * total) & likely[np.ix_(rows, rows)]
    np.fill_diagonal(link, True)
    label = np.arange(len(rows))
    while True:
        lower = np.where(link, label[None, :], len(rows)).min(1)
        if (lower == label).all():
            break
        label = lower
    group[rows] = rows[label]
    return group


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when ``100 * common >= percent * union`` holds for
    their sets of ``words``-word shingles, and a class is what links reach.
    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the class. Null, empty and wordless texts have no shingles
    and stand alone. A repeated row is returned as often as it occurs, in the
    class of its text.

    Equal sets are merged first. Each document is then compared with the
    smallest one that it shares a band with, which joins most copies of one
    text at a cost that grows with their number only. What is left are bands
    whose documents are not all in one class yet: there, each document outside
    the band's largest class is compared with all others of the band, in blocks
    if they are too many for one task. Documents that share no band are never
    compared, however long the chains between them.

    A pair just at the threshold shares no band with a probability of at most
    ``MISSED`` (0.02 % at 80 percent, 0.004 % at 85; more only below 4
    percent), and more similar pairs more rarely. It is then linked only
    through other documents.
    """
    size = band_size(percent)
    docs = docs.select("doc_id", "text")

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for part in in_batches(texts, 1 << 22):
                sets = shingle_sets(texts[part], words)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(sketches(full), size) if full else [])
                yield pd.DataFrame(
                    {
                        "doc_id": frame["doc_id"].iloc[part],
                        "n_shingles": [len(s) for s in sets],
                        "sum_key": [int(s.sum().view(np.int64)) if len(s) else 0 for s in sets],
                        "mix_key": [int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in sets],
                        "bands": [next(keys) if len(s) else None for s in sets],
                    }
                )

    same_set = ["n_shingles", "sum_key", "mix_key"]
    described = stored(docs.mapInPandas(describe, "doc_id long, n_shingles long, sum_key long, mix_key long, bands array<long>"), "sketches")
    unique = stored(described.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "sets")
    links = _confirmed_links(docs, unique, words, percent)
    classes = unique.join(components(links), F.col("rep") == F.col("node"), "left").select(*same_set, F.coalesce("root", "rep").alias("component_id"))
    return described.drop("bands").join(classes, same_set, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _confirmed_links(docs: DataFrame, unique: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar documents that share a band."""
    banded = unique.select(F.col("rep").alias("doc_id"), "n_shingles", F.explode("bands").alias("band"))
    bands = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    banded = stored(banded.join(bands, "band").drop("last"), "bands")

    def link_to_first(ids: np.ndarray, roots: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        first = sets[int(np.flatnonzero(ids == roots)[0])]
        common = np.array([np.isin(s, first, assume_unique=True).sum() for s in sets])
        total = np.array([len(s) for s in sets]) + len(first) - common
        return np.where(100 * common >= percent * total, roots, ids)

    def link_all(ids: np.ndarray, roots: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
        return ids[linked_groups(sets, percent)]

    near = stored(_compared(docs, _beside_first(banded), words, link_to_first), "near")
    return near.union(_compared(docs, _across_classes(banded, components(near)), words, link_all))


def _blocks(docs: Column, shingles: Column) -> Column:
    """Into how many blocks so many documents with so many shingles are dealt."""
    return F.ceil(F.greatest(docs / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")


def _beside_first(banded: DataFrame) -> DataFrame:
    """Places that bring each document together with the smallest one of all its bands."""
    nearest = banded.groupBy("doc_id", "n_shingles").agg(F.min("first").alias("root")).where("doc_id != root")
    groups = nearest.groupBy("root").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    others = nearest.join(groups, "root").select("doc_id", "root", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("low"))
    firsts = groups.select(F.col("root").alias("doc_id"), "root", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("low"))
    return others.union(firsts).withColumn("high", F.lit(0))


def _across_classes(banded: DataFrame, classes: DataFrame) -> DataFrame:
    """Places that bring together all documents of one band that are in different classes.

    Bands with the same documents count once. The documents outside a band's
    largest class are dealt into rows, all its documents into columns, and each
    row meets each column.
    """
    labelled = stored(
        banded.join(classes, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n_shingles", "band", F.coalesce("root", "doc_id").alias("label")),
        "labelled",
    )
    parts = labelled.groupBy("band", "label").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    )
    mixed = (
        parts.groupBy("band")
        .agg(
            F.max(F.struct("docs", "label", "shingles")).alias("largest"),
            F.sum("docs").alias("docs"),
            F.sum("shingles").alias("shingles"),
            F.bit_xor("members").alias("members"),
        )
        .where("docs > largest.docs")
    )
    rows = _blocks(F.col("docs") - F.col("largest.docs"), F.col("shingles") - F.col("largest.shingles"))
    sized = mixed.select("members", "docs", F.struct("band", F.col("largest.label").alias("main"), rows.alias("rows"), _blocks(F.col("docs"), F.col("shingles")).alias("columns")).alias("one"))
    chosen = sized.groupBy("members", "docs").agg(F.min("one").alias("one")).select("one.*")
    own = "pmod(xxhash64(doc_id, 1), rows)", "pmod(xxhash64(doc_id), columns)"
    down = f"transform(sequence(0, rows - 1), i -> struct(i as low, int({own[1]}) as high))"
    along = f"transform(sequence(0, columns - 1), i -> struct(int({own[0]}) as low, i as high))"
    places = F.explode(F.expr(f"if(label = main, {down}, array_union({down}, {along}))"))
    return labelled.join(chosen, "band").select("doc_id", F.col("band").alias("root"), places.alias("place")).select("doc_id", "root", "place.*")


def _compared(
    docs: DataFrame, placed: DataFrame, words: int, link: Callable[[np.ndarray, np.ndarray, list[np.ndarray]], np.ndarray]
) -> DataFrame:
    """Links ``a``, ``b`` that ``link`` finds among the documents of each place.

    ``placed`` holds ``doc_id`` and a place: ``root``, ``low`` and ``high``. A
    text is hashed once for all its places. ``link`` takes a place's ids, roots
    and shingle sets and returns the id that each is linked to, or its own.
    """
    placed = stored(placed, "places")
    places = placed.groupBy("doc_id").agg(F.collect_list(F.struct("root", "low", "high")).alias("places"))
    if placed.count() <= BROADCAST_IDS:
        places = F.broadcast(places)
    texts = docs.join(places, "doc_id").dropDuplicates(["doc_id"])

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = shingle_sets(frame["text"].tolist(), words)
            yield frame[["doc_id", "places"]].assign(shingles=[s.tobytes() for s in sets])

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        return pd.DataFrame({"a": link(ids, frame["root"].to_numpy(), sets), "b": ids})

    hashes = texts.mapInPandas(hashed, "doc_id long, places array<struct<root: long, low: int, high: int>>, shingles binary")
    spread = hashes.select("doc_id", "shingles", F.explode("places").alias("place")).select("doc_id", "shingles", "place.*")
    return spread.groupBy("root", "low", "high").applyInPandas(linked, "a long, b long").where("a != b")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest ``doc_id``.

    All columns of ``docs`` are returned. Of repeated rows with that ``doc_id``
    one stays; a row without a ``doc_id`` can't be told apart and stays.
    """
    classes = near_duplicate_classes(docs, words, percent)
    counted = classes.where("doc_id is not null").groupBy("doc_id", "component_id").count().where("doc_id != component_id or count > 1")
    special = stored(counted.select("doc_id", F.expr("doc_id = component_id").alias("first")), "duplicates")
    single = docs.join(bounded_broadcast(special, BROADCAST_IDS), "doc_id", "left_anti")
    repeated = docs.join(bounded_broadcast(special.where("first"), BROADCAST_IDS), "doc_id", "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id"]))
