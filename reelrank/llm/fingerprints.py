"""Document fingerprints by content-defined chunking.

A gear hash over the last 32 bytes places chunk borders where the content says
so. An insertion then moves borders near it only, and the other chunks keep
their digests. A fingerprint is the set of chunk digests with their lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import partitions

SMALLEST, NORMAL, LARGEST = 16, 48, 192
#: Below the normal size a border needs seven zero bits, above it four.
STRICT, LOOSE = np.uint32(0x7F << 25), np.uint32(0x0F << 25)
_GEAR = np.random.RandomState(11).randint(0, 1 << 32, 256, np.uint64).astype(np.uint32)
_CHUNK = np.dtype([("digest", "<u4"), ("length", "<u4")])


def chunk_ends(data: bytes) -> list[int]:
    """The end of each chunk of ``data``.

    Normalised borders: hard to reach below ``NORMAL`` bytes, easy above, which
    keeps sizes near it; a chunk has ``SMALLEST`` to ``LARGEST`` bytes, the last may be shorter.
    """
    rolled = _GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        shifted = rolled[:-width] << np.uint32(width)
        rolled = rolled.copy()
        rolled[width:] += shifted
    places = np.flatnonzero((rolled & LOOSE) == 0)
    ends, last = [], 0
    for place, strict in zip((places + 1).tolist(), ((rolled[places] & STRICT) == 0).tolist(), strict=True):
        while place - last > LARGEST:
            last += LARGEST
            ends.append(last)
        size = place - last
        if size >= NORMAL or (strict and size >= SMALLEST):
            last = place
            ends.append(last)
    while len(data) - last > LARGEST:
        last += LARGEST
        ends.append(last)
    if last < len(data):
        ends.append(len(data))
    return ends


def chunk_set(text: str | None) -> np.ndarray:
    """The distinct chunks of a text, by digest, each with the bytes that it covers in all."""
    data = (text or "").encode("utf-8", "replace")
    sizes: dict[int, int] = {}
    start = 0
    for end in chunk_ends(data):
        digest = xxhash.xxh32_intdigest(data[start:end])
        sizes[digest] = sizes.get(digest, 0) + end - start
        start = end
    return np.array(sorted(sizes.items()), _CHUNK)


def as_text(chunks: np.ndarray) -> str:
    """A fingerprint as hexadecimal text."""
    return chunks.tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), _CHUNK)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The share of ``a``'s bytes in chunks that ``b`` has too; two empty sets are alike."""
    if not len(a):
        return float(not len(b))
    _, at, _ = np.intersect1d(a["digest"], b["digest"], assume_unique=True, return_indices=True)
    return float(a["length"][at].sum() / a["length"].sum())


def end_replaced(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) in partitions where each row's successor in descending ``doc_id`` follows it.

    Ranges of ids are dealt to partitions. The first row of each range is also
    sent, marked ``borrowed``, to the end of the range before it, and that of
    the first range to the last. Only one id per range passes the driver.
    """
    ids = docs.select((-F.coalesce(F.col("doc_id"), F.lit(-(1 << 62)))).alias("order"))
    wanted = 4 * partitions(docs)
    cuts = np.unique(np.array(ids.select(F.percentile_approx("order", [i / wanted for i in range(1, wanted)], 10_000)).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def range_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, order.to_numpy(), side="right"))

    firsts = [tuple(r) for r in ids.groupBy(range_of("order").alias("range")).agg(F.min("order")).orderBy("range").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lender = np.array(sorted(before), np.int64)
    to_range = np.array([before[x] for x in sorted(before)], np.int32)

    @F.pandas_udf("array<int>")
    def ranges_of(order: pd.Series) -> pd.Series:
        values = order.to_numpy()
        own = np.searchsorted(cuts, values, side="right").tolist()
        at = np.minimum(np.searchsorted(lender, values), len(lender) - 1)
        lent = (lender[at] == values).tolist()
        return pd.Series([[a, int(to_range[b])] if c else [a] for a, b, c in zip(own, at, lent, strict=True)])

    order = -F.coalesce(F.col("doc_id"), F.lit(-(1 << 62)))
    dealt = docs.select("doc_id", "text", order.alias("order"), F.posexplode(ranges_of(order)).alias("borrowed", "range"))
    return dealt.repartition(partitions(docs), "range").sortWithinPartitions("range", "borrowed", "order")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and again with its end replaced by the next document's beginning.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, null
    texts are empty. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and how much of the text the
    edited text (``near_edited``) and the next document (``near_next``) hold.
    The next document is the one before it in ``doc_id``; the first follows
    the last. Repeated rows follow each other, rows without an id come last.
    """

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the row whose successor comes next, and its range
        for frame in frames:
            rows = []
            for doc_id, text, borrowed, part in zip(frame["doc_id"], frame["text"], frame["borrowed"], frame["range"], strict=True):
                text = text or ""
                chunks = chunk_set(text)
                if held and held[3] == part:
                    edited = end_replaced(held[1], text)
                    changed = chunk_set(edited)
                    rows.append(
                        (held[0], len(held[1]), hashlib.sha256(edited.encode()).hexdigest(), as_text(held[2]), as_text(changed))
                        + (containment(held[2], changed), containment(held[2], chunks))
                    )
                held = None if borrowed else (doc_id, text, chunks, part)
            out = pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            yield out.astype({"doc_id": "Int64"})

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_document(docs).select("doc_id", "text", "borrowed", "range").mapInPandas(describe, columns)
