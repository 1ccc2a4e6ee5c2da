"""Texts of a batch as one byte array, so that numpy handles every word at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# The word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2^64."""
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class TextBatch:
    """The UTF-8 bytes of some texts, each followed by a space.

    ``starts`` and ``ends`` delimit the words, and ``first[i] : first[i + 1]``
    are the words of text ``i``. ``A-Z`` are lower-cased on request. A null
    text has no words.
    """

    def __init__(self, texts: Sequence[str | None], lower: bool = True) -> None:
        raw = [(t or "").encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
        self.bytes = _LOWER[data] if lower else data
        self.offsets = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]).astype(np.int64)
        space = _IS_SPACE[data]
        turns = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = turns[::2], turns[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.zeros(len(self.starts), np.uint64)
        step = 1 << 17  # words at a time, which bounds the temporary arrays
        for at in range(0, len(out), step):
            starts, ends = self.starts[at : at + step], self.ends[at : at + step]
            sizes = ends - starts
            before = np.cumsum(sizes) - sizes
            within = np.arange(sizes.sum()) - np.repeat(before, sizes)
            data = self.bytes[within + np.repeat(starts, sizes)].astype(np.uint64) + np.uint64(1)
            out[at : at + step] = np.add.reduceat(data * powers(int(sizes.max()))[within], before)
        return mix(out)


def in_batches(texts: Sequence[str | None], max_chars: int = 1 << 20) -> Iterator[slice]:
    """Slices of ``texts`` of about ``max_chars`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
