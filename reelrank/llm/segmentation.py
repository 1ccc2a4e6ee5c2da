"""N-best segmentation of text into the pieces of a SentencePiece vocabulary.

The forward Viterbi scores of a piece lattice are exact heuristics for an A*
search from its end, which therefore yields segmentations from best to worst.
"""

from __future__ import annotations

import functools
import heapq
import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator, Set
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.textbytes import in_batches, powers

SPACE = "▁"
#: Runs of spaces with the letters or the other signs after them, and with all of a word after them.
_RUNS = re.compile(f"{SPACE}*(?:[^\\W\\d_¹²³]+|(?:[^\\w{SPACE}]|[\\d_¹²³])+)|{SPACE}+")
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Stands for a SPACE sign in the text itself; no valid text holds it.
_LITERAL = "\udc81"
#: Units whose lattice a Python process remembers.
REMEMBERED = 600_000

#: Texts of about this many characters are segmented at a time.
TEXTS_TOGETHER = 1 << 21
#: Units up to this many characters are segmented together.
TOGETHER = 24
_POWERS = powers(TOGETHER + 1)
_SHIFT = np.uint64(42)

Segmentation = tuple[float, tuple[int, ...]]
Edge = tuple[int, int, float, tuple[int, ...]]


class Pieces:
    """A vocabulary with log-probabilities.

    Scores that are merge ranks become log-probabilities by Zipf's law: the
    piece of rank r is taken to be as frequent as 1 / r. Characters without a
    piece are spelt in bytes, each less likely than any piece.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranked = all(model.get_score(i) == int(model.get_score(i)) for i in plain)
        self.score = {self.names[i]: (-math.log(2 - model.get_score(i)) if ranked else model.get_score(i), (i,)) for i in plain}
        self.begun = {name[:k]: None for name in self.score for k in range(1, len(name))} | self.score
        # Units that no piece reaches over, the shorter ones if the vocabulary allows.
        self.unit = _RUNS if all(map(_RUNS.fullmatch, self.score)) else _WORDS
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.spelling = [b"" if model.is_control(i) else self.names[i].replace(SPACE, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.spelling[i] = bytes([value])
        self.rare = min(s for s, _ in self.score.values()) - 5
        names = list(self.score)
        prefixes = [_prefix_hashes(np.array([list(map(ord, name))], np.uint32).T)[1:, 0] for name in names]
        keys = np.array([own[-1] for own in prefixes])
        order = np.argsort(keys)
        self.longest = min(TOGETHER, max(map(len, names)))
        self.hashes = keys[order]
        self.hash_scores = np.array([self.score[x][0] for x in names])[order]
        self.hash_ids = np.array([self.score[x][1][0] for x in names], np.int32)[order]
        # Bit 0: a piece may begin so; bit 1: it may be a piece.
        self.filter = np.zeros(1 << 22, np.uint8)
        self.filter[np.concatenate(prefixes) >> _SHIFT] = 1
        self.filter[keys >> _SHIFT] = 3
        self.known: dict[str, tuple[float, tuple[int, ...], float]] = {}
        self.chosen: dict[tuple[str, int], list[Segmentation]] = {}

    def edges(self, unit: str) -> list[Edge]:
        """The lattice of a unit: from, to, score and ids of each piece, by where it begins."""
        begun, size, found = self.begun, len(unit), []
        for a in range(size):
            single = True
            for b in range(a + 1, size + 1):
                piece = begun.get(unit[a:b], False)
                if piece:
                    found.append((a, b, *piece))
                    single = single and b > a + 1
                elif piece is False:
                    break
            if single:
                spelt = (SPACE if unit[a] == _LITERAL else unit[a]).encode()
                found.append((a, a + 1, self.rare * len(spelt), tuple(self.bytes[x] for x in spelt)))
        return found

    def best(self, unit: str) -> tuple[float, tuple[int, ...], float]:
        """Score and ids of the best segmentation, and how much less the second scores.

        The second differs from the best in one piece at least, so it is the
        best path through any piece that the best one lacks.
        """
        edges = self.edges(unit)
        forward, back = _forward(edges, len(unit))
        path, at = [], len(unit)
        while at:
            path.append(back[at])
            at = back[at][0]
        used = set(path)
        onward = [-math.inf] * len(unit) + [0.0]
        second = -math.inf
        for edge in reversed(edges):
            a, b, s, _ = edge
            s += onward[b]
            if s > onward[a]:
                onward[a] = s
            if forward[a] + s > second and edge not in used:
                second = forward[a] + s
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = self.known[unit] = forward[-1], tuple(i for edge in reversed(path) for i in edge[3]), forward[-1] - second
        return found

    def learn(self, units: Set[str]) -> None:
        """Remember ``best`` of many units, computed together for units of equal length."""
        units = [unit for unit in units if unit not in self.known]
        if len(self.known) + len(units) > REMEMBERED:
            self.known.clear()
        by_size: dict[int, list[str]] = {}
        for unit in units:
            if len(unit) <= TOGETHER:
                by_size.setdefault(len(unit), []).append(unit)
        for size, same in by_size.items():
            for at in range(0, len(same), 1 << 14):
                self._learn_equal(same[at : at + (1 << 14)], size)

    def _learn_equal(self, units: list[str], size: int) -> None:
        n, rows = len(units), np.arange(len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), "<u4").reshape(n, size).T
        hashes = _prefix_hashes(codes)
        spelt = self.rare * (1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))
        forward, back = np.full((size + 1, n), -np.inf), np.zeros((size + 1, n), np.int64)
        into = np.full((size + 1, n), -1, np.int32)  # the piece that ends the best way to each place
        forward[0] = 0
        edges = []
        for a in range(size):
            alive = rows
            for b in range(a + 1, min(size, a + self.longest) + 1):
                key = hashes[b, alive] - hashes[a, alive] * _POWERS[b - a]
                kind = self.filter[key >> _SHIFT]
                maybe = np.flatnonzero(kind == 3)
                at = np.minimum(np.searchsorted(self.hashes, key[maybe]), len(self.hashes) - 1)
                hit = self.hashes[at] == key[maybe]
                own, score, ids = alive[maybe[hit]], self.hash_scores[at[hit]], self.hash_ids[at[hit]]
                if b == a + 1:  # characters without a piece are spelt
                    score_of, id_of = spelt[a].astype(float), np.full(n, -1, np.int32)
                    score_of[own], id_of[own] = score, ids
                    own, score, ids = rows, score_of, id_of
                through = forward[a, own] + score
                better = through > forward[b, own]
                best = own[better]
                forward[b, best], back[b, best], into[b, best] = through[better], a, ids[better]
                edges.append((a, b, own, score))
                alive = alive[kind > 0]
                if not len(alive):
                    break
        passed = np.zeros((size + 1, n), bool)
        path, at = np.full((size, n), -2, np.int32), np.full(n, size)
        for step in range(size - 1, -1, -1):
            on = rows[at > 0]
            if not len(on):
                break
            place = at[on]
            passed[place, on] = True
            path[step, on] = into[place, on]
            at[on] = back[place, on]
        onward, second = np.full((size + 1, n), -np.inf), np.full(n, -np.inf)
        onward[size] = 0
        for a, b, own, score in reversed(edges):
            rest = score + onward[b, own]
            onward[a, own] = np.maximum(onward[a, own], rest)
            used = passed[b, own] & (back[b, own] == a)
            second[own] = np.maximum(second[own], np.where(used, -np.inf, forward[a, own] + rest))
        plain = ~(path == -1).any(0)  # the others spell a character in bytes
        steps = (path >= 0).sum(0).tolist()
        found = zip(units, plain.tolist(), forward[size].tolist(), path.T.tolist(), steps, (forward[size] - second).tolist(), strict=True)
        self.known.update((unit, (score, tuple(own[size - k :]), gap)) for unit, simple, score, own, k, gap in found if simple)

    def n_best(self, unit: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a unit, best first."""
        edges = self.edges(unit)
        forward, _ = _forward(edges, len(unit))
        into: list[list] = [[] for _ in range(len(unit) + 1)]
        for edge in edges:
            into[edge[1]].append(edge)
        found, queue, pushed = [], [(-forward[-1], 0, len(unit), 0.0, None)], 0
        visits = [0] * (len(unit) + 1)  # no place is on more than n of the n best ways to it
        while queue and len(found) < n:
            _, _, at, behind, path = heapq.heappop(queue)
            visits[at] += 1
            if visits[at] > n:
                continue
            if not at:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for a, _, s, own in into[at]:
                pushed -= 1  # among equals the latest goes first, which leads straight to the start
                heapq.heappush(queue, (-round(forward[a] + s + behind, 9), pushed, a, behind + s, (own, path)))
        return found

    def units(self, text: str) -> list[str]:
        """The parts of a text that can be segmented apart."""
        return self.unit.findall(SPACE + text.replace(SPACE, _LITERAL).replace(" ", SPACE))

    def segment(self, text: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a whole text, best first."""
        return [(score, tuple(ids.tolist())) for score, ids in next(self.encode([self.units(text)], n))]

    def encode(self, texts: list[list[str]], n: int) -> Iterator[list[tuple[float, np.ndarray]]]:
        """The ``n`` best segmentations of each text, best first; a text is given by its units.

        A text's units are independent. Among the ``n`` best only the ``n - 1``
        units whose second choice costs least can differ from the best. Each
        distinct unit is looked up once, and numbers stand for it from there.
        """
        distinct = dict.fromkeys(chain.from_iterable(texts))
        self.learn(distinct.keys())
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        units = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        known = [self.known.get(unit) or self.best(unit) for unit in distinct]
        unit_scores, unit_ids, unit_costs = zip(*known, strict=True) if known else ((), (), ())
        scores, costs = np.array(unit_scores), np.array(unit_costs)
        sizes = np.fromiter(map(len, unit_ids), np.int64, len(known))
        pieces = np.fromiter(chain.from_iterable(unit_ids), np.int32, int(sizes.sum()))
        first = np.cumsum(sizes) - sizes
        end = 0
        for text in texts:
            own = units[end : end + len(text)]
            end += len(text)
            size = sizes[own]
            starts = np.cumsum(size) - size
            best = pieces[np.repeat(first[own] - starts, size) + np.arange(size.sum())]
            combined: list[tuple[float, dict[int, tuple[int, ...]]]] = [(float(scores[own].sum()), {})]
            cost = costs[own]
            for i in np.argsort(cost, kind="stable")[: n - 1].tolist():
                if cost[i] < math.inf:
                    choices = self.choices(text[i], n)
                    joined = [(t + s - choices[0][0], {**changed, i: ids} if k else changed) for t, changed in combined for k, (s, ids) in enumerate(choices)]
                    combined = heapq.nlargest(n, joined, key=itemgetter(0))
            found = []
            for score, changed in combined:
                parts, at = [], 0
                for i in sorted(changed):
                    parts += [best[at : starts[i]], np.array(changed[i], np.int32)]
                    at = starts[i] + size[i]
                found.append((score, np.concatenate([*parts, best[at:]])))
            yield found

    def choices(self, unit: str, n: int) -> list[Segmentation]:
        """``n_best``, remembered: common units are often those that cost least to change."""
        found = self.chosen.get((unit, n))
        if found is None:
            if len(self.chosen) >= REMEMBERED // 10:
                self.chosen.clear()
            found = self.chosen[unit, n] = self.n_best(unit, n)
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids stand for, without the space that begins every encoded text.

        Bytes that form no character, as where ids were cut off, become U+FFFD.
        """
        return b"".join(map(self.spelling.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the first 0, 1, 2 ... characters of each column."""
    out = np.zeros((len(codes) + 1, codes.shape[1]), np.uint64)
    for k, row in enumerate(codes):
        out[k + 1] = out[k] * _POWERS[1] + row + np.uint64(1)
    return out


def _forward(edges: list, size: int) -> tuple[list[float], list]:
    """The best score up to each place of a lattice, and the edge it came by."""
    scores, back = [0.0] + [-math.inf] * size, [None] * (size + 1)
    for edge in edges:
        score = scores[edge[0]] + edge[2]
        if score > scores[edge[1]]:
            scores[edge[1]], back[edge[1]] = score, edge
    return scores, back


@functools.cache
def pieces(path: str) -> Pieces:
    return Pieces(path)


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segment_documents(docs: DataFrame, vocabulary: str | None = None, n: int = 4) -> DataFrame:
    """The ``n`` best segmentations of every text, best first.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null
    text is empty. ``vocabulary`` is a SentencePiece model file, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names. Returns
    ``doc_id``, the ``segmentations`` found, each with its ``score`` and piece
    ``ids``, and of the best one ``n_pieces``, ``ids_crc32`` (little-endian
    unsigned 32-bit ids) and whether it decodes to the text (``round_trip``).
    Short texts may have fewer than ``n``.
    """
    vocabulary = _vocabulary(vocabulary)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = pieces(vocabulary)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for part in in_batches(texts, TEXTS_TOGETHER):
                units = [lattice.units(text) for text in texts[part]]
                rows, counts, scores, every = [], [0], [], []
                for text, found in zip(texts[part], lattice.encode(units, n), strict=True):
                    for score, ids in found:
                        scores.append(score)
                        every.append(ids)
                    counts.append(len(scores))
                    best = found[0][1]
                    rows.append((len(best), zlib.crc32(best), lattice.decode(best.tolist()) == text))
                sizes = np.cumsum([0, *map(len, every)])
                ids = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(every)))
                segmentations = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), ids], ["score", "ids"])
                columns = {
                    "doc_id": batch.column("doc_id")[part],
                    "segmentations": pa.ListArray.from_arrays(pa.array(counts, pa.int32()), segmentations),
                }
                columns |= dict(zip(("n_pieces", "ids_crc32", "round_trip"), map(pa.array, zip(*rows, strict=True)), strict=True))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, segmentations array<struct<score: double, ids: array<int>>>, n_pieces long, ids_crc32 long, round_trip boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segment, schema)


def decode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The text of every document that is given by its piece ids.

    ``docs`` needs ``doc_id`` and ``ids``; other columns are ignored, and null
    ids give a null text. ``vocabulary`` is as in ``segment_documents``.
    Returns ``doc_id`` and ``text``. An id outside the vocabulary is an error.
    """
    vocabulary = _vocabulary(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = pieces(vocabulary)
        for batch in batches:
            texts = []
            for ids in batch.column("ids").to_pylist():
                if ids and not 0 <= min(ids) <= max(ids) < len(lattice.spelling):
                    raise ValueError(f"piece ids must be from 0 to {len(lattice.spelling) - 1}, found {min(ids)} to {max(ids)}")
                texts.append(None if ids is None else lattice.decode(ids))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return docs.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decode, "doc_id long, text string")
