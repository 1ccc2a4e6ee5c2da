"""Language spans of mixed-language text.

The script of a word narrows the languages that it can be in. Byte trigrams
score it in each of those, and the best path over a document's words, where
each change of language costs a penalty, labels its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.sampling import class_counts, class_sample
from reelrank.llm.textbytes import TextBatch, in_batches

BUCKETS = 1 << 16
UNKNOWN = "und"
#: First and last code points of each script. Letters outside them count as one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
_LAST_LETTER = 0x323AF
#: The script number of each code point; 0 if it isn't a letter.
_SCRIPT = np.fromiter(((len(SCRIPTS) + 1) * chr(point).isalpha() for point in range(_LAST_LETTER + 2)), np.uint8)
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _low, _high in _ranges:
        _SCRIPT[_low : _high + 1][_SCRIPT[_low : _high + 1] > 0] = _number
SPANS = "array<struct<first_word:int,last_word:int,lang:string>>"


def letter_scripts(batch: TextBatch) -> np.ndarray:
    """At the first byte of each letter its script's number, elsewhere 0."""
    data = batch.bytes
    out = np.where(data < 0x80, _SCRIPT[data], 0).astype(np.uint8)
    at = np.flatnonzero(data >= 0xC0)
    point = data[at].astype(np.int32)
    more = 1 + (point >= 0xE0) + (point >= 0xF0)
    point &= 0x3F >> more
    for step in (1, 2, 3):
        longer = more >= step
        point[longer] = point[longer] << 6 | data[at[longer] + step] & 0x3F
    out[at] = _SCRIPT[np.minimum(point, len(_SCRIPT) - 1)]
    return out


def trigram_buckets(batch: TextBatch) -> np.ndarray:
    """The bucket of the three bytes that end at each byte."""
    b = batch.bytes.astype(np.uint32)
    key = b * np.uint32(0x9E3779B1)
    key[1:] += b[:-1] * np.uint32(0x85EBCA6B)
    key[2:] += b[:-2] * np.uint32(0xC2B2AE35)
    return (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


@dataclass
class LanguageModel:
    """``weights[bucket, language]`` are log-probabilities; ``possible[script, language]`` says what a script allows."""

    languages: list[str]
    weights: np.ndarray
    possible: np.ndarray
    penalty: float = 12.0

    def label(self, texts: list[str | None], with_spans: bool) -> pd.DataFrame:
        """Main language, its share of the letters, and the spans of each text."""
        langs, shares, spans = [], [], []
        for part in in_batches(texts):
            batch = TextBatch(texts[part])
            first, n = batch.first, len(batch.offsets) - 1
            script = letter_scripts(batch)
            letters = np.zeros(0, np.int64)
            path = np.zeros(0, np.int64)
            if len(batch.starts) and self.languages:
                buckets = trigram_buckets(batch)
                scores = np.column_stack([np.add.reduceat(own[buckets], batch.starts) for own in np.ascontiguousarray(self.weights.T)])
                kind = np.maximum.reduceat(script, batch.starts)
                letters = np.add.reduceat((script > 0).astype(np.int64), batch.starts)
                scores = np.where(self.possible[kind], scores, scores.min(1, keepdims=True) - 2 * self.penalty)
                scores[kind == 0] = 0
                path = best_path(scores.astype(np.float64), first, self.penalty)
            doc = np.repeat(np.arange(n), np.diff(first))
            held = np.bincount(doc * len(self.languages) + path, letters, n * len(self.languages)).reshape(n, -1) if len(path) else np.zeros((n, 1))
            top, total = held.argmax(1), held.sum(1)
            for i in range(n):
                known = total[i] > 0
                langs.append(self.languages[top[i]] if known else UNKNOWN)
                shares.append(held[i, top[i]] / total[i] if known else 0.0)
                if with_spans:
                    own = path[first[i] : first[i + 1]] if known else path[:0]
                    cuts = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
                    spans.append([{"first_word": a, "last_word": b - 1, "lang": self.languages[own[a]]} for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        out = pd.DataFrame({"lang": pd.Series(langs, dtype=object), "share": pd.Series(shares, dtype=float)})
        return out.assign(spans=pd.Series(spans, dtype=object)) if with_spans else out


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi path of each document: the language of each word, changes costing ``penalty``.

    Words ``first[i] : first[i + 1]`` are document ``i``. Where no stretch of
    words gains half a penalty from another language than the document's best,
    no change can pay, and the path stays in that language. The other documents
    advance together, one word at a time.
    """
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    doc = np.repeat(np.arange(len(full)), sizes[full])
    best = np.add.reduceat(scores, first[full]).argmax(1)
    path = best[doc]
    gain = scores - scores[np.arange(len(scores)), path][:, None]
    # The step down between documents makes the running minimum start anew.
    steps = np.concatenate([[False], doc[1:] != doc[:-1]])
    run = np.cumsum(gain, 0)
    run -= doc[:, None] * (np.abs(run).max() * 2 + 1)
    before = np.vstack([np.zeros((1, run.shape[1])), run[:-1]])
    before[steps] = (run - gain)[steps]
    mixed = np.maximum.reduceat((run - np.minimum.accumulate(before, 0)).max(1), first[full]) > penalty / 2
    mixed = full[mixed]
    mixed = mixed[np.argsort(-sizes[mixed], kind="stable")]
    if not len(mixed):
        return path
    begin, length = first[mixed], sizes[mixed]
    active = np.searchsorted(-length, -np.arange(length[0]), side="left")  # documents longer than t words
    stay = np.ones((len(scores), scores.shape[1]), bool)
    source = np.zeros(len(scores), np.int64)
    value = scores[begin]
    for t in range(1, length[0]):
        n = active[t]
        value_t, at = value[:n], begin[:n] + t
        top = value_t.argmax(1)
        change = value_t[np.arange(n), top][:, None] - penalty
        stay[at], source[at] = value_t >= change, top
        value[:n] = np.maximum(value_t, change) + scores[at]
    state = value.argmax(1)
    for t in range(length[0] - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        path[at] = state[:n]
        if t:
            state[:n] = np.where(stay[at, state[:n]], state[:n], source[at])
    return path


def train_language_model(labelled: DataFrame, per_language: int = 1_000) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language of ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    counts = class_counts(labelled, "lang")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                texts = rows["text"].tolist()
                for part in in_batches(texts):
                    batch = TextBatch(texts[part])
                    if not len(batch.starts):
                        continue
                    seen = np.bincount(trigram_buckets(batch), minlength=BUCKETS)
                    kinds = np.bincount(np.maximum.reduceat(letter_scripts(batch), batch.starts), minlength=len(SCRIPTS) + 2)
                    both = np.concatenate([seen, kinds])
                    used = np.flatnonzero(both)
                    yield pd.DataFrame({"lang": lang, "bucket": used, "n": both[used]})

    sample = class_sample(labelled, "lang", counts, per_language).select("lang", "text")
    sums = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS) + 2, len(languages)))
    table[sums["bucket"], [languages.index(x) for x in sums["lang"]]] = sums["n"]
    seen, kinds = table[:BUCKETS] + 0.5, table[BUCKETS:]
    possible = kinds >= 0.01 * kinds.sum(0)
    possible[~possible.any(1)] = True
    return LanguageModel(languages, np.log(seen / seen.sum(0)).astype(np.float32), possible)


def language_of(model: LanguageModel, text: Column | str, with_spans: bool = True) -> Column:
    """A struct of ``lang``, ``share`` (of the letters, 0 to 1) and, on request, ``spans`` of words.

    ``lang`` is ``und`` for a null text or one without letters. Words are what
    white space separates, counted from 0.
    """

    @F.pandas_udf(f"lang string, share double{', spans ' + SPANS if with_spans else ''}")
    def label(texts: pd.Series) -> pd.DataFrame:
        return model.label(texts.tolist(), with_spans)

    return label(text)
