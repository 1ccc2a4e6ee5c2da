"""Document quality by attention-based multiple-instance learning.

Every passage of a document is encoded. Gated attention, learned from document
labels alone, weighs the passages, and the weighted mean is classified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.sampling import labelled_sample
from reelrank.llm.textbytes import TextBatch, in_batches

PASSAGE_WORDS = 128
FEATURES = 256 + 3


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One row for each passage of up to ``PASSAGE_WORDS`` words, and where each text's rows begin.

    A row holds the root of each byte's share, the share of distinct words, the
    mean word length and the passage's length. A text without words has one row of zeros.
    """
    batch = TextBatch(texts, lower=False)
    words = np.diff(batch.first)
    rows = np.maximum(1, -(-words // PASSAGE_WORDS))
    begins = np.cumsum(rows) - rows
    out = np.zeros((rows.sum(), FEATURES), np.float32)
    if len(batch.starts):
        within = np.arange(len(batch.starts)) - np.repeat(batch.first[:-1], words)
        passage = np.repeat(begins, words) + within // PASSAGE_WORDS
        spans = np.diff(np.append(batch.starts, len(batch.bytes)))
        owner = np.repeat(passage, spans)
        seen = np.bincount(owner * 256 + batch.bytes[batch.starts[0] :], minlength=len(out) * 256).reshape(-1, 256)
        out[:, :256] = np.sqrt(seen / np.maximum(1, seen.sum(1, keepdims=True)))
        count = np.maximum(1, np.bincount(passage, minlength=len(out)))
        key = (passage.astype(np.uint64) << np.uint64(40)) | (batch.word_hashes() >> np.uint64(24))
        distinct = np.bincount((np.unique(key) >> np.uint64(40)).astype(np.int64), minlength=len(out))
        length = np.bincount(passage, batch.ends - batch.starts, len(out))
        out[:, 256:] = np.column_stack([distinct / count, np.log1p(length / count) / 4, np.log1p(count) / 5])
    return out, begins


@dataclass
class AttentionModel:
    """``encode`` and ``gate`` are weight matrices, ``attend`` and ``judge`` vectors; ``shift`` restores the classes' true odds."""

    encode: np.ndarray
    gate_tanh: np.ndarray
    gate_sigmoid: np.ndarray
    attend: np.ndarray
    judge: np.ndarray
    shift: float = 0.0

    def forward(self, x: np.ndarray, begins: np.ndarray) -> dict[str, np.ndarray]:
        h = np.tanh(_with_one(x) @ self.encode)
        t, s = np.tanh(h @ self.gate_tanh), _sigmoid(h @ self.gate_sigmoid)
        sizes = np.diff(np.append(begins, len(x)))
        raw = (t * s) @ self.attend
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, begins), sizes))
        a = raw / np.repeat(np.add.reduceat(raw, begins), sizes)
        z = np.add.reduceat(a[:, None] * h, begins)
        return {"h": h, "t": t, "s": s, "a": a, "z": z, "sizes": sizes, "p": _sigmoid(_with_one(z) @ self.judge + self.shift)}

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is of good quality."""
        return np.concatenate([np.zeros(0), *(self.forward(*passage_features(texts[part]))["p"] for part in in_batches(texts))])

    def attention(self, text: str | None) -> np.ndarray:
        """The weight of each passage of a text."""
        return self.forward(*passage_features([text]))["a"]


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_attention(x: np.ndarray, begins: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 300, rate: float = 0.01) -> AttentionModel:
    """Fit by Adam on all passages ``x`` of the documents that start at ``begins``."""
    rng = np.random.RandomState(3)
    names = ["encode", "gate_tanh", "gate_sigmoid", "attend", "judge"]
    shapes = [(x.shape[1] + 1, hidden), (hidden, hidden), (hidden, hidden), (hidden,), (hidden + 1,)]
    model = AttentionModel(*(rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for s in shapes))
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    mean, square = [np.zeros(s, np.float32) for s in shapes], [np.zeros(s, np.float32) for s in shapes]
    for step in range(1, steps + 1):
        f = model.forward(x, begins)
        h, t, s, a = f["h"], f["t"], f["s"], f["a"]
        error = (weight * (f["p"] - y)).astype(np.float32)
        to_z = np.repeat(error[:, None] * model.judge[:-1], f["sizes"], 0)
        to_a = (to_z * h).sum(1)
        to_raw = a * (to_a - np.repeat(np.add.reduceat(a * to_a, begins), f["sizes"]))
        to_t = to_raw[:, None] * model.attend * s * (1 - t * t)
        to_s = to_raw[:, None] * model.attend * t * s * (1 - s)
        to_h = (a[:, None] * to_z + to_t @ model.gate_tanh.T + to_s @ model.gate_sigmoid.T) * (1 - h * h)
        slopes = [_with_one(x).T @ to_h, h.T @ to_t, h.T @ to_s, (t * s).T @ to_raw, _with_one(f["z"]).T @ error]
        for k, name in enumerate(names):
            slope = slopes[k] + 1e-5 * getattr(model, name)
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            change = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
            setattr(model, name, (getattr(model, name) - change).astype(np.float32))
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 2_000) -> AttentionModel:
    """Learn from ``labels`` (``doc_id``, ``quality``), on about ``per_class`` documents of each class.

    With one class only, every document gets a score near it; without labels, near one half.
    """
    sample, totals = labelled_sample(docs, labels, "quality", per_class)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [passage_features([t])[0].astype(np.float16).tobytes() for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "rows": rows})

    found = sample.mapInPandas(encode, "doc_id long, label int, rows binary").toPandas().sort_values("doc_id")
    y = found["label"].to_numpy()
    if len(set(y)) < 2:
        model = fit_attention(np.zeros((1, FEATURES), np.float32), np.zeros(1, np.int64), np.ones(1), steps=0)
        model.judge[:] = 0
        model.shift = float(y.mean() * 8 - 4) if len(y) else 0.0
        return model
    passages = [np.frombuffer(r, np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found["rows"]]
    begins = np.cumsum([0] + [len(p) for p in passages])[:-1]
    model = fit_attention(np.concatenate(passages), begins, y)
    model.shift = float(np.log(totals[1] / totals[0]))
    return model


def quality_score(model: AttentionModel, text: Column | str) -> Column:
    """Probability from 0 to 1 that a text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)
