"""Toxicity by a weighted lexicon.

Texts are folded first, so that look-alike letters of other scripts, and digits
or signs that stand for letters, don't hide a word. An Aho-Corasick automaton then
finds every lexicon entry in one pass. Entries inside an exception phrase
don't count, and the weights found are related to the text's length.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.near_duplicates import shingle_sets
from reelrank.llm.sampling import class_counts, labelled_sample
from reelrank.llm.storage import stored

#: Letters of other scripts, digits and signs, each above the letter it stands for.
LOOKALIKES = str.maketrans(
    "авекмнорстухіѕјαεικνορτυχ0134578@$",
    "abekmhopctyxisjaeikvoptuxoieastbas",
)
#: Phrases whose words are harmless together.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser", "class clown")
_INVISIBLE = re.compile("[\\u00ad\\u0300-\\u036f\\u200b-\\u200f\\u2060\\ufeff]+")
_WORD = re.compile(r"[^\W\d_]+")
STEM = (4, 8)
#: An entry's toxic documents must be less likely by chance than e to this negative power.
EVIDENCE = 5


class _Folding(dict):
    """Maps a code point to its usual lower-case letter, one to one. Accents stay, as they tell words apart."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKC", chr(code).lower())[:1] or chr(code)
        self[code] = plain.translate(LOOKALIKES)
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> tuple[str, str]:
    """The text without invisible characters, and its folded form of the same length."""
    seen = text if text.isascii() else _INVISIBLE.sub("", unicodedata.normalize("NFC", text))
    return seen, seen.translate(_FOLDING)


@dataclass
class ToxicityModel:
    """``lexicon`` maps a folded word, or a stem with ``*``, to its weight; ``curve`` are the logistic coefficients."""

    lexicon: dict[str, float]
    curve: tuple[float, float, float]
    exceptions: tuple[str, ...] = EXCEPTIONS

    def __post_init__(self) -> None:
        self._automaton = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_automaton": None}

    def weigh(self, text: str | None) -> tuple[float, float]:
        """The summed weight of the entries in a text, and that weight per hundred words."""
        if not text or not (self.lexicon or self.exceptions):
            return 0.0, 0.0
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            entries = {k.rstrip("*"): (len(k.rstrip("*")), k.endswith("*"), w) for k, w in self.lexicon.items()}
            for phrase in self.exceptions:
                entries[fold(phrase)[1]] = (len(phrase), False, None)
            for entry, value in entries.items():
                self._automaton.add_word(entry, value)
            self._automaton.make_automaton()
        seen, folded = fold(text)
        found, excused = [], []
        for last, (size, stem, weight) in self._automaton.iter(folded):
            start, end = last - size + 1, last + 1
            if (start and seen[start - 1].isalnum()) or (not stem and end < len(seen) and seen[end].isalnum()):
                continue
            (excused if weight is None else found).append((start, end, weight))
        total = sum(w for a, b, w in found if not any(x <= a and b <= y for x, y, _ in excused))
        return total, 100 * total / (100 + seen.count(" "))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        weights = np.array([self.weigh(t) for t in texts], float).reshape(-1, 2)
        return 1 / (1 + np.exp(-np.clip(_curve_inputs(weights) @ np.array(self.curve), -30, 30)))


def _curve_inputs(weights: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(weights)), np.log1p(weights)])


def without_copies(sample: DataFrame) -> DataFrame:
    """``sample`` with one document of nearly each group of copies, told by the least hash of its five-word shingles.

    Otherwise the harmless words of a toxic document that was copied often would enter the lexicon.
    """

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(key=[int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_sets(frame["text"].tolist(), 5)])

    return sample.mapInPandas(keyed, "doc_id long, text string, label int, key long").dropDuplicates(["label", "key"]).drop("key")


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 4_000, entries: int = 5_000) -> ToxicityModel:
    """Learn the lexicon and the score's curve from ``labels`` (``doc_id``, ``toxic``).

    About ``per_class`` documents of each class are read. The lexicon holds at
    most ``entries`` words and word stems, each in three toxic documents at
    least and far likelier there. A stem needs three different endings. Copies
    count once.
    """
    sample, totals = labelled_sample(docs, labels, "toxic", per_class)
    sample = stored(without_copies(sample), "toxicity-sample")
    sampled = class_counts(sample, "label")
    if not sampled.get(1) or not sampled.get(0):
        return ToxicityModel({}, (3.0 if sampled.get(1) else -3.0, 0.0, 0.0))

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(frame["text"], frame["label"], strict=True):
                seen[label].update(set(_WORD.findall(fold(text or "")[1])))
            both = list(seen[0].keys() | seen[1].keys())
            if both:
                yield pd.DataFrame({"word": both, "toxic": [seen[1][w] for w in both], "clean": [seen[0][w] for w in both]})

    counted = sample.mapInPandas(words, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sizes = F.filter(F.sequence(F.lit(STEM[0]), F.lit(STEM[1])), lambda n: n < F.length("word"))
    stems = (
        counted.select(F.explode(F.transform(sizes, lambda n: F.substring("word", F.lit(1), n))).alias("stem"), "toxic", "clean")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_if(F.col("toxic") > 0).alias("endings"))
        .where("endings >= 3")
        .select(F.concat("stem", F.lit("*")).alias("word"), "toxic", "clean")
    )
    odds = F.log((F.col("toxic") + 0.5) / sampled[1]) - F.log((F.col("clean") + 0.5) / sampled[0])
    chance = F.lit(sampled[1] / (sampled[0] + sampled[1]))
    evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean")) / chance)
    strong = counted.unionByName(stems).withColumn("weight", odds).where("toxic >= 3 and weight > 2.5 and toxic > 8 * clean").where(evidence > EVIDENCE)
    lexicon: dict[str, float] = {}
    for row in strong.orderBy(F.desc("toxic"), "word").limit(entries).toPandas().sort_values("word", key=lambda w: w.str.len()).itertuples():
        word = row.word.rstrip("*")
        if not any(word[:n] + "*" in lexicon for n in range(STEM[0], len(word) + 1)):
            lexicon[row.word] = float(row.weight)

    model = ToxicityModel(lexicon, (0.0, 0.0, 0.0))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            pairs = [model.weigh(t) for t in frame["text"]]
            yield pd.DataFrame(pairs, columns=["total", "rate"]).assign(label=frame["label"].to_numpy())

    found = sample.mapInPandas(weigh, "total double, rate double, label int").toPandas()
    share = found["label"].map({k: totals[k] / max(1, n) for k, n in found["label"].value_counts().items()}).to_numpy()
    model.curve = tuple(_logistic(_curve_inputs(found[["total", "rate"]].to_numpy()), found["label"].to_numpy(), share / share.mean()))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Coefficients of a lightly regularised logistic regression, by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta -= np.linalg.solve(curve, slope)
    return beta


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the score of a text without entries."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)
