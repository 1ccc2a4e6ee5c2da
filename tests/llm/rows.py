"""Small made-up documents, with the odd rows that every operator must take."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, label string, score double, row long, block long, root long"

WORDS = {
    "en": "the river ran under a stone bridge while people watched boats and talked about winter weather".split(),
    "de": "der fluss lief unter einer steinernen brücke während leute über schlechtes wetter sprachen und warteten".split(),
    "ru": "река текла под каменным мостом пока люди смотрели на лодки и говорили о зимней погоде".split(),
}


def prose(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


#: Null, empty, blank, wordless and very long texts, a repeated text, and signs beyond the basic plane.
ODD_TEXTS = [None, "", "   \n", "12 34 !?", "x" * 200_000, "a b " * 30_000, "same text here", "same text here", "naïve ▁ 😀\u200b text", "<|endoftext|> tail"]


def documents(spark, texts, first=1):
    """Documents with these texts, ids from ``first``, and further columns whose names operators may use themselves."""
    rows = [(first + i, t, None if t is None else "en", "s", None, "x", 0.5, 7, 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)
