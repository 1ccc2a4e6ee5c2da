"""Filter interaction audit: what each filter removes, in every order of filters.

Spark counts the documents of each part by the set of filters that they fail,
which leaves 32 numbers a part however many documents it has. As a tensor with
one axis per filter (0 passes, 1 fails), these hold the answer to every order:
a step's counts are contractions that select passing, failing or all documents
along each axis.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored

FILTERS = "ABCDE"
PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at nothing else.

    A: under 50 words; B: under 65 % distinct words; C: over 5 % capitals;
    D: a character of markup or code.
    """
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each ``part`` by the filters they fail: ``cells`` of ``fails``, ``n``, ``good`` and ``toxic``.

    ``fails`` has one bit per filter, A the highest. E fails a document whose
    text a smaller ``doc_id`` has too. The text itself never leaves the scan.
    """
    text = F.coalesce("text", F.lit(""))
    fails = sum((F.when(failed, 16 >> i).otherwise(0) for i, failed in enumerate(text_failures(text).values())), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("copy"), fails.alias("others"))
    judged = stored(judged, "judged")
    # Joined on both columns, the first of many copies meets one row, not all of them.
    firsts = judged.groupBy(F.col("copy").alias("text_of")).agg(F.min("doc_id").alias("first"))
    is_first = (F.col("copy") == F.col("text_of")) & F.col("doc_id").eqNullSafe(F.col("first"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    full = judged.join(firsts, is_first, "left").join(known, "doc_id", "left")
    cells = full.groupBy("part", (F.col("others") + F.when(F.col("text_of").isNotNull(), 0).otherwise(1)).alias("fails")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")
    )
    return cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))


def step_counts(tensor: np.ndarray) -> Iterator[tuple[str, int, np.ndarray]]:
    """For each order of filters and each step (from 1), the ``COUNTS`` of every part.

    ``tensor`` has the axes part, measure (all, good, toxic), and one per filter.
    """

    @cache
    def select(passing: frozenset[str], failing: str, rest: str = "all") -> np.ndarray:
        others = PASS if rest == "pass" else ALL
        chosen = [PASS if f in passing else FAIL if f == failing else others for f in FILTERS]
        return np.einsum("pmabcde,a,b,c,d,e->pm", tensor, *chosen)

    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [(order, i, frozenset(order[:i]), order[i]) for order in orders for i in range(len(FILTERS))]
    shapley = {f: sum(select(before, g)[:, 0] for _, _, before, g in steps if g == f) for f in FILTERS}
    for order, i, before, f in steps:
        removed = select(before, f)
        yield order, i + 1, np.stack(
            [
                select(before | {f}, "")[:, 0],
                removed[:, 0],
                select(frozenset(), f)[:, 0] - removed[:, 0],
                select(frozenset(), f, "pass")[:, 0],
                removed[:, 1],
                removed[:, 2],
                shapley[f],
            ],
            axis=1,
        )


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        tensor = np.zeros((len(batch), 3, 32), np.int64)
        for i, cells in enumerate(batch["cells"]):
            for cell in cells:
                tensor[i, :, cell["fails"]] = cell["n"], cell["good"], cell["toxic"]
        for order, step, counts in step_counts(tensor.reshape(-1, 3, 2, 2, 2, 2, 2)):
            rows = pd.DataFrame(counts, columns=COUNTS)
            rows.insert(0, "part", batch["part"].to_numpy())
            rows.insert(1, "filter_order", order)
            rows.insert(2, "step", step)
            yield rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each of the 120 filter orders keeps and removes, per ``source`` of ``docs``.

    ``docs`` holds ``doc_id``, ``text`` and ``source``, ``labels`` holds
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored. Returns
    ``part``, ``filter_order``, ``step`` and ``COUNTS``: documents kept after
    the step, removed by it, failing its filter but removed earlier, failing
    no other filter, removed though good, removed and toxic, and removed by
    its filter summed over all orders. A null source counts as an empty one, a
    null text as an empty text. Repeated rows count each; of repeated labels
    the greatest holds. An empty table has no rows.
    """
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return failure_counts(docs, labels).mapInPandas(_audit, f"part string, filter_order string, step int, {counts}")
