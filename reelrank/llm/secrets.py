"""Secret scan: fixed rules, and character Markov models for secrets of no known form.

The rules find assigned credentials, access keys and long hexadecimal strings.
What they find serves as labelled random strings, and every long word that they
never find as an ordinary identifier. Two first-order Markov models learn
from both, and a word is a secret when the random model explains it so much
better that even rare secrets are the likelier cause.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A credential given a value: the second group is the value, in which 8 characters at least make a secret.
ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_LEAST = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEXADECIMAL = "[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

#: Words that the models learn from, and those long enough to be judged by them.
IDENTIFIER = "[A-Za-z0-9+/_=-]{8,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
SYMBOLS = 67  # the characters of a word, and its end
#: A word counts as random if its likelihood ratio outweighs one secret in so many words.
WORDS_PER_SECRET = 1e6


def _characters(word: Column) -> Column:
    """ASCII codes of the word's characters, with 0 at both ends."""
    codes = F.transform(F.filter(F.split(word, ""), lambda c: c != ""), F.ascii)
    return F.concat(F.array(F.lit(0)), codes, F.array(F.lit(0)))


def _steps(word: Column) -> Column:
    """Each pair of neighbouring characters as one number below 2^14."""
    codes = _characters(word)
    return F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: a * 128 + b)


def labelled_words(docs: DataFrame) -> DataFrame:
    """The long words of ``text``: each ``word``, how often it occurs (``n``), and whether a rule ever finds it (``secret``)."""
    text = F.coalesce("text", F.lit(""))
    found = [F.regexp_extract_all(text, F.lit(p), F.lit(g)) for p, g in ((ASSIGNED, 2), (ACCESS_KEY, 0), (HEXADECIMAL, 0))]
    secrets = F.filter(F.concat(*found), lambda w: F.length(w) >= ASSIGNED_LEAST)
    every = F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))
    both = F.concat(
        F.transform(secrets, lambda w: F.struct(w.alias("word"), F.lit(True).alias("secret"))),
        F.transform(every, lambda w: F.struct(w.alias("word"), F.lit(False).alias("secret"))),
    )
    words = docs.select(F.explode(both).alias("both")).select("both.*")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.bool_or("secret").alias("secret"))


def secret_model(words: DataFrame) -> list[float]:
    """For each pair of characters, the log-likelihood ratio of random to ordinary: 2^14 numbers however many words.

    ``words`` holds ``word``, ``secret`` and its number ``n``. Both models
    start from even odds for every character, so without labelled secrets
    random strings are taken to be uniform. A pair that no word holds speaks
    for neither side.
    """
    seen = words.select("secret", "n", F.explode(_steps(F.col("word"))).alias("step")).groupBy("step").agg(
        F.sum(F.when(F.col("secret"), F.col("n")).otherwise(0)).alias("random"), F.sum(F.when(F.col("secret"), 0).otherwise(F.col("n"))).alias("ordinary")
    )
    before = Window.partitionBy((F.col("step") / 128).cast("int"))
    chance = {c: (F.col(c) + 1) / (F.sum(c).over(before) + SYMBOLS) for c in ("random", "ordinary")}
    ratios = [0.0] * 128 * 128
    for step, ratio in seen.select("step", F.log(chance["random"] / chance["ordinary"])).collect():
        ratios[step] = ratio
    return ratios


def randomness(model: list[float], word: Column) -> Column:
    """Log-likelihood ratio of ``word`` under the random and the ordinary model."""
    # Spark folds this text into one constant array when it plans the query.
    ratios = F.split(F.lit(" ".join(map(repr, model))), " ").cast("array<double>")
    return F.aggregate(_steps(word), F.lit(0.0), lambda total, step: total + F.get(ratios, step))


def _matches(text: Column, kind: int, pattern: str, holds: Column | None = None) -> Column:
    """Every match of ``pattern``: its kind, the characters since the match before it, its own, and whether it counts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def described(match: Column, gap: Column) -> Column:
        value = holds(match) if holds else F.lit(True)
        return F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size"), value.alias("holds"))

    nothing = F.array().cast("array<struct<kind:int,gap:int,size:int,holds:boolean>>")
    return F.when(F.size(found) > 0, F.zip_with(found, gaps, described)).otherwise(nothing)


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """The secrets in the ``text`` of every row of ``docs``; columns but ``doc_id`` and ``text`` are ignored.

    Returns ``doc_id`` and ``found``, an array of ``start``, ``kind`` (an index
    into ``KINDS``) and ``end`` in order, counted in characters with the end
    left out. A match of one rule may overlap one of another; random words are
    given only where no rule matches. A null or empty text has no secrets,
    and repeated rows are scanned each.
    """
    text = F.coalesce("text", F.lit(""))
    least = math.log(WORDS_PER_SECRET)
    matches = F.concat(
        _matches(text, 0, ASSIGNED, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= ASSIGNED_LEAST),
        _matches(text, 1, ACCESS_KEY),
        _matches(text, 2, HEXADECIMAL),
        _matches(text, 3, CANDIDATE, lambda m: randomness(model, m) > least),
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches"))
    # All steps below work within a row's matches, so dealing them out once is enough.
    rows = rows.select("row", "doc_id", F.posexplode_outer("matches").alias("at", "match")).select("row", "doc_id", "at", "match.*").repartition("row")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("at"))
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))

    in_order = Window.partitionBy("row").orderBy("start", "kind")
    by_rule = F.col("holds") & (F.col("kind") < 3)
    reached = F.max(F.when(by_rule, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    upcoming = F.min(F.when(by_rule, F.col("start"))).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    covered = F.coalesce(reached > F.col("start"), F.lit(False)) | F.coalesce(upcoming < F.col("end"), F.lit(False))
    span = F.when(F.col("holds") & ((F.col("kind") < 3) | ~F.col("covered")), F.struct("start", "kind", "end"))
    found = placed.withColumn("covered", covered).groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("found"))
    return found.select("doc_id", "found")


def count_kind(found: Column, kind: int) -> Column:
    """How many spans are of a kind, given by its index in ``KINDS``."""
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def spans_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
