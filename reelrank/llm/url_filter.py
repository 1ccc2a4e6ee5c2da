"""URL filter: host and path rules, and a character language model for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs,
give each character a probability after the longest context they know. A URL
is judged by the difference of its log-likelihoods per character, against a
threshold set on URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored
from reelrank.operators.joins import bounded_broadcast

ORDER = 4
#: Contexts up to this many are broadcast; more are joined by a shuffle.
BROADCAST_GRAMS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://`` or for null."""
    rest = F.coalesce(F.when(url.contains("://"), F.split(url, "://", 2)[1]), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule is ``(pattern, verdict)``, the pattern a host and a path prefix such
    as ``example.org/en/``. It fits its host and all subdomains.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for pattern, says in sorted(rules, key=lambda r: len(r[0])):
        at, slash, prefix = pattern.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + prefix)
        name, verdict = F.when(fits, F.lit(pattern)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def _grams(rows: DataFrame) -> DataFrame:
    """Each character of ``host`` and ``path`` with the characters before it; digits count as alike."""
    plain = F.concat(F.lit("^" * (ORDER - 1)), F.translate(F.concat("host", "path"), "123456789", "0" * 9), F.lit("$"))
    at = F.explode(F.sequence(F.lit(1), F.length("_plain") - (ORDER - 1)))
    return rows.withColumn("_plain", plain).withColumn("_at", at).withColumn("gram", F.expr(f"substring(_plain, _at, {ORDER})")).drop("_plain", "_at")


def character_model(judged: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Log-likelihood ratios for each context length, shortest first.

    The first table of each holds ``gram`` and ``ratio``, the second ``context``
    and ``back``, which adds to the next shorter context's ratio where a
    character is new after a known context.

    ``judged`` holds ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). Each order is smoothed with the one below it, by the number of
    different characters seen after a context; the lowest is uniform.
    """
    count = [F.count_if(F.col("verdict") == says).alias(says) for says in ("allow", "block")]
    seen = stored(_grams(judged).groupBy("gram").agg(*count), "grams")
    below = None
    models = []
    sides = ("allow", "block")
    for order in range(1, ORDER + 1):
        own = seen.groupBy(F.expr(f"right(gram, {order})").alias("gram")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        own = own.withColumn("context", F.expr(f"left(gram, {order - 1})"))
        totals = own.groupBy("context").agg(
            *[F.sum(c).alias(f"{c}_total") for c in sides], *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in sides]
        )
        kinds = {c: F.greatest(f"{c}_kinds", F.lit(1)) for c in sides}
        kept = {c: kinds[c] / (F.col(f"{c}_total") + kinds[c]) for c in sides}
        contexts = totals.select("context", F.log(kept["allow"] / kept["block"]).alias("back"))
        own = own.join(totals, "context")
        if below is None:
            own = own.withColumns({"allow_below": F.lit(1 / 128), "block_below": F.lit(1 / 128)})
        else:
            shorter = below.select(F.col("gram").alias("shorter"), F.col("allow_p").alias("allow_below"), F.col("block_p").alias("block_below"))
            own = own.join(shorter, F.expr(f"right(gram, {order - 1})") == F.col("shorter"))
        for c in sides:
            own = own.withColumn(f"{c}_p", (F.col(c) + kinds[c] * F.col(f"{c}_below")) / (F.col(f"{c}_total") + kinds[c]))
        below = stored(own.select("gram", "allow_p", "block_p"), f"order{order}")
        models.append((below.select("gram", F.log(F.col("allow_p") / F.col("block_p")).alias("ratio")), contexts))
    return models


def gram_ratios(grams: DataFrame, models: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """The log-likelihood ratio of each distinct ``gram``: its last character's after the others."""
    ratio = F.lit(0.0)
    for order, (known, contexts) in enumerate(models, 1):
        known = bounded_broadcast(known.select(F.col("gram").alias(f"gram{order}"), F.col("ratio").alias(f"ratio{order}")), BROADCAST_GRAMS)
        contexts = bounded_broadcast(contexts.select(F.col("context").alias(f"context{order}"), F.col("back").alias(f"back{order}")), BROADCAST_GRAMS)
        grams = grams.join(known, F.expr(f"right(gram, {order})") == F.col(f"gram{order}"), "left")
        grams = grams.join(contexts, F.expr(f"left(right(gram, {order}), {order - 1})") == F.col(f"context{order}"), "left")
        ratio = F.coalesce(F.col(f"ratio{order}"), F.coalesce(f"back{order}", F.lit(0.0)) + ratio)
    return grams.select("gram", ratio.alias("ratio"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id``, ``url``); other columns are ignored.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow``
    or ``block``) and ``score``, the log-likelihood difference per character.
    A rule's verdict holds where one fits. The models learn from four fifths
    of the URLs that rules judge and set the threshold on the others, half way
    between the median scores of the two verdicts. Without URLs of both
    verdicts the threshold is 0. A null URL is scored as an empty one, and
    repeated rows are judged each.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("*", rule.alias("rule"), verdict.alias("verdict"), F.monotonically_increasing_id().alias("row"))
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    models = character_model(rows.where(F.col("verdict").isNotNull() & ~held_out))

    # Each distinct gram is judged once, however many URLs hold it.
    ratios = stored(gram_ratios(_grams(rows).select("gram").distinct(), models), "ratios")
    scored = _grams(rows).join(bounded_broadcast(ratios, BROADCAST_GRAMS), "gram", "left")
    score = F.avg("ratio").alias("score")
    scored = stored(scored.groupBy("row", "page_id", "host", "path", "rule", "verdict").agg(score), "scored")

    median = [F.percentile_approx(F.when(F.col("verdict") == says, F.col("score")), 0.5) for says in ("allow", "block")]
    threshold = scored.where(held_out).select(F.coalesce((median[0] + median[1]) / 2, F.lit(0.0))).first()[0]
    judged = F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", judged.alias("verdict"), "score")
