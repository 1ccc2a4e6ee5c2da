"""Free-text search over the catalogue's titles and tags.

The index holds, for each word, the movies that hold it with the score it gives
them (BM25), best first, in blocks. A search for a few words reads only the
blocks that can still bring a movie into the result. Long texts are scored
together, many texts against many movies at a time. Either gives the same
result as scoring every movie.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.text import tag_normal_form
from reelrank.operators.joins import known_items
from reelrank.operators.ranking import score_order, top_k_per_group
from reelrank.operators.tags import normalized_tag_counts
from reelrank.sources.stage import write_stage

SEARCH_K = 10
#: Movies in one block of a word's list.
BLOCK_MOVIES = 128
#: The bounds rule out few movies for texts of more words than this, so they are scored in groups.
LONG_TEXT = 12
#: Long texts and movies that one task scores at a time, and the words it takes at once.
TEXTS_AT_ONCE, MOVIES_AT_ONCE, WORDS_AT_ONCE = 1024, 2048, 2048
#: Scores are rounded to this many decimals, so bounds give way by a little more.
DECIMALS, MARGIN = 9, 1e-8


def _words(text: Column | str) -> Column:
    """The runs of letters, marks and numbers in a text in normal form."""
    return F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))


def write_search_index(movies: DataFrame, tags: DataFrame, index_root: str, k: int = SEARCH_K) -> None:
    """Write the index of the catalogue's titles and tags under ``index_root``, replacing an earlier one.

    ``postings`` holds ``word``, ``item_id``, ``impact`` and ``block``;
    ``blocks`` each block's greatest impact; ``words`` each word's greatest and
    ``k``-th greatest impact (0 if fewer movies hold it). Repeated tags count
    as often as they occur; tags of unknown movies don't count.
    """
    titles = movies.select("item_id", tag_normal_form("title").alias("tag"), F.lit(1).alias("n"))
    texts = titles.unionByName(normalized_tag_counts(known_items(tags, movies), ["item_id"]))
    held = texts.select("item_id", "n", F.explode(_words("tag")).alias("word")).groupBy("item_id", "word").agg(F.sum("n").alias("f"))
    write_stage(held, f"{index_root}/held")
    held = movies.sparkSession.read.parquet(f"{index_root}/held")

    n_movies = movies.agg(F.count("*")).scalar()
    mean = held.agg(F.sum("f")).scalar() / n_movies
    lengths = held.groupBy("item_id").agg(F.sum("f").alias("length"))
    holders = held.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (n_movies - F.col("n") + 0.5) / (F.col("n") + 0.5))
    impact = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / mean)
    scored = held.join(lengths, "item_id").join(holders, "word").select("word", "item_id", impact.alias("impact"))
    place = F.row_number().over(Window.partitionBy("word").orderBy(*score_order("impact")))
    listed = scored.withColumn("place", place).withColumn("block", F.floor((F.col("place") - 1) / BLOCK_MOVIES).cast("int"))
    write_stage(listed, f"{index_root}/postings")
    listed = movies.sparkSession.read.parquet(f"{index_root}/postings")
    write_stage(listed.groupBy("word", "block").agg(F.max("impact").alias("best")), f"{index_root}/blocks")
    kth = F.coalesce(F.max(F.when(F.col("place") == k, F.col("impact"))), F.lit(0.0))
    write_stage(listed.groupBy("word").agg(F.max("impact").alias("top"), kth.alias("kth")), f"{index_root}/words")


def _score_long_texts(asked: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """``text``, ``item_id`` and ``score`` of the movies that may be among a text's ``k`` best.

    ``asked`` holds each ``word`` of each ``text`` once. Texts and movies are
    dealt into groups, and one task multiplies a group's texts by words with
    the words' impacts on a group of movies.
    """
    n_texts, n_movies = (df.agg(F.count_distinct(c)).first()[0] for df, c in ((asked, "text"), (postings, "item_id")))
    text_groups, movie_groups = n_texts // TEXTS_AT_ONCE + 1, n_movies // MOVIES_AT_ONCE + 1
    text_group, movie_group = F.pmod(F.xxhash64("text"), F.lit(text_groups)), F.pmod(F.xxhash64("item_id"), F.lit(movie_groups))
    texts = asked.select("text", "word", text_group.alias("texts"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(movie_groups - 1).cast("long"))).alias("movies"))
    movies = postings.select("item_id", "word", "impact", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(text_groups - 1).cast("long"))).alias("texts"), movie_group.alias("movies"))

    def score(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        text, texts = pd.factorize(asked["text"])
        item, items = pd.factorize(held["item_id"])
        codes, words = pd.factorize(pd.concat([asked["word"], held["word"]], ignore_index=True))
        asks, holds = codes[: len(asked)], codes[len(asked) :]
        impact, total = held["impact"].to_numpy(), np.zeros((len(texts), len(items)))
        for at in range(0, len(words), WORDS_AT_ONCE) if total.size else ():
            a, h = (np.flatnonzero((c >= at) & (c < at + WORDS_AT_ONCE)) for c in (asks, holds))
            wanted, given = np.zeros((len(texts), WORDS_AT_ONCE)), np.zeros((WORDS_AT_ONCE, len(items)))
            wanted[text[a], asks[a] - at] = 1
            given[holds[h] - at, item[h]] = impact[h]
            total += wanted @ given
        last = np.partition(total, -k, axis=1)[:, -k:-k + 1 or None] if len(items) > k else 0
        row, column = np.nonzero((total >= last - MARGIN) & (total > 0))
        return pd.DataFrame({"text": texts[row], "item_id": items[column], "score": total[row, column]})

    groups = ["texts", "movies"]
    return texts.groupBy(*groups).cogroup(movies.groupBy(*groups)).applyInPandas(lambda a, b: score(a, b), "text binary, item_id long, score double")


def search_movies(spark: SparkSession, texts: DataFrame, index_root: str, k: int = SEARCH_K) -> DataFrame:
    """The ``k`` best movies for each ``search_text`` in normal form, by the index under ``index_root``.

    ``k`` is at most the one that the index was written for. Texts without a
    word that some movie holds have no rows; equal scores go by ``item_id``.

    The ``k``-th best score is at least the ``k``-th best impact of any single
    word. A movie that holds only words whose greatest impacts together stay
    below that can't be listed, nor can one whose impact for a word stays below
    it even with the greatest impacts of all others.
    """
    postings, blocks, words = (spark.read.parquet(f"{index_root}/{name}") for name in ("postings", "blocks", "words"))
    # Long texts stay out of the joins: their digests stand for them.
    asked = texts.select("search_text").distinct().withColumn("text", F.unhex(F.sha2("search_text", 256)))
    held = asked.select("text", F.explode(F.array_distinct(_words("search_text"))).alias("word"))
    text = Window.partitionBy("text")
    bounded = held.join(words, "word").select(
        "text",
        "word",
        F.count("*").over(text).alias("n_words"),
        (F.max("kth").over(text) - MARGIN).alias("enough"),
        (F.sum("top").over(text) - F.col("top")).alias("others"),
        F.sum("top").over(text.orderBy("top", "word").rowsBetween(Window.unboundedPreceding, 0)).alias("so_far"),
    )
    # A few texts can hold words of very many movies, so their words are spread before the lists are read.
    bounded = bounded.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "text", "word")
    long = _score_long_texts(bounded.where(F.col("n_words") > LONG_TEXT).select("text", "word"), postings, k)
    leading = bounded.where((F.col("n_words") <= LONG_TEXT) & (F.col("so_far") >= F.col("enough"))).select("text", "word", (F.col("enough") - F.col("others")).alias("least"))
    read = leading.join(blocks, "word").where("best >= least").drop("best")
    found = read.join(postings, ["word", "block"]).where("impact >= least").select("text", "item_id").distinct()
    short = found.join(held, "text").join(postings, ["word", "item_id"]).select("text", "item_id", "impact")
    scored = short.groupBy("text", "item_id").agg(F.sum("impact").alias("score")).union(long).withColumn("score", F.round("score", DECIMALS))
    return top_k_per_group(scored, ["text"], score_order("score"), k).join(asked, "text").drop("text")
