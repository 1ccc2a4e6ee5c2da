import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm.fingerprints import as_text, chunk_ends, chunk_set, containment, fingerprint_documents, from_text
from reelrank.llm.neighbours import nearest_neighbours
from reelrank.llm.queries import URL_RULES
from reelrank.llm.url_filter import ORDER, character_model, filter_urls, gram_ratios
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_chunks_cover_the_text_and_survive_a_shift():
    text = prose("en", 3_000, 4)
    ends = chunk_ends(text.encode())
    assert ends == sorted(set(ends)) and ends[-1] == len(text)
    shifted = text[:500] + "an insertion " + text[500:]
    assert containment(chunk_set(text), chunk_set(shifted)) > 0.9
    assert (from_text(as_text(chunk_set(text))) == chunk_set(text)).all()
    assert chunk_ends(b"") == []


def test_fingerprints_of_each_text_and_its_edit(spark):
    texts = [*ODD_TEXTS, *[prose("en", 100, i) for i in range(200)]]
    rows = {r.doc_id: r for r in fingerprint_documents(documents(spark, texts)).collect()}
    assert sorted(rows) == list(range(1, len(texts) + 1))
    for doc_id, r in rows.items():
        own, following = texts[doc_id - 1] or "", texts[doc_id - 2] or ""  # id 1 is followed by the largest id
        edited = own[: len(own) - len(own) // 3] + following[: len(own) // 3]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == as_text(chunk_set(own)) and r.edited_fingerprint == as_text(chunk_set(edited))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert rows[8].near_next == 1.0
    assert fingerprint_documents(documents(spark, [])).count() == 0
    alone = fingerprint_documents(documents(spark, ["abcdef"])).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest()


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, 0.0) for i, v in rows], "vec_id long, embedding array<float>, bucket string, part int, score double")


def test_neighbours_against_brute_force(spark):
    rng = np.random.RandomState(2)
    data = rng.normal(size=(3_000, 32)).astype(np.float32)
    data[100:160] = data[0]  # ties
    got = {}
    for r in nearest_neighbours(vectors(spark, enumerate(data.tolist())), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact = data.astype(float)
    norms = np.sqrt((exact**2).sum(1))
    found = 0
    for query in range(0, 3_000, 50):
        score = exact @ exact[query] / norms / norms[query]
        score[query] = -2
        best = np.lexsort([np.arange(3_000), -np.round(score, 12)])[:5]
        found += len({v for v, _ in got[query].values()} & set(best.tolist()))
        assert sorted(got[query]) == [1, 2, 3, 4, 5]
    assert found / 300 >= 0.9
    assert [got[0][k][0] for k in range(1, 6)] == [100, 101, 102, 103, 104]


def test_neighbours_of_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [-1.0, 0.0]), (7, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    found = nearest_neighbours(vectors(spark, rows), F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 6), (1, 1, 0), (1, 2, 6), (6, 1, 1), (6, 2, 0)]
    assert nearest_neighbours(vectors(spark, []), F.lit(True)).count() == 0


def test_a_repeated_row_takes_one_place_among_the_neighbours(spark):
    rows = [(0, [1.0, 0.0]), *[(1, [1.0, 0.1])] * 9, *[(i, [1.0, 0.1 * i]) for i in range(2, 8)]]
    found = nearest_neighbours(vectors(spark, rows), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]


def test_url_rules_and_learned_verdicts(spark):
    rng = random.Random(5)

    def word(letters):
        return "".join(rng.choice(letters) for _ in range(8))

    # Made-up hosts: allowed ones use other letters than blocked ones.
    urls = [f"https://{word('abcde')}.example.net/en/{word('abcde')}" for _ in range(80)]
    urls += [f"https://{word('vwxyz')}.example.net/fr/{word('vwxyz')}" for _ in range(80)]
    good = [f"http://{word('abcde')}.info/{word('abcde')}" for _ in range(20)]
    bad = [f"http://{word('vwxyz')}.info/{word('vwxyz')}" for _ in range(20)]
    odd = [None, "", "no scheme", "http://", "HTTP://Sub.EXAMPLE.com/de/x?q#f", "http://example.com/DE/", "ftp://a.net", "http://notorg/fr/", "http://x.org/fr/a://b"]
    every = urls + good + bad + odd
    pages = spark.createDataFrame([(i, u, "h", "p", "v") for i, u in enumerate(every)], "page_id long, url string, html string, rule string, gram string")
    rows = {r.page_id: r for r in filter_urls(pages, URL_RULES).collect()}
    assert sorted(rows) == list(range(len(every)))
    at = len(urls)
    assert {rows[i].rule for i in range(80)} == {"example.net/en/"} and {rows[i].verdict for i in range(80, 160)} == {"block"}
    assert sum(rows[at + i].verdict == "allow" for i in range(20)) >= 18
    assert sum(rows[at + 20 + i].verdict == "block" for i in range(20)) >= 18
    parts = [(rows[at + 40 + i].host, rows[at + 40 + i].path, rows[at + 40 + i].rule) for i in range(len(odd))]
    assert parts == [
        ("", "", None), ("", "", None), ("", "", None), ("", "", None), ("sub.example.com", "/de/x", "example.com/de/"),
        ("example.com", "/DE/", None), ("a.net", "", None), ("notorg", "/fr/", None), ("x.org", "/fr/a://b", "org/fr/"),
    ]
    assert filter_urls(pages.limit(0), URL_RULES).count() == 0


def test_url_likelihoods_equal_a_slow_computation(spark):
    rng = random.Random(8)
    # Made-up hosts of few letters, so that contexts and characters are known to both models, to one or to none.
    judged = [("".join(rng.choice("abc" if i % 2 else "bcd") for _ in range(6)), "/x", "allow" if i % 2 else "block") for i in range(12)]
    models = character_model(spark.createDataFrame(judged, "host string, path string, verdict string"))

    def likelihood(says, gram):
        """Of the last character after the others, smoothed with the next shorter context."""
        if not gram:
            return 1 / 128
        texts = ["^" * (ORDER - 1) + host + path + "$" for host, path, verdict in judged if verdict == says]
        after = [t[i] for t in texts for i in range(ORDER - 1, len(t)) if t[i + 1 - len(gram) : i] == gram[:-1]]
        kinds = max(1, len(set(after)))
        return (after.count(gram[-1]) + kinds * likelihood(says, gram[1:])) / (len(after) + kinds)

    grams = {"".join(rng.choice("abcdz/") for _ in range(ORDER)) for _ in range(300)} | {"^^^a", "^^^z", "c/x$"}
    got = gram_ratios(spark.createDataFrame([(g,) for g in grams], "gram string"), models).collect()
    assert len(got) == len(grams)
    for row in got:
        assert row.ratio == pytest.approx(math.log(likelihood("allow", row.gram) / likelihood("block", row.gram)), abs=1e-9)
