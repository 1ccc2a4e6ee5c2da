import random
import re

import numpy as np

from reelrank.llm.components import components
from reelrank.llm.near_duplicates import REGISTERS, band_keys, band_size, drop_near_duplicates, likely_similarity, linked_groups, near_duplicate_classes, sketches
from tests.llm.rows import ODD_TEXTS, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, words, percent):
    """Set size and class of each document, from every pair of sets."""
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted([root[a], root[b]])
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


def edited_copies(seed, groups=8, copies=12):
    rng = random.Random(seed)
    texts = []
    for _ in range(groups):
        base = [str(rng.randrange(500)) for _ in range(rng.choice([4, 60, 200]))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = str(rng.randrange(500))
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    rng.shuffle(texts)
    return texts


def test_classes_equal_brute_force(spark):
    texts = ODD_TEXTS + edited_copies(1) + ["Two Words", "two words", "one", "ONE", "É a b", "é a b"]
    docs = documents(spark, texts)
    for words, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs, words, percent).collect()}
        assert got == brute_force(enumerate(texts, 1), words, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("reelrank.llm.near_duplicates.BLOCK_DOCS", 10)
    texts = edited_copies(2, groups=2, copies=50)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(documents(spark, texts), 3, 85).collect()}
    assert got == brute_force(enumerate(texts, 1), 3, 85)


def test_one_of_each_class_stays(spark):
    docs = documents(spark, ["a b c d e f"] * 3 + ["other words in this text"] + [None, ""])
    repeated = docs.union(docs.where("doc_id in (1, 4)"))
    kept = drop_near_duplicates(repeated)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_likelihood_finds_the_similarity():
    rng = np.random.RandomState(0)
    pool = rng.randint(0, 1 << 62, 3_000).astype(np.uint64)
    sets = [np.unique(pool[:1_900]), np.unique(pool[100:2_000]), np.unique(pool[2_000:])]
    likely = likely_similarity(sketches(sets), np.array([len(s) for s in sets]))
    assert abs(likely[0, 1] - 0.9) < 0.08 and likely[0, 2] <= 0.5


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i + 1, i) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    links = [*chain, *star, (7, 7), (None, 3), (3, 4), (4, 3), (3, 4)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {3: 3, 4: 3} | {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 540)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_pairs_at_the_threshold_share_a_band():
    rng = np.random.RandomState(1)
    for percent in (70, 80, 85, 90):
        one = rng.randint(0, 60_000, (20_000, REGISTERS)).astype(np.uint16)
        other = np.where(rng.random_sample(one.shape) < percent / 100, one, one + np.uint16(1))
        size = band_size(percent)
        apart = (band_keys(one, size) != band_keys(other, size)).all(1).sum()
        assert apart <= 20  # of 20,000; six are expected at most


def template_pages(n, shared=62, own=38):
    """Pages of one site: the same frame around texts of their own, so that two of them are about 45 % alike."""
    rng = random.Random(3)
    frame = " ".join(f"menu{i}" for i in range(shared))
    return [f"{frame} " + " ".join(str(rng.randrange(10**9)) for _ in range(own)) for _ in range(n)]


def test_pages_that_share_a_template_are_rarely_compared(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)

    def counted(sets, percent):
        compared.add(len(sets) * (len(sets) - 1) // 2)
        return linked_groups(sets, percent)

    monkeypatch.setattr("reelrank.llm.near_duplicates.linked_groups", counted)
    texts = template_pages(3_000)
    copies = [f"{t} more" for t in texts[:20]]
    rows = near_duplicate_classes(documents(spark, texts + copies), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i if i <= 3_000 else i - 3_000 for i in range(1, 3_021)}
    assert 0 < compared.value < 0.1 * 3_000 * 3_000 / 2
