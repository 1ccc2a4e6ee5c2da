import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.packing import BLOCK, best_fit, evolve, pack_documents
from reelrank.llm.segmentation import decode_documents, pieces, segment_documents
from reelrank.llm.sharding import OVERHEAD, best_fit_decreasing, shard_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    texts = ODD_TEXTS + [prose("de", n, n) for n in (3, 90, 400, 2_000)] + [f"a{' ' * 2_000_000}b"]
    rows = pack_documents(documents(spark, texts)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc_id, text in enumerate(texts, 1):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for piece, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            own = ids[at : at + r.length]
            assert (r.piece, r.start, r.ids_crc32) == (piece, at, zlib.crc32(np.array(own, "<u4").tobytes()))
            assert r.ids == own
            assert piece == 0 or r.length == 1_024
            at += r.length
        assert at == len(ids)
    for placed in by_sequence.values():
        end = 0
        for r in sorted(placed, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1_024
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 1_024) + 1
    assert pack_documents(documents(spark, [])).count() == 0


def test_evolution_keeps_every_piece_and_is_never_worse_than_best_fit():
    rng = random.Random(3)
    sizes = sorted(rng.randrange(20, 70) for _ in range(200))
    bins = evolve(sizes, 100, 0, [])
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 100 for b in bins)
    assert len(bins) <= len(best_fit([], list(range(199, -1, -1)), sizes, 100))


def test_a_full_block_needs_at_most_one_sequence_more_than_its_tokens_fill():
    rng = random.Random(8)
    sizes = sorted(min(1_023, int(rng.lognormvariate(5.5, 1))) + 1 for _ in range(BLOCK))
    assert len(evolve(sizes, 1_024, 0, [])) <= -(-sum(sizes) // 1_024) + 1


def test_shards_are_even_whole_and_gapless(spark):
    texts = [*ODD_TEXTS, *[prose("en", 40 + i % 60, i) for i in range(1_500)], *["copied text"] * 200]
    rows = shard_documents(documents(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    slots, load, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        text = (texts[r.doc_id - 1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + OVERHEAD, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        load[r.shard] += r.size
        homes[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    rest = [v for v in load.values() if v < 200_000]
    assert len(rest) == 4 and max(rest) - min(rest) < 0.02 * max(rest)
    assert shard_documents(documents(spark, [])).count() == 0


def test_best_fit_decreasing_reaches_the_fair_share():
    assert sorted(best_fit_decreasing([5, 4, 3, 3, 3], 2)) == [0, 0, 1, 1, 1]
    assert best_fit_decreasing([], 3) == []


def test_n_best_segmentations_equal_brute_force():
    lattice = pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every(text):
        if not text:
            yield 0.0, ()
        for a, b, score, ids in lattice.edges(text):
            if a == 0:
                for rest, more in every(text[b:]):
                    yield score + rest, ids + more

    for text in ("rivers", "a b", "öl ▁x", "x1, yz"):
        whole = "▁" + text.replace("▁", "\udc81").replace(" ", "▁")
        best = sorted((s for s, _ in every(whole)), reverse=True)[:5]
        found = lattice.segment(text, 5)
        assert np.allclose([s for s, _ in found], best)
        assert len({ids for _, ids in found}) == len(found)
        assert all(lattice.decode(ids) == text for _, ids in found)


def test_segmentation_round_trip_of_odd_rows(spark):
    texts = [*ODD_TEXTS, " two  spaces ", prose("ru", 300, 1)]
    rows = segment_documents(documents(spark, texts), n=3).collect()
    assert len(rows) == len(texts) and all(r.round_trip for r in rows)
    scores = [[s.score for s in r.segmentations] for r in rows]
    assert all(own == sorted(own, reverse=True) for own in scores)
    lattice = pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    together = dict(lattice.known)
    units = [u for u in lattice.units(texts[-1])]
    lattice.learn(set(units))
    assert all(np.allclose([lattice.known[u][0], lattice.known[u][2]], [lattice.best(u)[0], lattice.best(u)[2]]) for u in units), together


def test_every_segmentation_has_ids_that_decode_to_the_text(spark):
    texts = [*ODD_TEXTS, " two  spaces ", prose("de", 50, 2)]
    found = segment_documents(documents(spark, texts), n=3)
    lattice = pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in found.collect():
        own = [tuple(s.ids) for s in r.segmentations]
        assert own == [ids for _, ids in lattice.segment(texts[r.doc_id - 1] or "", 3)]
        assert len(set(own)) == len(own) and (r.n_pieces, r.ids_crc32) == (len(own[0]), zlib.crc32(np.array(own[0], "<u4").tobytes()))
    assert len(own) == 3
    each = found.select("doc_id", F.explode("segmentations.ids").alias("ids"))
    decoded = decode_documents(each).collect()
    assert len(decoded) == each.count() and {r.doc_id for r in decoded} == set(range(1, len(texts) + 1))
    assert all(r.text == (texts[r.doc_id - 1] or "") for r in decoded)
    assert decode_documents(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")).first().text is None
