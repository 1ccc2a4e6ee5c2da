"""Secrets, filters and their counts against plain versions. All credentials here are made up for the tests."""

import random
import re
from itertools import permutations

from reelrank.llm import filter_audit, queries, secrets
from tests.llm.rows import ODD_TEXTS, documents, prose

RULES = {
    "assign": re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def invented_key(rng, n, symbols="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
    return "".join(rng.choice(symbols) for _ in range(n))


def spans_by_rule(text):
    found = []
    for at, (kind, rule) in enumerate(RULES.items()):
        for m in rule.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind]:
                found.append((m.start(), at, m.end()))
    return sorted(found)


def secret_texts():
    rng = random.Random(4)
    key, low = invented_key(rng, 32), invented_key(rng, 40, "0123456789abcdef")
    access = "AKIA" + invented_key(rng, 16, "ABCDEFGH01234567")
    return [
        f"Token = '{key}' and token: token: {low}", f"😀 é {access} AKIA123 {low}{access}", f"API_KEY={low}, passwd==abc secret=short password:  {key}",
        "token=secret=abcdefghij ſecret=abcdefghijk", f"nothing but {key} here", f"{low} {low} " * 3, "x" * 31 + "ab" * 15 + "f0", "AKIA5AKIA" + "7" * 11,
    ]


def test_rules_find_what_a_plain_scan_finds_and_random_words_come_on_top(spark):
    texts = ODD_TEXTS + secret_texts() + [prose("en", 80, i) + " internationalisation_of_bridge_weather " for i in range(40)]
    docs = documents(spark, texts)
    model = secrets.secret_model(secrets.labelled_words(docs))
    found = {r.doc_id: [tuple(s) for s in r.found] for r in secrets.find_secrets(docs, model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        assert [s for s in found[i] if s[1] < 3] == spans_by_rule(text), text and text[:80]
    random_words = {i: [texts[i - 1][a:b] for a, k, b in spans if k == 3] for i, spans in found.items()}
    hidden = texts.index(next(t for t in texts if t and t.startswith("nothing but"))) + 1
    assert random_words[hidden] == [texts[hidden - 1].split()[2]]
    assert not any(words for i, words in random_words.items() if i > len(texts) - 40)


def test_each_document_counts_its_secrets_by_kind(spark, scratch):
    low, access = "0123456789abcdef" * 2, "AKIA" + "7" * 12
    texts = [f"{access} {low} {low}", f"token = {low}", f"{low} {access} secret: abcdefghij", "none", None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_secrets(spark, scratch).orderBy("doc_id").select("n_assign", "n_access", "n_hex").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2), (1, 0, 1), (1, 1, 1), (0, 0, 0), (0, 0, 0)]


def test_likelihood_ratio_equals_a_slow_sum(spark):
    import math

    words = [("bridge", False), ("weather", False), ("bridges", False), ("x9Qz", True), ("9zQx", True)]
    model = secrets.secret_model(spark.createDataFrame([(*w, 1) for w in words], "word string, secret boolean, n long"))
    pairs = {side: [p for w, s in words if s == side for p in zip("\0" + w, w + "\0", strict=True)] for side in (True, False)}
    seen = set(pairs[True] + pairs[False])

    def slow(word):
        total = 0.0
        for pair in zip("\0" + word, word + "\0", strict=True):
            if pair in seen:
                chance = {s: (p.count(pair) + 1) / (sum(a == pair[0] for a, _ in p) + secrets.SYMBOLS) for s, p in pairs.items()}
                total += math.log(chance[True] / chance[False])
        return total

    asked = spark.createDataFrame([(w,) for w in ("bridge", "x9", "zebra", "Qz9Q")], "word string")
    for word, score in asked.select("word", secrets.randomness(model, asked["word"])).collect():
        assert abs(score - slow(word)) < 1e-9


def test_no_documents_have_no_secrets(spark):
    docs = documents(spark, [])
    assert secrets.find_secrets(docs, secrets.secret_model(secrets.labelled_words(docs))).count() == 0


def failures(text, seen_before):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": seen_before,
    }


def slow_audit(rows, labels):
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts = {}
    for doc_id, text, source in rows:
        parts.setdefault(source or "", []).append((failures(text, first[text or ""] < doc_id), *labels.get(doc_id, (0, 0))))
    out, by_filter = {}, {}
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                removed = [d for d in left if d[0][f]]
                left = [d for d in left if not d[0][f]]
                failing = sum(d[0][f] for d in docs)
                only = sum(d[0][f] and sum(d[0].values()) == 1 for d in docs)
                by_filter[part, f] = by_filter.get((part, f), 0) + len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), failing - len(removed), only, sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed)
                ]
    return {k: [*v, by_filter[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + [
        " ".join(rng.choice(["word", "Capital", "LOUD", "a#b", str(rng.randrange(99)), str(rng.randrange(9999))]) for _ in range(rng.choice([3, 49, 50, 90])))
        for _ in range(60)
    ]
    texts += texts[10:30]
    rows = [(i, t, rng.choice(["web", "books", "", None])) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)}
    rows.append(rows[40])
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, part long, fails long")
    labelled = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labelled).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == slow_audit(rows, labels)
    assert len(got) == 3 * 600
    assert filter_audit.audit_filters(docs.limit(0), labelled).count() == 0
