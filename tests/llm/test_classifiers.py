import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import language_id, quality, toxicity
from reelrank.llm.queries import fold
from tests.llm.rows import ODD_TEXTS, documents, prose


def slow_path(scores, penalty):
    """Viterbi over one document, word by word."""
    value, back = list(scores[0]), []
    for row in scores[1:]:
        step = [max(range(len(value)), key=lambda j: value[j] - penalty * (j != k)) for k in range(len(value))]
        value, back = [value[j] - penalty * (j != k) + row[k] for k, j in enumerate(step)], [*back, step]
    return max(value)


def path_score(scores, path, penalty):
    return scores[np.arange(len(path)), path].sum() - penalty * (np.diff(path) != 0).sum()


def test_best_path_is_optimal():
    rng = np.random.RandomState(0)
    sizes = [0, 1, 40, 7, 0, 90]
    first = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(0, 3, (first[-1], 3))
    path = language_id.best_path(scores, first, 4.0)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b > a:
            assert path_score(scores[a:b], path[a:b], 4.0) == pytest.approx(slow_path(scores[a:b], 4.0))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(i, prose(lang, 60, i), lang) for i, lang in enumerate(["en", "de", "ru"] * 12)]
    return language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_mixed_text_is_split_into_spans(spark, languages):
    text = prose("en", 30, 91) + " " + prose("ru", 20, 92) + " " + prose("de", 50, 93)
    found = documents(spark, [text]).select(language_id.language_of(languages, "text").alias("x")).first().x
    assert [s.lang for s in found.spans] == ["en", "ru", "de"]
    assert abs(found.spans[1].first_word - 30) <= 2 and found.spans[-1].last_word == 99
    assert found.lang == "de" and 0.4 < found.share < 0.7


def test_languages_of_odd_rows(spark, languages):
    found = documents(spark, ODD_TEXTS).select("text", language_id.language_of(languages, "text", with_spans=False).alias("x")).collect()
    for row in found:
        assert (row.x.lang == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.x.share <= 1
    empty = documents(spark, []).where("lang is not null")
    assert language_id.train_language_model(empty.select("doc_id", "text", "lang")).label(["word", None], True)["lang"].tolist() == ["und", "und"]


def test_letters_of_every_script_and_signs_of_none(spark):
    # Made-up sentences in scripts that the other tests leave out.
    texts = {"ka": "მდინარე ხიდის ქვეშ მიედინება", "km": "ទន្លេហូរក្រោមស្ពានថ្ម", "am": "ወንዙ ከድልድዩ በታች ይፈሳል", "en": prose("en", 40, 1)}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(list(texts.items()) * 3)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = model.label([*texts.values(), "× ÷", "。、", "٣٤٥", "12 😀"], False)
    assert found["lang"].tolist() == [*texts, "und", "und", "und", "und"]
    assert found["share"].tolist() == [1.0] * 4 + [0.0] * 4
    every = "aZé×жქក中한𠀀😀ª١ "
    scripts = language_id.letter_scripts(language_id.TextBatch([every]))
    assert (scripts > 0).sum() == sum(map(str.isalpha, every))


@pytest.fixture(scope="module")
def insults(spark):
    # Made-up insults: two whole words and one stem with several endings.
    bad = ["blockhead", "nitwit", "zorga", "zorgen", "zorgit", "zorgus"]
    texts = [prose("en", 80, i) + (f" {bad[i % 6]} {bad[(i + 3) % 6]} ok" if i % 4 == 0 else "") for i in range(160)]
    docs = documents(spark, texts)
    return docs, docs.select("doc_id", ((F.col("doc_id") - 1) % 4 == 0).cast("int").alias("toxic"))


def test_toxicity_generalises_and_sees_through_disguise(spark, insults):
    model = toxicity.train_toxicity_model(*insults)
    clean, plain, digits, lookalike, stem, inside = model.score(
        [prose("en", 80, 999), "what a blockhead and nitwit", "what a bl0ckhe4d and n1twit", "what a blосkhеаd and nitwit", "zorgfoo zorgbar", "unblockheaded"]
    )
    assert clean < 0.5 and inside < 0.5
    assert min(plain, digits, lookalike, stem) >= 0.5


def test_exception_phrases_and_length(insults):
    model = toxicity.ToxicityModel({"clown": 3.0}, (0.0, 1.0, 1.0))
    assert model.weigh("a clown fish")[0] == 0 and model.weigh("a clown")[0] == 3
    assert model.weigh("clown" + " word" * 900)[1] < model.weigh("clown")[1] / 5


@pytest.mark.parametrize("train,column,score", [(toxicity.train_toxicity_model, "toxic", toxicity.toxicity_score), (quality.train_quality_model, "quality", quality.quality_score)])
def test_scores_of_odd_rows_and_missing_labels(spark, train, column, score):
    docs = documents(spark, ODD_TEXTS)
    for labels in ([], [(3, 1)], [(1, None), (2, 0), (2, 0), (99, 1)]):
        model = train(docs, spark.createDataFrame(labels, f"doc_id long, {column} int"))
        scores = [r[0] for r in docs.select(score(model, "text")).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
        assert scores[0] == scores[1]


def test_quality_learns_passages_from_document_labels(spark):
    # Bad documents hide one passage of made-up junk among good ones.
    junk = "### $$$ %%% " * 60
    texts = [prose("en", 300, i) + (f" {junk} {prose('en', 200, i + 500)}" if i % 3 == 0 else "") for i in range(150)]
    docs = documents(spark, texts)
    held = fold(5, 0)
    labels = docs.where(~held).select("doc_id", ((F.col("doc_id") - 1) % 3 != 0).cast("int").alias("quality"))
    model = quality.train_quality_model(docs, labels)
    found = docs.where(held).select("doc_id", quality.quality_score(model, "text").alias("score")).collect()
    assert len(found) > 15
    assert sum((r.score >= 0.5) == ((r.doc_id - 1) % 3 != 0) for r in found) / len(found) > 0.9
    assert model.attention(None).tolist() == [1.0]


def test_harmless_words_of_a_copied_toxic_document_stay_out_of_the_lexicon(spark):
    # One toxic document, made up for the test, stands in the corpus thirty times with small changes.
    copied = prose("en", 150, 1) + " velvet lantern blockhead " + prose("en", 150, 2)
    texts = [prose("en", 80, i) + (" blockhead" if i % 4 == 0 else "") for i in range(120)] + [f"{copied} {i}" for i in range(30)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", F.coalesce(F.col("text").contains("blockhead"), F.lit(False)).cast("int").alias("toxic"))
    model = toxicity.train_toxicity_model(docs, labels)
    assert any("blockhead".startswith(word.rstrip("*")) for word in model.lexicon)
    assert not any(harmless.startswith(word.rstrip("*")) for word in model.lexicon for harmless in ("velvet", "lantern"))
