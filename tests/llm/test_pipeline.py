"""The whole pipeline on made-up documents."""

from corpus_pipeline import run
from tests.llm.rows import ODD_TEXTS, prose


def written(spark, folder, documents, labels):
    columns = "doc_id long, text string, lang string, source string, n_chars long, _doc_id long, first boolean, score double"
    rows = [(i, t, None, "s", None, 1, None, 0.5) for i, t in documents]
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_one_of_each_good_document(spark, scratch):
    texts = [*ODD_TEXTS, *[prose("en", 120, i) for i in range(60)]]
    texts += [texts[20], texts[20] + " end", texts[21]]
    # Made-up labels: every second text is marked good, none toxic, so no filter has a reason to reject prose.
    labels = [(i, 1, 0) for i in range(0, len(texts), 2)]
    packed = run(spark, written(spark, scratch, list(enumerate(texts)), labels)).collect()
    kept = {r.doc_id for r in packed}
    assert {*range(len(ODD_TEXTS), len(ODD_TEXTS) + 60)} <= kept
    assert not kept & {len(texts) - 3, len(texts) - 2, len(texts) - 1}
    assert all(len(r.ids) == r.length for r in packed)


def test_pipeline_of_no_documents_is_empty(spark, scratch):
    assert run(spark, written(spark, scratch, [], [])).count() == 0
