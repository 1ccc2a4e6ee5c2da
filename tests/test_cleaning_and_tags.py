from reelrank.functions.text import normalize_tag_text, tag_normal_form
from reelrank.functions.text import normalize_tag_text, tag_normal_form
from reelrank.operators import tags
from tests import rows
from tests.rows import T0

MOVIES = [(1, "One (2001)", "Drama"), (2, "Two (2002)", "Action|Comedy")]


def test_tag_normal_form_merges_variants():
    # Composed and decomposed accents, case and spacing variants of one tag.
    variants = ["Café  Noir", " café noir ", "CAFÉ NOIR", "café\tnoir"]
    assert {normalize_tag_text(v) for v in variants} == {"café noir"}


def test_tag_counts_and_top_tags(spark):
    t = rows.tags(
        spark,
        [
            (1, 1, "Dark Hero", T0),
            (2, 1, " dark  hero", T0),
            (2, 1, "DARK HERO", T0),
            (3, 1, "noir", T0),
            (3, 9, "noir", T0),
            (4, 1, "   ", T0),
            (4, 1, None, T0),
        ],
    )
    counts = {r["tag"]: (r["n_rows"], r["n_users"], r["n_items"]) for r in tags.tag_counts(t).collect()}
    assert counts == {"dark hero": (3, 2, 1), "noir": (2, 1, 2)}
    top = [tuple(r) for r in tags.top_tags_per_item(t, rows.movies(spark, MOVIES), k=1).collect()]
    assert top == [(1, "dark hero", 3, 1)]


def test_ascii_and_other_tags_share_one_normal_form(spark):
    texts = ["  Slow\t\x0bBurn ", "A\x1cB\x1f", "", " \r\n", " Café  NOIR ", "\x00x", None]
    df = spark.createDataFrame([(t,) for t in texts], "tag string").coalesce(1)
    got = [r[0] for r in df.select(tag_normal_form("tag")).collect()]
    assert got == [None if t is None else normalize_tag_text(t) for t in texts]
