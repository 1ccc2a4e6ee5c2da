import os

import pytest

from reelrank import schemas
from reelrank.plans import jobs
from reelrank.sources.csv import read_movies_csv, read_ratings_csv, write_csv
from tests import rows
from tests.rows import T0


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_quoted_titles_and_na_survive(spark, scratch):
    path = os.path.join(scratch, "movies.csv")
    _write(path, 'movieId,title,genres\n1,"Say ""Hi"", Bob (2001)",Comedy\n2,NA,\n3,café,""\n4," Space ",Drama\n')
    got = sorted(tuple(r) for r in read_movies_csv(spark, path).collect())
    assert got == [(1, 'Say "Hi", Bob (2001)', "Comedy"), (2, "NA", None), (3, "café", ""), (4, " Space ", "Drama")]


def test_wrong_header_fails(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    _write(path, "user,movie,rating,timestamp\n1,2,3.5,1112486027\n")
    with pytest.raises(Exception):
        read_ratings_csv(spark, path).collect()


@pytest.mark.parametrize("line", ["1,2,3.5", "1,2,x,1112486027", "1,2,3.5,1112486027,9"])
def test_malformed_line_fails(spark, scratch, line):
    path = os.path.join(scratch, "ratings.csv")
    _write(path, f"userId,movieId,rating,timestamp\n1,2,3.5,1112486027\n{line}\n")
    with pytest.raises(Exception):
        read_ratings_csv(spark, path).collect()


def test_csv_round_trip_keeps_nulls_and_empty_strings(spark, scratch):
    # Made-up catalogue rows with quoting, empty, null and non-ASCII values.
    m = rows.movies(spark, [(1, 'A "b", c', ""), (2, " x ", None), (3, "Ωμέγα\nnext", "A|B")])
    path = os.path.join(scratch, "m")
    write_csv(m, path, schemas.MOVIES_CSV_HEADER)
    assert sorted(map(tuple, read_movies_csv(spark, path).collect()), key=str) == sorted(map(tuple, m.collect()), key=str)


def test_ingest_rerun_leaves_one_copy(spark, scratch):
    csv = os.path.join(scratch, "r.csv")
    _write(csv, "userId,movieId,rating,timestamp\n1,1,4.0,1704067200\n1,1,4.0,1704067200\n1,9,4.0,1704067200\n1,1,7.0,\n")
    m = rows.movies(spark, [(1, "a (2000)", "A")])
    root = os.path.join(scratch, "table")
    for _ in range(2):
        valid = jobs.ingest_ratings(spark, csv, m, root)
    assert valid.count() == 2
    assert sorted(r["reason"] for r in jobs.ingested_rating_quarantine(spark, root).collect()) == ["bad_rating", "unknown_item"]


def test_ingested_valid_rows_are_partitioned_by_day(spark, scratch):
    csv = os.path.join(scratch, "r.csv")
    _write(csv, "userId,movieId,rating,timestamp\n1,1,4.0,1704067200\n2,1,3.0,1704153600\n3,1,3.0,0\n")
    root = os.path.join(scratch, "table")
    jobs.ingest_ratings(spark, csv, rows.movies(spark, [(1, "a (2000)", "A")]), root)
    days = sorted(d for d in os.listdir(os.path.join(root, "outcome=valid")) if d.startswith("day="))
    assert days == ["day=2024-01-01", "day=2024-01-02"]
    assert [r["reason"] for r in jobs.ingested_rating_quarantine(spark, root).collect()] == ["bad_time"]


def test_staged_null_day_reads_back_as_null(spark, scratch):
    from reelrank.operators import enrich

    e = enrich.enrich_ratings(
        rows.ratings(spark, [(1, 1, 4.0, None), (1, 1, 4.0, T0), (1, 1, 4.0, T0)]),
        rows.movies(spark, [(1, "a (2000)", "A")]),
    )
    back = jobs.stage_enriched(e, os.path.join(scratch, "stage"))
    assert back.schema == e.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, e.collect()), key=str)


def test_tag_text_survives_csv_byte_for_byte(spark, scratch):
    from reelrank.sources.csv import read_tags_csv

    # Made-up tags: composed and decomposed accents, emoji, a long pasted
    # text with quotes, commas and a line break, and surrounding spaces.
    texts = ["café", "café", "\U0001F3AC great", 'long "pasted", text\nline two ' * 50, "  spaced  ", ""]
    t = rows.tags(spark, [(i, i, text, T0 + i) for i, text in enumerate(texts)])
    path = os.path.join(scratch, "tags")
    write_csv(t, path, schemas.TAGS_CSV_HEADER)
    back = {r["user_id"]: r["tag"] for r in read_tags_csv(spark, path).collect()}
    assert [back[i] for i in range(len(texts))] == texts
