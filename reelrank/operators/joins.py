"""Joins of rating facts to the movie catalogue.

The catalogue is a dimension: it does not grow with the rating history. It is
broadcast only after its row count has been checked against a bound; above
the bound the join falls back to a shuffle join, where adaptive execution
splits the partitions of hot movies.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalogue broadcast to every task. A catalogue row is an id, a title
# of up to a few hundred characters and a short genre list, so this bound keeps
# the broadcast well under a hundred megabytes.
CATALOGUE_BROADCAST_MAX_ROWS = 250_000

_checked: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_checked_files: dict[tuple, bool] = {}
# Tables of more files than this are counted each time instead of looking up the state of every file.
_MOST_FILES = 32


def _file_versions(df: DataFrame) -> tuple[tuple[str, int, int], ...]:
    """Name, length and modification time of each input file; empty for many files or none."""
    files = sorted(df.inputFiles())
    if len(files) > _MOST_FILES:
        return ()
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    found = []
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append((name, status.getLen(), status.getModificationTime()))
    return tuple(found)


def fits_broadcast(df: DataFrame, max_rows: int = CATALOGUE_BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows. A DataFrame read from files is
    counted once per plan, bound and state of its files, so every query of a
    session over the same catalogue shares one count, and a replaced file is
    counted anew; other DataFrames are counted once per object.
    """
    files = _file_versions(df)
    if files:
        key = (df.semanticHash(), files, max_rows)
        if key not in _checked_files:
            _checked_files[key] = df.limit(max_rows + 1).count() <= max_rows
        return _checked_files[key]
    by_bound = _checked.setdefault(df, {})
    if max_rows not in by_bound:
        by_bound[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return by_bound[max_rows]


def bounded_broadcast(df: DataFrame, max_rows: int = CATALOGUE_BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its size is within the bound, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_catalogue(
    facts: DataFrame,
    movies: DataFrame,
    columns: Sequence[str] = ("title", "genres"),
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to the catalogue on ``item_id``, adding ``columns``."""
    side = movies.select("item_id", *columns)
    if fits_broadcast(movies):
        side = F.broadcast(side)
    return facts.join(side, "item_id", how)


def catalogue_keys(movies: DataFrame) -> DataFrame:
    """The catalogue's ``item_id`` set, marked with ``_known = true``, ready to join."""
    keys = movies.select("item_id", F.lit(True).alias("_known"))
    return F.broadcast(keys) if fits_broadcast(movies) else keys


def known_items(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows of ``facts`` whose movie is in the catalogue (a semi join)."""
    keys = movies.select("item_id")
    if fits_broadcast(movies):
        keys = F.broadcast(keys)
    return facts.join(keys, "item_id", "left_semi")
