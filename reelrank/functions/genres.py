"""Genre labels of the catalogue's pipe-joined ``genres`` text.

A movie's labels are the pieces of ``genres`` split at every literal ``|``:
not trimmed, case kept, empty pieces and repeats kept. Null ``genres`` has no
labels; the empty string has one empty label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's split takes a regular expression, so the pipe is escaped.
LABEL_SEPARATOR_REGEX = r"\|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_labels(genres: Column | str) -> Column:
    """Array of labels; limit -1 keeps trailing empty pieces (``Drama|``)."""
    return F.split(_col(genres), LABEL_SEPARATOR_REGEX, -1)


def label_count(genres: Column | str) -> Column:
    """Number of labels, without building the array: separators plus one.

    Null for null ``genres``. Counting characters keeps the weighting of the
    weekly list inside whole-stage code generation.
    """
    g = _col(genres)
    return F.length(g) - F.length(F.replace(g, F.lit("|"), F.lit(""))) + F.lit(1)
