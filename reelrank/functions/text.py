"""Normal form of free-text tags.

Built-in functions handle ASCII tags. Spark has no Unicode normalisation
function, so the others go through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The ASCII characters that str.split() takes for white space.
_ASCII_SPACE = r"[\x09-\x0D\x1C-\x20]+"


def normalize_tag_text(tag: str) -> str:
    """NFC, trim, collapse inner white space to one space, full lower-casing."""
    return " ".join(unicodedata.normalize("NFC", tag).split()).lower()


def _make_normal_form_udf():
    # Built inside a function so the UDF body is shipped to executors by value
    # and needs only the standard library there.
    def normal_form(tags: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(tag: str) -> str:
            return " ".join(ud.normalize("NFC", tag).split()).lower()

        return tags.map(one, na_action="ignore")

    return F.pandas_udf(normal_form, T.StringType())


_normal_form = _make_normal_form_udf()


def tag_normal_form(tag: Column | str) -> Column:
    """The tag's normal form; null stays null and a blank tag becomes ``''``."""
    tag = F.col(tag) if isinstance(tag, str) else tag
    ascii_only = F.octet_length(tag) == F.length(tag)
    simple = F.lower(F.trim(F.regexp_replace(tag, _ASCII_SPACE, " ")))
    return F.when(ascii_only, simple).otherwise(_normal_form(F.when(~ascii_only, tag)))
