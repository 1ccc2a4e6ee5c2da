"""CSV sources with fixed typed schemas, and a CSV sink in the same dialect.

The dialect: UTF-8, a header line, comma separated; a field holding a comma,
a double quote, a line break or leading/trailing space is quoted with inner
quotes doubled; null is an empty unquoted field and the empty string is ``""``.

Spark's reader turns both an empty unquoted field and ``""`` into null when
``nullValue`` is empty, so quoted empty fields are read as a NUL sentinel
and mapped back to the empty string; only an empty unquoted field is null.

Reads are strict: the schema is checked against the header
(``enforceSchema=False``) and a malformed line fails the read
(``mode=FAILFAST``) rather than yielding nulls or shifted values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas

_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
}

# Stands for a quoted empty field while reading; no text field holds a lone NUL.
_EMPTY_SENTINEL = "\u0000"


def _file_schema(header: tuple[str, ...], schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(h, f.dataType) for h, f in zip(header, schema.fields)])


def read_csv(
    spark: SparkSession,
    path: str,
    header: tuple[str, ...],
    schema: T.StructType,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV whose header must be ``header``; rename to ``schema``'s names.

    ``multi_line`` allows quoted fields to hold line breaks, which makes each
    file one unsplittable input; files of numbers only can turn it off so
    large files split across tasks.
    """
    df = (
        spark.read.options(**_DIALECT)
        .option("multiLine", "true" if multi_line else "false")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_SENTINEL)
        .schema(_file_schema(header, schema))
        .csv(path)
    )
    # Spark checks only the columns that a query uses. This condition always
    # holds and uses all of them, so a malformed line fails every query.
    df = df.where(F.hash(*[F.col(f"`{name}`") for name in df.columns]) >= F.lit(-(2**31)))
    cols = []
    for name, field in zip(df.columns, schema.fields):
        c = F.col(f"`{name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rating files: ``userId,movieId,rating,timestamp`` → ``user_id, item_id, rating, epoch_s``."""
    return read_csv(spark, path, schemas.RATINGS_CSV_HEADER, schemas.RATINGS, multi_line=False)


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue files: ``movieId,title,genres`` → ``item_id, title, genres``."""
    return read_csv(spark, path, schemas.MOVIES_CSV_HEADER, schemas.MOVIES)


def read_tags_csv(spark: SparkSession, path: str) -> DataFrame:
    """Tag files: ``userId,movieId,tag,timestamp`` → ``user_id, item_id, tag, epoch_s``."""
    return read_csv(spark, path, schemas.TAGS_CSV_HEADER, schemas.TAGS)


def write_csv(df: DataFrame, path: str, header: tuple[str, ...]) -> None:
    """Write ``df`` as header CSV files in the dialect above, replacing ``path``.

    Each task writes its own part file with its own header line; the readers
    above accept a folder of such parts.
    """
    out = df.toDF(*header)
    (
        out.write.mode("overwrite")
        .options(**_DIALECT)
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("lineSep", "\n")
        .csv(path)
    )
