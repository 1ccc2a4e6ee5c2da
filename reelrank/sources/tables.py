"""Parquet input tables, read with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas

TABLE_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "tags": schemas.TAGS,
    "rating_feed": schemas.FEED,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the schema's types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, TABLE_SCHEMAS[name])


@dataclass
class Tables:
    """The input tables of one folder, read lazily on first use."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def ratings(self) -> DataFrame:
        return self.get("ratings")

    @property
    def movies(self) -> DataFrame:
        return self.get("movies")

    @property
    def tags(self) -> DataFrame:
        return self.get("tags")

    @property
    def feed(self) -> DataFrame:
        return self.get("rating_feed")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
