"""reelrank: rule-based movie recall and rating profiling on Spark.

The package turns a rating history, a movie catalogue, free-text tags and a
live rating feed into the tables a recommender's recall stage needs: weekly
top lists, quality-gated lists, time-decayed hourly hot lists, genre
distributions and clean, deduplicated ingest tables.

Every operator is a function from DataFrames to a lazy DataFrame built from
built-in Spark expressions, so Catalyst can prune columns, push filters into
the Parquet scan and plan partial aggregation.
"""

__version__ = "0.1.0"
