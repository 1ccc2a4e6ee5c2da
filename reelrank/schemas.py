"""Fixed schemas of the input tables and the header names of their CSV files."""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
])

FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

# Column names used by the public rating-dataset CSV files, in file order.
RATINGS_CSV_HEADER = ("userId", "movieId", "rating", "timestamp")
MOVIES_CSV_HEADER = ("movieId", "title", "genres")
TAGS_CSV_HEADER = ("userId", "movieId", "tag", "timestamp")

ENRICHED_COLUMNS = ("user_id", "item_id", "rating", "epoch_s", "title", "genres", "day", "weekday")
