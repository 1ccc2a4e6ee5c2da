"""Sources and sinks: Parquet tables, CSV files, staged tables and work folders."""

from reelrank.sources.csv import read_movies_csv, read_ratings_csv, read_tags_csv, write_csv
from reelrank.sources.tables import Tables, load_tables, read_table
from reelrank.sources.workspace import shared_folder

__all__ = [
    "Tables",
    "load_tables",
    "read_movies_csv",
    "read_ratings_csv",
    "read_table",
    "read_tags_csv",
    "shared_folder",
    "write_csv",
]
