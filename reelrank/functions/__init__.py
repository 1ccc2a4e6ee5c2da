"""Column expressions shared by the operators: calendar keys, genre labels and scores."""

from reelrank.functions.calendar import (
    day_compact,
    day_iso,
    epoch_day,
    hour_start,
    local_datetime,
    local_time_text,
    weekday_name,
)
from reelrank.functions.genres import genre_labels, label_count
from reelrank.functions.scores import bad_share_pct, decay_score, is_valid_stars

__all__ = [
    "bad_share_pct",
    "day_compact",
    "day_iso",
    "decay_score",
    "epoch_day",
    "genre_labels",
    "hour_start",
    "is_valid_stars",
    "label_count",
    "local_datetime",
    "local_time_text",
    "weekday_name",
]
