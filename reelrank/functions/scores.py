"""Scores and rating checks used by the recall rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_GRAVITY = 1.8

# The ten valid star values: half stars from 0.5 to 5.0.
VALID_STARS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decay_score(votes: Column | str, age_hours: Column | str, gravity: float | Column = DEFAULT_GRAVITY) -> Column:
    """Hacker-News style time decay: ``(votes - 1) / (age_hours + 2) ^ gravity``.

    Any null input gives null.
    """
    g = gravity if isinstance(gravity, Column) else F.lit(float(gravity))
    return (_col(votes) - F.lit(1.0)) / F.pow(_col(age_hours) + F.lit(2.0), g)


def bad_share_pct(n_bad: Column | str, n_ratings: Column | str) -> Column:
    """``100 * n_bad / n_ratings`` as a double; null when ``n_ratings`` is 0."""
    return F.try_divide(F.lit(100.0) * _col(n_bad).cast("double"), _col(n_ratings).cast("double"))


def is_valid_stars(rating: Column | str) -> Column:
    """True when the rating is one of the ten half-star values."""
    return _col(rating).isin(*VALID_STARS)
