"""Numeric column functions: lenient parsing, hourly totals and weights."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.functions.geo import is_finite

HOUR_PREFIX = "HR_"

# Default weights of the underserved score: population, demand, distance.
DEFAULT_WEIGHTS = (0.3, 0.4, 0.3)
# Weight given to each factor when the user's weights sum to zero.
ZERO_TOTAL_WEIGHT = 0.333


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove white space at both ends of a text value."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


#: Decimal numbers as people and services write them; type suffixes and
#: hexadecimal forms, which a cast would take, are not among them.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

#: The values of a double that are no numbers, as text.
NOT_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"


def lenient_double(c: str | Column) -> Column:
    """Parse text as a double; empty, unparsable or non-finite text gives NULL."""
    text = strip_space(c)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(is_finite(value), value)


def lenient_number(c: str | Column, type_name: str) -> Column:
    """Parse text as any numeric type; empty or unparsable text gives NULL."""
    text = strip_space(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(type_name))


def hour_columns(df: DataFrame, prefix: str = HOUR_PREFIX) -> list[str]:
    """Names of the hourly count columns (case-sensitive prefix match)."""
    return [c for c in df.columns if c.startswith(prefix)]


def require_hour_columns(df: DataFrame, prefix: str = HOUR_PREFIX) -> list[str]:
    cols = hour_columns(df, prefix)
    if not cols:
        raise ValueError(f"no column of the table starts with {prefix!r}")
    return cols


def row_total(cols: list[str]) -> Column:
    """Sum of the columns with '+': one NULL value makes the whole total NULL."""
    return reduce(add, [F.col(c) for c in cols])


def truncate_to_long(c: str | Column) -> Column:
    """Drop the fraction toward zero and give a bigint; NULL stays NULL."""
    return _col(c).cast("long")


def normalize_weights(w_pop: float, w_on: float, w_dist: float) -> tuple[float, float, float]:
    """Scale user weights to sum to one; a zero total gives 0.333 each.

    Weights outside 0 to 1 are rejected, and so is NaN.
    """
    weights = (float(w_pop), float(w_on), float(w_dist))
    if not all(0 <= w <= 1 for w in weights):
        raise ValueError(f"weights must lie between 0 and 1: {weights}")
    total = weights[0] + weights[1] + weights[2]
    if total > 0:
        return (weights[0] / total, weights[1] / total, weights[2] / total)
    return (ZERO_TOTAL_WEIGHT, ZERO_TOTAL_WEIGHT, ZERO_TOTAL_WEIGHT)


def weighted_score(
    p_norm: str | Column,
    b_norm: str | Column,
    d_norm: str | Column,
    weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
) -> Column:
    """w_pop*p + w_on*b + w_dist*d, added left to right in double arithmetic."""
    w_pop, w_on, w_dist = weights
    return (
        F.lit(float(w_pop)) * _col(p_norm)
        + F.lit(float(w_on)) * _col(b_norm)
        + F.lit(float(w_dist)) * _col(d_norm)
    )


def weighted_score_columns(
    p_norm: str | Column,
    b_norm: str | Column,
    d_norm: str | Column,
    w_pop: str | Column,
    w_on: str | Column,
    w_dist: str | Column,
) -> Column:
    """As ``weighted_score`` with the weights taken from columns."""
    return (
        _col(w_pop) * _col(p_norm)
        + _col(w_on) * _col(b_norm)
        + _col(w_dist) * _col(d_norm)
    )
