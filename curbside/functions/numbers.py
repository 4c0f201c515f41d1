"""Numeric helpers that tolerate non-finite and extreme values from faulty terminals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, rint, when

_BINS_PER_LOG_UNIT = 1000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite: false for NaN and +/-infinity, null for null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and +/-infinity with null."""
    return when(is_finite(value), _to_column(value))


def widen_long(value: Column | str) -> Column:
    """Cast a long to decimal(38,0) so that sums cannot overflow."""
    return _to_column(value).cast("decimal(38,0)")


def try_narrow_to_long(value: Column | str) -> Column:
    """Cast a widened sum back to a long, returning null on overflow."""
    return _to_column(value).try_cast("long")


def wide_sum(value: Column | str) -> Column:
    """Aggregate integers into an exact decimal sum, returning 0 if all values are null."""
    return coalesce(F.sum(widen_long(value)), lit(0))


def total(value: Column | str) -> Column:
    """Aggregate integers into an exact sum: 0 if all values are null, null on 64-bit overflow.

    With a plain sum, two extreme passenger counts could fail a job with an overflow error.
    """
    return try_narrow_to_long(wide_sum(value))


def log_quantiles(log_value: Column, probabilities: Sequence[float]) -> Column:
    """Aggregate log-scale values into an array of quantiles, at a resolution of 0.001.

    At that resolution each group is a histogram of a few thousand bins, regardless of row count.
    Unlike `percentile_approx`, the result does not depend on row order or partitioning.
    """
    binned = rint(log_value * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
    return percentile(binned, list(probabilities))
