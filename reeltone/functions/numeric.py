"""Numeric expressions that are deterministic across runs and session settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
RANK_DECIMALS = 9


def rounded_sort_key(value: Column, decimals: int = RANK_DECIMALS) -> Column:
    """Scale ``value`` by ``10**decimals`` and round it for use as a sort key.

    The low-order bits of a floating-point sum depend on summation order. Rounding lets
    mathematically equal values tie, so that the next sort key breaks the tie.
    """
    return F.rint(value * 10.0**decimals)


def zero_if_tiny(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values of magnitude below ``tolerance`` with 0 to remove floating-point error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Aggregate function: sum ``value``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def floor_power_of_two(value: Column) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.pow(2, F.length(F.bin(value)) - 1).cast("bigint")


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to UTC days since the epoch, negative before 1970."""
    truncated_days = F.call_function("div", seconds, F.lit(SECONDS_PER_DAY))
    return truncated_days - (seconds % SECONDS_PER_DAY < 0).cast("int")


def epoch_month(seconds: Column) -> Column:
    """Format epoch seconds as a UTC ``YYYY-MM`` month, regardless of the session time zone."""
    return F.date_format(
        F.date_from_unix_date(epoch_day(seconds).try_cast("int")), "yyyy-MM"
    )
