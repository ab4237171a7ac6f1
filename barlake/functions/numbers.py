"""Numeric expressions for prices, returns and counts."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    covar_pop,
    lit,
    nanvl,
    pmod,
    shiftright,
    stddev_pop,
    try_divide,
    when,
)

TRADING_DAYS_PER_YEAR = 252

# Signals are evaluated at this many decimal places, so floating-point noise never triggers one.
SIGNAL_DECIMALS = 6

# Rankings compare values at this many decimal places, so floating-point noise never breaks a tie.
RANKING_DECIMALS = 9


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark treats NaN as greater than any other number."""
    return nanvl(value, lit(None))


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return the fractional change ``value / base - 1``, or null if the base is 0."""
    return try_divide(value, base) - 1


def gain(change: Column) -> Column:
    """Return the change if it is positive, or 0 if it is non-positive or null."""
    return when(change > 0, change).otherwise(0.0)


def loss(change: Column) -> Column:
    """Return the magnitude of a negative change, or 0 if the change is non-negative or null."""
    return gain(-change)


def annualize_volatility(daily_stddev: Column) -> Column:
    """Annualize the standard deviation of daily returns."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def signal_sign(value: Column) -> Column:
    """Return the sign (1, -1 or 0) of the value at ``SIGNAL_DECIMALS`` decimal places, preserving nulls."""
    threshold = 0.5 / 10**SIGNAL_DECIMALS
    return (value >= threshold).cast("int") - (value <= -threshold).cast("int")


def round_for_ranking(value: Column | str) -> Column:
    """Round the value to the precision used for ranking."""
    return F.round(value, RANKING_DECIMALS)


def varies(value: Column | str) -> Column:
    """Return an aggregate that checks whether the group has more than one distinct value."""
    return F.max(value) != F.min(value)


def subtract_group_min(col_name: str, *partition_cols: Column | str) -> Column:
    """Subtract the group minimum from each value, leaving variance and correlation unchanged.

    The returns of a price that grows at a fixed rate differ only in their least significant bits. Subtracting
    the minimum preserves those bits exactly, whereas subtracting the mean would leave mostly rounding error.
    """
    return col(col_name) - F.min(col_name).over(Window.partitionBy(*partition_cols))


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return an aggregate for the Pearson correlation of two non-null columns; null if either is constant."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        varies(left) & varies(right), try_divide(covar_pop(left, right), stddev_product)
    )


def bitmap_word_index(value: Column | str) -> Column:
    """Return the index of the 64-bit bitmap word that holds an integer; see ``bitmap_bit_mask``."""
    return shiftright(value, 6)


def bitmap_bit_mask(value: Column | str) -> Column:
    """Return an integer's single-bit mask within the word given by ``bitmap_word_index``.

    Combining a word's masks with ``bit_or`` and counting the set bits gives an exact distinct count
    while shuffling only one row per word.
    """
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(value, 64).cast("int")
    )
