"""Window expressions partitioned by symbol and ordered by date.

The input must have one row per symbol and date. Partition size is then bounded by the number of dates,
regardless of the row count before deduplication. All expressions share one shuffle and one sort.

Spark recomputes a sliding frame's aggregate for every row, so long frames are composed from short
blocks: a 200-row sum reads one 25-row frame and eight block totals. Unlike differencing cumulative
sums, this never subtracts, so an outlier leaves no rounding error once it is out of the frame.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    last,
    lead,
    row_number,
    when,
)

from barlake.schemas import SYMBOL

_SUM_BLOCK_ROWS = 25


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy(SYMBOL).orderBy("date")


def trailing_window(window_size: int) -> WindowSpec:
    """Return a window over the last ``window_size`` rows, including the current row."""
    return symbol_window().rowsBetween(1 - window_size, Window.currentRow)


def so_far() -> WindowSpec:
    """Return an expanding window over all rows up to and including the current row."""
    return symbol_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_symbol_window() -> WindowSpec:
    """Return a window over all of a symbol's rows. Spark aggregates this frame once per symbol."""
    return symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def bar_number() -> Column:
    """Return the 1-based row number within the symbol's series."""
    return row_number().over(symbol_window()).cast("bigint")


def lag_value(value: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows before the current row."""
    return lag(value, offset).over(symbol_window())


def lead_value(value: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` rows after the current row."""
    return lead(value, offset).over(symbol_window())


def previous_positive(value: Column) -> Column:
    """Return the most recent positive value among all preceding rows."""
    preceding_window = symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    return last(when(value > 0, value), ignorenulls=True).over(preceding_window)


def forward_fill(value: Column | str) -> Column:
    """Fill nulls with the most recent non-null value."""
    return last(value, ignorenulls=True).over(so_far())


def fill_gaps(value: Column | str) -> Column:
    """Forward-fill nulls, then backward-fill any that remain.

    Only leading nulls remain after the forward fill, so they take the first non-null value in the
    series. Looking it up that way avoids a shrinking frame, which takes quadratic time.
    """
    return coalesce(
        forward_fill(value),
        first(value, ignorenulls=True).over(unbounded_symbol_window()),
    )


def streak_start_date(state: Column) -> Column:
    """Return the start date of the current run of consecutive rows with the same state, using null-safe equality."""
    is_streak_start = lag_value("date").isNull() | ~state.eqNullSafe(lag_value(state))
    return forward_fill(when(is_streak_start, col("date")))


def rolling_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str, window_size: int
) -> Column:
    """Aggregate the last ``window_size`` values; null if any is missing. Intended for short frames."""
    window = trailing_window(window_size)
    return when(count(value).over(window) == window_size, agg_func(value).over(window))


def rolling_sum(value: Column | str, window_size: int) -> Column:
    """Return the sum of the last ``window_size`` values, or null if any is missing."""
    return reduce(
        add, block_aggregates(F.sum, value, block_sizes(window_size, _SUM_BLOCK_ROWS))
    )


def rolling_mean(value: Column | str, window_size: int) -> Column:
    """Return the mean of the last ``window_size`` values, or null if any is missing."""
    return rolling_sum(value, window_size) / window_size


def block_sizes(window_size: int, block_size: int) -> list[int]:
    """Split a frame of ``window_size`` rows into full blocks plus any remainder, and return their sizes."""
    if window_size < 1:
        raise ValueError(f"a rolling window needs at least one row, not {window_size}")
    return [
        min(block_size, window_size - start)
        for start in range(0, window_size, block_size)
    ]


def block_aggregates(
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    sizes: Sequence[int],
) -> list[Column]:
    """Aggregate consecutive blocks going back from the current row; null for a block with a missing value."""
    aggs_by_size = {
        size: rolling_aggregate(agg_func, value, size) for size in set(sizes)
    }
    if len(sizes) == 1:
        return list(aggs_by_size.values())
    window = symbol_window()
    return [
        lag(aggs_by_size[size], offset).over(window)
        for size, offset in zip(sizes, accumulate(sizes, initial=0))
    ]
