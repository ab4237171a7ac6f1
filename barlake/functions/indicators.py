"""Technical indicators as window expressions over a symbol's cleaned closes.

Spark evaluates the windows of one projection in as few passes as their nesting allows, so selecting
several indicators together is cheaper than adding them one at a time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import stddev_samp, try_divide, zeroifnull

from barlake.functions.numbers import annualize_volatility, gain
from barlake.functions.windows import rolling_aggregate, rolling_sum


def volatility(daily_return: Column | str, period: int) -> Column:
    """Compute the annualized sample standard deviation of the last ``period`` returns; null if any is missing."""
    return annualize_volatility(rolling_aggregate(stddev_samp, daily_return, period))


def rsi(price_delta: Column, period: int) -> Column:
    """Compute the unsmoothed RSI: gains as a percentage of total absolute change over the last ``period`` rows.

    The result is 100 with no losses, 0 with no gains, and null if the close never changed. A symbol's first row
    counts as zero change.
    """
    gains = gain(price_delta)
    abs_change = zeroifnull(F.abs(price_delta))
    return 100 * try_divide(rolling_sum(gains, period), rolling_sum(abs_change, period))
