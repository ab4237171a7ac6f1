"""Portfolio backtest driven by technical indicator signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    lit,
    product,
    try_divide,
    when,
    zeroifnull,
)

from barlake.functions.numbers import signal_sign
from barlake.functions.windows import lead_value, lag_value
from barlake.operators.indicators import plausible_return
from barlake.schemas import SYMBOL

START_VALUE = 100.0


def backtest_monthly_signal_portfolio(gold: DataFrame) -> DataFrame:
    """Return the daily value and drawdown of a portfolio of bullish stocks, with an all-stock benchmark.

    A month's ``candidates`` are the symbols with a Gold row in the previous month. Its ``members`` are those
    whose last such row has the 50-row moving average above the 200-row one and a positive MACD. Positions are
    rebalanced to equal weights at the start of each month, with no transaction costs. Implausible returns and
    missing days leave a position unchanged.

    Each bar is converted to its gain on an initial position of 1, so the data is aggregated to one row per
    date before compounding.
    """
    daily_gains = (
        _compute_position_gains(gold)
        .groupBy("month", "date")
        .agg(
            expr("sum(IF(held_as IS NOT NULL, gain, 0)) AS benchmark_gain"),
            expr("sum(IF(held_as, gain, 0)) AS portfolio_gain"),
            count("closes_month_as").alias("next_candidates"),
            count_if("closes_month_as").alias("next_members"),
        )
    )
    previous_month_window = Window.orderBy("month").rangeBetween(-1, -1)
    gains_with_counts = daily_gains.withColumns(
        {
            name: zeroifnull(F.sum(f"next_{name}").over(previous_month_window))
            for name in ("candidates", "members")
        }
    )
    daily_values = gains_with_counts.select(
        "date",
        "candidates",
        "members",
        _portfolio_value("portfolio_gain", "members").alias("portfolio_value"),
        _portfolio_value("benchmark_gain", "candidates").alias("benchmark_value"),
    )
    peak = greatest(
        F.max("portfolio_value").over(Window.orderBy("date")), lit(START_VALUE)
    )
    return daily_values.withColumn("drawdown", col("portfolio_value") / peak - 1)


def _compute_position_gains(gold: DataFrame) -> DataFrame:
    """Compute each row's ``gain`` and the month-end bullish signals.

    ``held_as`` is the signal at the end of the previous month. ``closes_month_as`` is the current signal,
    set only on a symbol's last row of the month.
    """
    is_bullish = (signal_sign(expr("ma50 - ma200")) > 0) & (
        signal_sign(col("macd")) > 0
    )
    signals = gold.select(
        "date",
        SYMBOL,
        expr("12 * year(date) + month(date) AS month"),
        zeroifnull(plausible_return()).alias("move"),
        is_bullish.eqNullSafe(True).alias("bullish"),
    )
    month = col("month")
    month_window = Window.partitionBy(SYMBOL, "month").orderBy("date")
    previous_value = product(col("move") + 1).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_signals = {
        "held_as": when(lag_value(month) == month - 1, lag_value("bullish")),
        "closes_month_as": when(~lead_value(month).eqNullSafe(month), col("bullish")),
    }
    return signals.withColumns(boundary_signals).withColumns(
        {
            "held_as": first("held_as").over(month_window),
            "gain": coalesce(previous_value, lit(1)) * col("move"),
        }
    )


def _portfolio_value(gain_col: str, position_count_col: str) -> Column:
    """Compound ``START_VALUE`` by the daily return: the day's gain over the prior value of the month's positions."""
    prior_days_window = (
        Window.partitionBy("month")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_value = col(position_count_col) + zeroifnull(
        F.sum(gain_col).over(prior_days_window)
    )
    return START_VALUE * product(
        1 + zeroifnull(try_divide(gain_col, prior_value))
    ).over(Window.orderBy("date"))
