"""Queries for technical indicators over full price histories and the signals derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from barlake.analytics import signals
from barlake.analytics.backtest import backtest_monthly_signal_portfolio
from barlake.functions.windows import lag_value
from barlake.operators.indicators import (
    with_bar_numbers,
    with_emas,
    with_gains_and_losses,
    with_moving_averages,
    with_returns,
    with_volatility,
)
from barlake.plans.folder import open_tables
from barlake.schemas import SYMBOL


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change, gain or loss, and return relative to the previous close."""
    returns_df = with_gains_and_losses(
        with_returns(with_bar_numbers(open_tables(spark, data_dir).closes()))
    )
    return returns_df.select(
        "date",
        SYMBOL,
        "bar_no",
        "close_price",
        "previous_close",
        datediff("date", lag_value("date")).cast("bigint").alias("days_since"),
        "price_delta",
        "daily_return",
        "gain",
        "loss",
        "avg_gain",
        "avg_loss",
    )


def moving_averages(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[int] = (20, 50, 100, 200),
    spans: Sequence[int] = (12, 26, 200),
) -> DataFrame:
    """Compute simple and exponential moving averages of the close price, including warm-up rows."""
    closes_df = open_tables(spark, data_dir).closes()
    ema_spans = {f"ema{span}": span for span in spans}
    averages_df = with_emas(with_moving_averages(closes_df, periods), ema_spans)
    return averages_df.select(
        *closes_df.columns, *(f"ma{period}" for period in periods), *ema_spans
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, periods: Sequence[int] = (20, 60, 252)
) -> DataFrame:
    """Compute annualised rolling volatility, by default over a trading month, quarter and year."""
    lookbacks = {f"volatility_{period}": period for period in periods}
    return with_volatility(
        with_returns(open_tables(spark, data_dir).closes()), lookbacks
    ).select("date", SYMBOL, *lookbacks)


def rsi_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Gold row as overbought, oversold or neutral."""
    return signals.rsi_zones(open_tables(spark, data_dir).gold())


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive overbought or oversold bars."""
    return signals.find_rsi_streaks(open_tables(spark, data_dir).gold())


def macd_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Gold row as bullish or bearish, with the start date of that regime."""
    return signals.macd_regimes(open_tables(spark, data_dir).gold())


def macd_signal_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which MACD crosses its signal line, indicating a momentum reversal."""
    return signals.find_macd_crossovers(open_tables(spark, data_dir).closes())


def ma_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden and death crosses of the 50-day and 200-day moving averages."""
    return signals.find_moving_average_crossovers(
        open_tables(spark, data_dir).averages()
    )


def cross_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns over 5, 20 and 60 sessions by crossover type."""
    return signals.compute_post_crossover_returns(
        open_tables(spark, data_dir).averages()
    )


def trend_rule_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return from holding a stock between each golden cross and the next death cross."""
    return signals.backtest_crossover_strategy(open_tables(spark, data_dir).averages())


def signal_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a monthly rebalanced portfolio of stocks with bullish indicators against the whole market."""
    return backtest_monthly_signal_portfolio(open_tables(spark, data_dir).gold())
