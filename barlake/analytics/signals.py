"""Trading signals derived from technical indicators, and their forward returns.

Like Gold, signals start on a symbol's 200th row. Each report makes a single pass over Gold rows or
over ``indicators``, which holds closes with their indicator columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    last,
    lit,
    struct,
)

from barlake.functions.labels import label_crossover, regime, rsi_zone
from barlake.functions.numbers import relative_change
from barlake.functions.windows import (
    lead_value,
    lag_value,
    streak_start_date,
    unbounded_symbol_window,
)
from barlake.operators.indicators import (
    drop_warm_up_rows,
    with_bar_numbers,
    with_emas,
    with_macd,
)
from barlake.schemas import SYMBOL

MACD_SIGNAL_SPAN = 9


def rsi_zones(gold: DataFrame) -> DataFrame:
    """Return the RSI and its zone for each Gold row."""
    return gold.select("date", SYMBOL, "rsi", rsi_zone(col("rsi")).alias("zone"))


def find_rsi_streaks(gold: DataFrame) -> DataFrame:
    """Find streaks of consecutive overbought or oversold bars, with the most extreme RSI of each."""
    zones = rsi_zones(gold).withColumns(
        {
            "start_date": streak_start_date(col("zone")),
            "is_last": lead_value("date").isNull(),
        }
    )
    return (
        zones.filter("zone != 'neutral'")
        .groupBy(SYMBOL, "zone", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            expr("IF(zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi"),
            bool_or("is_last").alias("ongoing"),
        )
    )


def macd_regimes(gold: DataFrame) -> DataFrame:
    """Return the MACD, its regime and the regime's start date for each Gold row."""
    regimes = gold.select("date", SYMBOL, "macd", regime(col("macd")).alias("regime"))
    return regimes.withColumn("since_date", streak_start_date(col("regime")))


def find_macd_crossovers(
    closes: DataFrame, signal_span: int = MACD_SIGNAL_SPAN
) -> DataFrame:
    """Find the days on which MACD crosses its signal line (the EMA of MACD)."""
    macd_lines = drop_warm_up_rows(
        with_emas(with_macd(closes), {"signal_line": signal_span}, value="macd")
    )
    direction = label_crossover(expr("macd - signal_line"), "up", "down")
    crossovers = macd_lines.select(
        "date", SYMBOL, direction.alias("direction"), "macd", "signal_line"
    )
    return crossovers.filter("direction IS NOT NULL")


def with_cross_type(indicators: DataFrame) -> DataFrame:
    """Add ``cross_type``, which is set on rows where ``ma50`` crosses ``ma200`` and null otherwise."""
    return indicators.withColumn(
        "cross_type", label_crossover(expr("ma50 - ma200"), "golden", "death")
    )


def find_moving_average_crossovers(indicators: DataFrame) -> DataFrame:
    """Find golden and death crosses, where the 50-row moving average crosses above or below the 200-row one."""
    crossovers = with_cross_type(indicators).filter("cross_type IS NOT NULL")
    return crossovers.select(
        "date", SYMBOL, "cross_type", "close_price", "ma50", "ma200"
    )


def compute_post_crossover_returns(
    indicators: DataFrame, horizons: Sequence[int] = (5, 20, 60)
) -> DataFrame:
    """Summarize forward returns after golden and death crosses for each horizon, measured in rows."""
    forward_returns = [
        struct(
            lit(horizon).alias("horizon"),
            relative_change(lead_value("close_price", horizon), "close_price").alias(
                "outcome"
            ),
        )
        for horizon in horizons
    ]
    return (
        with_cross_type(indicators)
        .select("cross_type", array(*forward_returns).alias("outcomes"))
        .filter("cross_type IS NOT NULL")
        .select("cross_type", inline("outcomes"))
        .filter("outcome IS NOT NULL")
        .groupBy("cross_type", "horizon")
        .agg(
            count("*").alias("crosses"),
            expr("count_if(outcome > 0) AS rises"),
            avg("outcome").alias("mean_return"),
            F.min("outcome").alias("worst_return"),
            F.max("outcome").alias("best_return"),
        )
    )


def backtest_crossover_strategy(indicators: DataFrame) -> DataFrame:
    """Backtest buying at a golden cross and selling at the next death cross.

    Open positions are valued at the symbol's last close.
    """
    bar = struct("bar_no", "date", "close_price")
    crossovers = (
        with_cross_type(with_bar_numbers(indicators))
        .select(
            "date",
            SYMBOL,
            "cross_type",
            bar.alias("entry"),
            last(bar).over(unbounded_symbol_window()).alias("final"),
        )
        .filter("cross_type IS NOT NULL")
    )
    # Deduplicate consecutive crossovers of the same type so each golden cross is followed by its exit.
    alternating = crossovers.withColumn("before", lag_value("cross_type")).filter(
        "cross_type IS DISTINCT FROM before"
    )
    return (
        alternating.withColumn("sale", lead_value("entry"))
        .filter("cross_type = 'golden'")
        .withColumn("exit", coalesce("sale", "final"))
        .selectExpr(
            SYMBOL,
            "entry.date AS entry_date",
            "exit.date AS exit_date",
            "entry.close_price AS entry_close",
            "exit.close_price AS exit_close",
            "exit.bar_no - entry.bar_no AS bars_held",
            "try_divide(exit.close_price, entry.close_price) - 1 AS holding_return",
            "sale IS NULL AS still_open",
        )
    )
