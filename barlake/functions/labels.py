"""Categorical labels derived from symbols and indicator values."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from barlake.functions.numbers import signal_sign
from barlake.functions.windows import lag_value

# Exclusive RSI thresholds for classifying a stock as overbought or oversold.
OVERBOUGHT_ABOVE = 70
OVERSOLD_BELOW = 30


def exchange(symbol: Column) -> Column:
    """Return the exchange suffix after a symbol's last dot, or an empty string if there is none."""
    return when(symbol.contains("."), substring_index(symbol, ".", -1)).otherwise("")


def rsi_zone(
    rsi: Column, upper: float = OVERBOUGHT_ABOVE, lower: float = OVERSOLD_BELOW
) -> Column:
    """Classify RSI as ``overbought``, ``oversold`` or ``neutral`` (thresholds included), preserving nulls."""
    return (
        when(signal_sign(rsi - upper) > 0, "overbought")
        .when(signal_sign(rsi - lower) < 0, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )


def regime(value: Column) -> Column:
    """Return ``bullish`` if positive, ``bearish`` if negative and ``neutral`` if zero, preserving nulls."""
    sign = signal_sign(value)
    return (
        when(sign > 0, "bullish").when(sign < 0, "bearish").when(sign == 0, "neutral")
    )


def label_crossover(spread: Column, up_label: str, down_label: str) -> Column:
    """Label the rows where a spread turns positive or negative; null for all other rows.

    Moving away from zero counts as a crossover. The first row with a non-null spread does not.
    """
    sign = signal_sign(spread)
    sign_changed = sign != lag_value(sign)
    return when(sign_changed, when(sign > 0, up_label).when(sign < 0, down_label))
