"""Technical indicators over cleaned closes: one row per symbol and date, with nulls filled.

All windows are measured in rows, not calendar days. Each function adds columns and keeps the existing ones, so
they chain with ``DataFrame.transform``. None of them shuffles input that is already partitioned by symbol.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    last,
    lit,
    var_pop,
    when,
)

from barlake.functions.indicators import rsi, volatility
from barlake.functions.numbers import annualize_volatility, gain, loss, relative_change
from barlake.functions.windows import (
    bar_number,
    block_aggregates,
    block_sizes,
    lead_value,
    lag_value,
    rolling_mean,
)
from barlake.schemas import GOLD, INDICATOR_COLUMNS, SYMBOL

# Periods of the Gold indicators, in rows.
MEDIUM_TREND_PERIOD = 50
LONG_TREND_PERIOD = 200
VOLATILITY_PERIOD = 20
RSI_PERIOD = 14
MACD_FAST_SPAN = 12
MACD_SLOW_SPAN = 26

# A symbol's Gold rows start once its longest moving average has a full window.
FIRST_GOLD_BAR = LONG_TREND_PERIOD

# Market statistics treat an absolute daily return above this threshold as a bad print.
MAX_PLAUSIBLE_RETURN = 0.5

# Upper bound on exponential weights, leaving ample headroom to multiply by prices without overflowing a double.
_MAX_EMA_WEIGHT = 1e150

# History that has decayed to this weight is negligible at double precision.
_NEGLIGIBLE_EMA_WEIGHT = 1e-50


def with_bar_numbers(closes: DataFrame) -> DataFrame:
    """Add ``bar_no``, the row number within each symbol's history, unless it already exists."""
    return (
        closes
        if "bar_no" in closes.columns
        else closes.withColumn("bar_no", bar_number())
    )


def drop_warm_up_rows(df: DataFrame) -> DataFrame:
    """Drop the rows before each symbol's 200th. Apply this last, since the indicators depend on those rows."""
    return with_bar_numbers(df).filter(col("bar_no") >= FIRST_GOLD_BAR)


def get_last_n_rows(df: DataFrame, n: int = 1) -> DataFrame:
    """Return each symbol's last ``n`` rows without a descending sort."""
    return (
        df.withColumn("_later", lead_value("date", n))
        .filter("_later IS NULL")
        .drop("_later")
    )


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_close``, ``price_delta`` and ``daily_return``, which is null if the previous close is zero."""
    return closes.withColumn("previous_close", lag_value("close_price")).withColumns(
        {
            "price_delta": expr("close_price - previous_close"),
            "daily_return": relative_change("close_price", "previous_close"),
        }
    )


def plausible_return() -> Column:
    """Return ``daily_return``, or null if it is large enough to be treated as a bad print."""
    return when(F.abs("daily_return") <= MAX_PLAUSIBLE_RETURN, col("daily_return"))


def get_plausible_returns(closes: DataFrame) -> DataFrame:
    """Return ``daily_return`` by symbol and date, excluding null returns and bad prints."""
    return (
        with_returns(closes)
        .filter(plausible_return().isNotNull())
        .select(SYMBOL, "date", "daily_return")
    )


def with_moving_averages(
    closes: DataFrame, periods: Sequence[int] = (MEDIUM_TREND_PERIOD, LONG_TREND_PERIOD)
) -> DataFrame:
    """Add ``ma<period>``, the simple moving average of the close, for each period; null until the window is full."""
    return closes.withColumns(
        {f"ma{period}": rolling_mean("close_price", period) for period in periods}
    )


def with_volatility(
    returns: DataFrame, periods: Mapping[str, int] | None = None
) -> DataFrame:
    """Add the annualised rolling standard deviation of returns to the output of ``with_returns``.

    ``periods`` maps each new column to its window size; the default is Gold's ``volatility``.
    """
    window_exprs, pooled_exprs = {}, {}
    for name, period in (periods or {"volatility": VOLATILITY_PERIOD}).items():
        sizes = block_sizes(period, VOLATILITY_PERIOD)
        if len(sizes) == 1:
            window_exprs[name] = volatility("daily_return", period)
        else:
            window_exprs[name] = array(
                *block_aggregates(var_pop, "daily_return", sizes)
            )
            window_exprs[f"_means_{name}"] = array(
                *block_aggregates(avg, "daily_return", sizes)
            )
            pooled_exprs[name] = annualize_volatility(
                _pooled_stddev(f"`_means_{name}`", f"`{name}`", sizes)
            )
    return (
        returns.withColumns(window_exprs)
        .withColumns(pooled_exprs)
        .drop(*(f"_means_{name}" for name in pooled_exprs))
    )


def _pooled_stddev(means: str, variances: str, sizes: Sequence[int]) -> Column:
    """Compute the overall sample standard deviation from the within-block and between-block sums of squares.

    Means are shifted by the first block's mean, so constant returns give 0 rather than floating-point noise.
    """
    shifts = [
        (size, f"({means}[{i}] - {means}[0])") for i, size in enumerate(sizes) if i
    ]
    within = " + ".join(f"{size} * {variances}[{i}]" for i, size in enumerate(sizes))
    between = " + ".join(f"{size} * {shift} * {shift}" for size, shift in shifts)
    shift_sum = " + ".join(f"{size} * {shift}" for size, shift in shifts)
    return expr(
        f"sqrt(({within} + {between} - ({shift_sum}) * ({shift_sum}) / {sum(sizes)}) / {sum(sizes) - 1})"
    )


def with_gains_and_losses(returns: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``gain``, ``loss`` and their rolling means ``avg_gain`` and ``avg_loss`` to the output of ``with_returns``."""
    delta = col("price_delta")
    return returns.withColumns({"gain": gain(delta), "loss": loss(delta)}).withColumns(
        {
            "avg_gain": rolling_mean("gain", period),
            "avg_loss": rolling_mean("loss", period),
        }
    )


def with_rsi(returns: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``rsi`` to the output of ``with_returns``."""
    return returns.withColumn("rsi", rsi(col("price_delta"), period))


def with_emas(
    df: DataFrame,
    spans: Mapping[str, int],
    value: str = "close_price",
    starts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add an exponential moving average (EMA) of ``value`` for each column name and span.

    Each EMA is seeded with the symbol's first value and uses the smoothing factor ``2 / (span + 1)``.
    To resume an EMA instead, ``starts`` maps its name to a column holding its value on the first row, or null.

    The recurrence ``y[t] = a * x[t] + (1 - a) * y[t-1]`` is a running sum of ``a * x[t] * g[t]`` divided
    by ``g[t] = (1 - a) ** -t``, so a built-in window function computes it without leaving the JVM.
    """
    if any(span < 2 for span in spans.values()):
        raise ValueError(
            f"an exponential average needs a span of at least 2: {dict(spans)}"
        )
    df = df.withColumn("_row", bar_number() - 1)
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    while decays:
        # The fastest decay sets the chunk size; slower ones share it if they become negligible within one chunk.
        chunk_size = int(math.log(_MAX_EMA_WEIGHT) / -math.log(min(decays.values())))
        batch_decays = {
            name: decay
            for name, decay in decays.items()
            if decay**chunk_size < _NEGLIGIBLE_EMA_WEIGHT
        }
        df = _with_decayed_sums(df, value, batch_decays, chunk_size, starts or {})
        decays = {
            name: decay for name, decay in decays.items() if name not in batch_decays
        }
    return df.drop("_row")


def _with_decayed_sums(
    df: DataFrame,
    value: str,
    decays: Mapping[str, float],
    chunk_size: int,
    starts: Mapping[str, str],
) -> DataFrame:
    """Add EMAs, resetting the weights every ``chunk_size`` rows to avoid overflow and carrying the last sum forward."""
    df = df.selectExpr(
        "*", f"_row DIV {chunk_size} AS _stretch", f"_row % {chunk_size} AS _step"
    )
    chunk_window = (
        Window.partitionBy(SYMBOL, "_stretch")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Equivalent to ordering by date, but matches the existing sort order to avoid another sort.
    preceding_window = (
        Window.partitionBy(SYMBOL)
        .orderBy("_stretch", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    weights, sums, averages = {}, {}, {}
    for name, decay in decays.items():
        weights[f"_g_{name}"] = expr(f"pow({decay!r}D, -_step)")
        seed = f"coalesce(`{starts.get(name, value)}`, `{value}`)"
        term = expr(f"IF(_row = 0, {seed}, {1 - decay!r}D * `{value}`) * `_g_{name}`")
        sums[f"_s_{name}"] = F.sum(term).over(chunk_window)
        carry_out = expr(
            f"IF(_step = {chunk_size - 1}, {decay!r}D * `_s_{name}` / `_g_{name}`, NULL)"
        )
        carry_in = coalesce(
            last(carry_out, ignorenulls=True).over(preceding_window), lit(0.0)
        )
        averages[name] = (col(f"_s_{name}") + carry_in) / col(f"_g_{name}")
    return (
        df.withColumns(weights)
        .withColumns(sums)
        .withColumns(averages)
        .drop("_stretch", "_step", *weights, *sums)
    )


def with_macd(
    closes: DataFrame,
    fast: int = MACD_FAST_SPAN,
    slow: int = MACD_SLOW_SPAN,
    starts: Sequence[str] = (),
) -> DataFrame:
    """Add ``macd``: the fast EMA of the close minus the slow EMA, seeded from the ``starts`` columns if given."""
    return (
        with_emas(
            closes,
            {"_fast": fast, "_slow": slow},
            starts=dict(zip(("_fast", "_slow"), starts)),
        )
        .withColumn("macd", expr("_fast - _slow"))
        .drop("_fast", "_slow")
    )


def with_rolling_indicators(closes: DataFrame) -> DataFrame:
    """Add ``bar_no`` and the Gold indicators that need only the last 200 rows (all except MACD)."""
    close = col("close_price")
    previous_close = lag_value("close_price")
    daily_return = relative_change(close, previous_close)
    return with_bar_numbers(closes).withColumns(
        {
            "daily_return": daily_return,
            "ma50": rolling_mean(close, MEDIUM_TREND_PERIOD),
            "ma200": rolling_mean(close, LONG_TREND_PERIOD),
            "volatility": volatility(daily_return, VOLATILITY_PERIOD),
            "rsi": rsi(close - previous_close, RSI_PERIOD),
        }
    )


def with_indicators(closes: DataFrame) -> DataFrame:
    """Add ``bar_no`` and the six Gold indicators, each populated from the first row where it is defined."""
    return with_macd(with_rolling_indicators(closes))


def with_gold_columns(closes: DataFrame) -> DataFrame:
    """Add the six indicators as a left join to Gold would: null before the symbol's 200th row."""
    in_gold = col("bar_no") >= FIRST_GOLD_BAR
    masked = [when(in_gold, col(name)).alias(name) for name in INDICATOR_COLUMNS]
    return with_indicators(closes).select(*closes.columns, *masked)


def gold_rows(
    silver: DataFrame, ema_starts: Sequence[str] = (), extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build Gold rows from Silver, keeping ``extra_columns``. Symbols with under 200 rows or no close are omitted.

    If the input starts partway through a symbol's history, the ``ema_starts`` columns hold the two MACD
    EMAs on the first row.
    """
    closes = silver.select(
        "date", SYMBOL, "close_price", *ema_starts, *extra_columns
    ).filter("close_price IS NOT NULL")
    return drop_warm_up_rows(
        with_macd(with_rolling_indicators(closes), starts=ema_starts)
    ).select(*GOLD.columns, *extra_columns)


def get_latest_gold_rows(closes: DataFrame) -> DataFrame:
    """Return each symbol's latest Gold row with its close. Only MACD is computed over the full history."""
    recent = get_last_n_rows(with_macd(closes), LONG_TREND_PERIOD)
    return drop_warm_up_rows(get_last_n_rows(with_rolling_indicators(recent)))
