"""Return and risk metrics for individual stocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    expr,
    first,
    greatest,
    last,
    least,
    max_by,
    min_by,
    size,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from barlake.functions.numbers import (
    annualize_volatility,
    round_for_ranking,
    relative_change,
)
from barlake.functions.windows import (
    lead_value,
    lag_value,
    streak_start_date,
    symbol_window,
    so_far,
    unbounded_symbol_window,
)
from barlake.operators.dimension import with_groups
from barlake.operators.indicators import (
    drop_warm_up_rows,
    with_returns,
    with_volatility,
)
from barlake.operators.ranking import with_row_numbers, with_rank_from_top
from barlake.schemas import SYMBOL
from barlake.sources.scratch import materialize

DAYS_IN_52_WEEKS = 364


def get_month_end_rows(df: DataFrame) -> DataFrame:
    """Return each symbol's last row per calendar month, with the month's first day as ``month``."""
    with_month = df.withColumns(
        {"month": trunc("date", "month"), "_next": trunc(lead_value("date"), "month")}
    )
    return with_month.filter("month IS DISTINCT FROM _next").drop("_next")


def compute_month_end_returns(
    closes: DataFrame, lookback_months: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Compute trailing returns at each month end, relative to the last close ``lookback_months`` earlier."""
    month_window = Window.partitionBy(SYMBOL).orderBy("month_no")

    def trailing_return(months: int) -> Column:
        base_close = last("close_price").over(
            month_window.rangeBetween(Window.unboundedPreceding, -months)
        )
        return relative_change("close_price", base_close).alias(f"return_{months}m")

    month_ends = get_month_end_rows(closes).withColumn(
        "month_no", expr("year(month) * 12 + month(month)")
    )
    return month_ends.select(
        SYMBOL, "month", "date", "close_price", *map(trailing_return, lookback_months)
    )


def compute_yearly_performance(closes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute the return, volatility, best and worst daily return, and sector rank per symbol and year."""
    yearly_stats = (
        with_returns(closes)
        .groupBy(SYMBOL, year("date").alias("year"))
        .agg(
            count("*").alias("bars"),
            relative_change(
                max_by("close_price", "date"),
                min_by(coalesce("previous_close", "close_price"), "date"),
            ).alias("year_return"),
            F.max("daily_return").alias("best_day"),
            F.min("daily_return").alias("worst_day"),
            annualize_volatility(stddev_samp("daily_return")).alias("volatility"),
        )
    )
    stats_with_sector = materialize(with_groups(yearly_stats, stocks, ["sector"]))
    return with_rank_from_top(
        stats_with_sector, ["sector", "year"], round_for_ranking("year_return")
    ).selectExpr(
        SYMBOL,
        "year",
        "sector",
        "bars",
        "year_return",
        "best_day",
        "worst_day",
        "volatility",
        "rank AS sector_rank",
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date, breaking ties by earliest trough."""
    trough = struct("drawdown", "date", "close_price", "peak", "peak_date")
    sort_key = when(
        expr("drawdown > 0"), struct(round_for_ranking("drawdown"), -unix_date("date"))
    )
    return (
        closes.filter("close_price > 0")
        .withColumn("peak", F.max("close_price").over(so_far()))
        .withColumns(
            {
                "peak_date": streak_start_date(col("peak")),
                "drawdown": expr("1 - close_price / peak"),
            }
        )
        .withColumn("trough", max_by(trough, sort_key).over(unbounded_symbol_window()))
        .filter(
            "date = trough.date OR (date > trough.date AND close_price >= trough.peak)"
        )
        .groupBy(SYMBOL, "trough")
        .agg(expr("min(IF(date > trough.date, date, NULL)) AS recovery_date"))
        .selectExpr(
            SYMBOL,
            "trough.drawdown AS max_drawdown",
            "trough.peak_date AS peak_date",
            "trough.peak AS peak_close",
            "trough.date AS trough_date",
            "trough.close_price AS trough_close",
            "recovery_date",
        )
    )


def find_breakouts(
    closes: DataFrame, lookback_days: int = DAYS_IN_52_WEEKS
) -> DataFrame:
    """Find closes above or below all closes in the prior ``lookback_days``, once a symbol has that much history."""
    closes_with_age = closes.withColumn(
        "age", datediff("date", first("date").over(so_far()))
    )
    return (
        _with_lookback_range(closes_with_age, lookback_days)
        .filter(col("age") >= lookback_days)
        .filter("close_price > highest OR close_price < lowest")
        .selectExpr(
            "date",
            SYMBOL,
            "IF(close_price > highest, 'high', 'low') AS kind",
            "close_price",
            "IF(close_price > highest, highest, lowest) AS previous_extreme",
        )
    )


def _with_lookback_range(closes: DataFrame, days: int) -> DataFrame:
    """Add the ``highest`` and ``lowest`` close over the preceding ``days``, at a constant cost per row.

    Dates are bucketed into blocks the length of the lookback. Each lookback then spans a prefix of the current
    block and a suffix of the previous one, and both reduce to a running min/max (van Herk, 1992). Each row is
    replicated into the next block, flagged as ``lent``, to supply the suffix.
    """
    replicated = closes.selectExpr(
        "*", "explode(array(false, true)) AS lent"
    ).selectExpr(
        "*",
        f"floor(unix_date(date) / {days}) + int(lent) AS block",
        f"pmod(unix_date(date), {days}) AS offset",
    )
    block_window = Window.partitionBy(SYMBOL, "block")
    prefix = block_window.orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    suffix = block_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    prior_block_close = expr("IF(lent, close_price, NULL)")
    suffix_range = {
        "highest": F.max(prior_block_close).over(suffix),
        "lowest": F.min(prior_block_close).over(suffix),
    }
    return (
        replicated.withColumns(suffix_range)
        .filter("NOT lent")
        .select(
            *closes.columns,
            greatest("highest", F.max("close_price").over(prefix)).alias("highest"),
            least("lowest", F.min("close_price").over(prefix)).alias("lowest"),
        )
    )


def find_volume_spikes(
    silver: DataFrame, lookback: int = 20, min_ratio: float = 3.0
) -> DataFrame:
    """Find days whose volume is at least ``min_ratio`` times the median of the previous ``lookback`` rows."""
    recent_volumes = sort_array(
        collect_list("volume").over(symbol_window().rowsBetween(-lookback, -1))
    )
    median_expr = f"(double(get(recent, {(lookback - 1) // 2})) + double(get(recent, {lookback // 2}))) / 2"
    return (
        with_returns(silver)
        .withColumn("recent", recent_volumes)
        .filter(size("recent") == lookback)
        .withColumn("usual_volume", expr(median_expr))
        .filter(
            (col("usual_volume") > 0)
            & (col("volume") >= min_ratio * col("usual_volume"))
        )
        .selectExpr(
            "date",
            SYMBOL,
            "volume",
            "usual_volume",
            "volume / usual_volume AS volume_ratio",
            "daily_return",
        )
    )


def rank_by_volatility(closes: DataFrame) -> DataFrame:
    """Rank Gold symbols by ascending volatility at each month end, with the current and previous month's quintile."""
    month_ends = get_month_end_rows(
        drop_warm_up_rows(with_volatility(with_returns(closes)))
    )
    volatilities = materialize(
        month_ends.filter("volatility IS NOT NULL").select(
            "month", "date", SYMBOL, "volatility"
        )
    )
    is_consecutive_month = lag_value("month") == add_months("month", -1)
    return (
        with_row_numbers(
            volatilities, ["month"], [round_for_ranking("volatility"), SYMBOL]
        )
        .withColumn("quintile", expr("int(5 * (place - 1) DIV group_size) + 1"))
        .select(
            "month",
            SYMBOL,
            "volatility",
            col("place").alias("risk_rank"),
            "quintile",
            when(is_consecutive_month, lag_value("quintile")).alias(
                "previous_quintile"
            ),
        )
    )
