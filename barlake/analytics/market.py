"""Market-wide statistics. Date, country and sector groups are very large, so all are pre-aggregated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    desc,
    expr,
    isnotnull,
    percentile_approx,
    product,
    row_number,
    try_divide,
    var_pop,
    when,
    year,
)

from barlake.functions.labels import rsi_zone
from barlake.functions.numbers import (
    subtract_group_min,
    correlation,
    round_for_ranking,
    signal_sign,
    varies,
)
from barlake.operators.dimension import with_company_name, with_groups
from barlake.operators.indicators import (
    LONG_TREND_PERIOD,
    get_plausible_returns,
    with_moving_averages,
    with_returns,
    with_rsi,
)
from barlake.schemas import SYMBOL
from barlake.sources.scratch import materialize

INDEX_BASE = 100
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def find_top_movers(closes: DataFrame, stocks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by ascending symbol.

    Spark applies the limit on ``place`` in every task before the shuffle, so no task sorts a whole day.
    """
    movers = (
        with_returns(closes)
        .filter("daily_return != 0")
        .select(
            "date",
            expr("IF(daily_return > 0, 'gainer', 'loser') AS side"),
            F.abs(round_for_ranking("daily_return")).alias("size"),
            SYMBOL,
            "close_price",
            "daily_return",
        )
    )
    rank = row_number().over(
        Window.partitionBy("date", "side").orderBy(desc("size"), SYMBOL)
    )
    top_movers = movers.withColumn("place", rank).filter(col("place") <= top_n)
    return with_company_name(top_movers, stocks).select(
        "date", "side", "place", SYMBOL, "company_name", "close_price", "daily_return"
    )


def compute_market_breadth(closes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Count stocks that are advancing, declining, above ``ma200``, overbought or oversold, per country and day."""
    indicators = with_rsi(
        with_moving_averages(with_returns(closes), [LONG_TREND_PERIOD])
    ).select(
        "date",
        SYMBOL,
        "price_delta",
        signal_sign(expr("close_price - ma200")).alias("trend"),
        when(isnotnull("ma200"), rsi_zone(col("rsi"))).alias("zone"),
    )
    grouped = with_groups(indicators, stocks, ["country"]).groupBy("country", "date")
    counts = grouped.agg(
        count("*").alias("symbols"),
        expr("count_if(price_delta > 0) AS advancers"),
        expr("count_if(price_delta < 0) AS decliners"),
        expr("count_if(trend > 0) AS above_ma200"),
        expr("count_if(zone = 'overbought') AS overbought"),
        expr("count_if(zone = 'oversold') AS oversold"),
    )
    advance_decline_line = F.sum(expr("advancers - decliners")).over(
        Window.partitionBy("country").orderBy("date")
    )
    return counts.withColumn("advance_line", advance_decline_line).select(
        "country",
        "date",
        "symbols",
        "advancers",
        "decliners",
        "advance_line",
        "above_ma200",
        "overbought",
        "oversold",
    )


def compute_equal_weighted_index(closes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Compute a price index per sector and country by compounding the constituents' mean daily return."""
    mean_returns = (
        with_groups(get_plausible_returns(closes), stocks, ["sector", "country"])
        .groupBy("sector", "country", "date")
        .agg(count("*").alias("members"), avg("daily_return").alias("mean_return"))
    )
    growth = product(expr("1 + mean_return")).over(
        Window.partitionBy("sector", "country").orderBy("date")
    )
    return mean_returns.withColumn("index_level", INDEX_BASE * growth)


def compute_betas(closes: DataFrame, min_observations: int = 60) -> DataFrame:
    """Fit an OLS regression of daily returns on the equal-weighted market return, per symbol and year."""
    shifted_return = subtract_group_min("daily_return", SYMBOL, year("date"))
    returns = materialize(
        get_plausible_returns(closes).withColumn("excess", shifted_return)
    )
    # Safe to broadcast: one row per date, regardless of the number of symbols.
    market_returns = broadcast(
        returns.groupBy("date").agg(avg("daily_return").alias("market"))
    )
    beta = when(
        varies("market"), try_divide(covar_pop("excess", "market"), var_pop("market"))
    )
    return (
        returns.join(market_returns, "date")
        .groupBy(SYMBOL, year("date").alias("year"))
        .agg(
            count("*").alias("observations"),
            beta.alias("beta"),
            (avg("daily_return") - beta * avg("market")).alias("alpha"),
            correlation("excess", "market").alias("correlation"),
        )
        .filter(col("observations") >= min_observations)
    )


def compute_value_at_risk(closes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per sector and year, using mergeable sketches."""
    returns = with_returns(closes).filter("daily_return IS NOT NULL")
    estimates = percentile_approx(
        "daily_return", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return (
        with_groups(returns, stocks, ["sector"])
        .groupBy("sector", year("date").alias("year"))
        .agg(count("*").alias("observations"), estimates.alias("estimates"))
        .selectExpr("sector", "year", "observations", *quantile_exprs)
    )
