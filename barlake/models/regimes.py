"""Classify market regimes as calm, trending or stressed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    get,
    lit,
    stddev_samp,
    when,
    zeroifnull,
)

from barlake.functions.numbers import annualize_volatility
from barlake.functions.windows import trailing_window
from barlake.models.clustering import Centres
from barlake.operators.indicators import (
    VOLATILITY_PERIOD,
    plausible_return,
    with_returns,
)
from barlake.sources.scratch import materialize

REGIMES = ("calm", "trending", "stressed")
_FEATURES = ("volatility", "trend_strength")

# Minimum number of returns in a symbol's window for it to contribute to the market state.
_MIN_RETURNS = 5


def compute_market_states(
    closes: DataFrame, period: int = VOLATILITY_PERIOD
) -> DataFrame:
    """Aggregate the trailing ``period`` returns of all symbols into one row per trading day.

    ``volatility`` is the mean volatility across symbols. ``momentum`` is the mean ratio of net return to
    total absolute return, i.e. the RSI rescaled to [-1, 1]. Bad prints and suspended stocks are excluded.
    Observations are pooled over the trailing week, so a day on which only one small exchange trades
    doesn't bias the market-wide result.
    """
    window = trailing_window(period)
    valid_return = plausible_return()
    total_abs_return = F.sum(F.abs(valid_return)).over(window)
    is_eligible = (count(valid_return).over(window) >= _MIN_RETURNS) & (
        total_abs_return > 0
    )
    symbol_metrics = with_returns(closes).select(
        "date",
        when(
            is_eligible, annualize_volatility(stddev_samp(valid_return).over(window))
        ).alias("volatility"),
        when(is_eligible, F.sum(valid_return).over(window) / total_abs_return).alias(
            "momentum"
        ),
    )
    daily_totals = symbol_metrics.groupBy(col("date").alias("day")).agg(
        count("*").alias("symbols"),
        count("volatility").alias("readings"),
        F.sum("volatility").alias("volatility"),
        F.sum("momentum").alias("momentum"),
    )
    return (
        daily_totals.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(date_add("day", "age").alias("date"))
        .agg(
            expr("max(IF(age = 0, symbols, NULL)) AS symbols"),
            expr("try_divide(sum(volatility), sum(readings)) AS volatility"),
            expr("try_divide(sum(momentum), sum(readings)) AS momentum"),
        )
        .filter("symbols IS NOT NULL")
        .withColumn("trend_strength", F.abs("momentum"))
    )


def label_regimes(closes: DataFrame, model_dir: str) -> DataFrame:
    """Return each trading day's market state, labelled with its ``regime``.

    Days are grouped into three clusters. The one with the highest volatility is ``stressed``; of the
    other two, the one with the stronger trend in either direction is ``trending``. Warm-up days, which have
    no state yet, default to ``calm``. The cluster centres are saved to ``model_dir/centres`` in ``REGIMES`` order.
    """
    states = materialize(compute_market_states(closes))
    fitted = Centres.fit(states.dropna(), _FEATURES, len(REGIMES))
    volatility, trend = (fitted.coordinates(feature) for feature in _FEATURES)
    by_volatility = sorted(range(len(volatility)), key=volatility.__getitem__)
    centres = fitted.in_order(
        [*sorted(by_volatility[:2], key=trend.__getitem__), *by_volatility[2:]]
    )
    centres.save(closes.sparkSession, f"{model_dir}/centres")
    return states.withColumn(
        "regime", get(lit(list(REGIMES)), zeroifnull(centres.nearest()))
    )
