"""Forecast a stock's volatility over its next 20 sessions.

Twenty returns give a noisy volatility estimate. A better one is the stock's baseline volatility relative
to the market, times current market volatility, which is estimated reliably from thousands of stocks. A
linear model learns to blend that estimate with the stock's own recent volatility. It has no intercept:
a few years of data cover too few market regimes to learn a mean-reversion level.
"""

import datetime as dt

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, greatest, lit, sqrt

from barlake.functions.numbers import annualize_volatility
from barlake.functions.windows import lead_value, rolling_mean
from barlake.models.training import (
    vectorize_features,
    clip_feature,
    save_record,
    with_neutral_examples,
)
from barlake.operators.indicators import (
    VOLATILITY_PERIOD,
    drop_warm_up_rows,
    with_returns,
    with_volatility,
)
from barlake.schemas import SYMBOL
from barlake.sources.scratch import materialize

# Volatility at or above this level is attributed to bad prints and excluded from training and evaluation.
MAX_PLAUSIBLE_VOLATILITY = 1.0

_RECENT_ROWS = 5
_BASELINE_ROWS = 175
_MAX_MOVE = 0.15
_FEATURES = ("volatility", "recent", "usual * market_heat")


def build_volatility_examples(
    closes: DataFrame, horizon: int = VOLATILITY_PERIOD
) -> DataFrame:
    """Build features and the target (volatility ``horizon`` rows ahead) for each Gold row with non-null volatility."""
    returns = with_volatility(with_returns(closes)).withColumn(
        "move", clip_feature(F.abs("daily_return"), 0.0, _MAX_MOVE)
    )
    rolling_metrics = returns.select(
        "date",
        SYMBOL,
        "volatility",
        lead_value("volatility", horizon).alias("future_volatility"),
        lead_value("date", horizon).alias("outcome_date"),
        annualize_volatility(rolling_mean("move", _RECENT_ROWS)).alias("recent"),
        annualize_volatility(rolling_mean("move", _BASELINE_ROWS)).alias("usual"),
    )
    symbol_metrics = materialize(
        drop_warm_up_rows(rolling_metrics)
        .filter("volatility IS NOT NULL")
        .drop("bar_no")
    )
    # Safe to broadcast: one row per date, regardless of the number of symbols.
    market_metrics = broadcast(
        symbol_metrics.groupBy("date").agg(
            expr("try_divide(sum(recent), sum(usual)) AS market_heat")
        )
    )
    features = array(*(_sqrt_transform(expr(formula)) for formula in _FEATURES))
    return (
        symbol_metrics.join(market_metrics, "date")
        .withColumn("features", features)
        .drop("recent", "usual", "market_heat")
    )


def train_volatility(examples: DataFrame, model_path: str) -> None:
    """Fit and save the model. The label is the change in volatility, so an empty training set predicts no change."""
    labelled = _filter_plausible(examples).withColumn(
        "label", _sqrt_transform("future_volatility") - _sqrt_transform("volatility")
    )
    training = with_neutral_examples(labelled, len(_FEATURES), [0.0])
    LinearRegression(fitIntercept=False, regParam=1e-4, solver="normal").fit(
        training
    ).save(model_path)


def score_volatility(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a ``forecast`` column using a saved model."""
    scored = LinearRegressionModel.load(model_path).transform(
        vectorize_features(examples)
    )
    sqrt_forecast = greatest(
        _sqrt_transform("volatility") + col("prediction"), lit(0.0)
    )
    return scored.select(
        *examples.drop("features").columns,
        (sqrt_forecast * sqrt_forecast).alias("forecast"),
    )


def evaluate_volatility(scored: DataFrame) -> dict[str, float | None]:
    """Return the test row count and the mean absolute errors of the model and a no-change baseline."""
    errors = _filter_plausible(scored).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(forecast - future_volatility)) AS model_error",
        "avg(abs(volatility - future_volatility)) AS baseline_error",
    )
    return errors.first().asDict()


def forecast_volatility(
    closes: DataFrame, test_start_date: dt.date, model_dir: str
) -> DataFrame:
    """Train on outcomes known before ``test_start_date`` and score the rows on or after that date.

    Saves the ``model`` and a ``quality`` report under ``model_dir``.
    """
    examples = build_volatility_examples(closes)
    train_volatility(
        examples.filter(col("outcome_date") < test_start_date), f"{model_dir}/model"
    )
    scored = score_volatility(
        examples.filter(col("date") >= test_start_date), f"{model_dir}/model"
    )
    save_record(
        closes.sparkSession, evaluate_volatility(scored), f"{model_dir}/quality"
    )
    return scored.drop("outcome_date")


def _sqrt_transform(volatility: Column | str) -> Column:
    """Take the square root of the clipped volatility to reduce skewness. Unlike a log transform, it is defined at 0."""
    return sqrt(clip_feature(volatility, 0.0, MAX_PLAUSIBLE_VOLATILITY))


def _filter_plausible(examples: DataFrame) -> DataFrame:
    return examples.filter(
        (col("volatility") < MAX_PLAUSIBLE_VOLATILITY)
        & (col("future_volatility") < MAX_PLAUSIBLE_VOLATILITY)
    )
