"""Queries that train a model. If ``model_dir`` is not set, the model is saved to scratch space."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.models.bad_prints import score_bars
from barlake.models.direction import predict_direction
from barlake.models.factor import compute_factor_loadings
from barlake.models.garch import fit_garch
from barlake.models.peer_groups import cluster_peer_groups
from barlake.models.regimes import label_regimes
from barlake.models.volatility import forecast_volatility
from barlake.plans.folder import open_tables
from barlake.sources.scratch import scratch_folder

DEFAULT_TEST_FROM = dt.date(2022, 1, 1)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the factor that explains the most variance in daily returns."""
    return compute_factor_loadings(open_tables(spark, data_dir).closes())


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model for each stock and forecast its volatility for the next session."""
    return fit_garch(open_tables(spark, data_dir).closes())


def next_day_direction(
    spark: SparkSession,
    data_dir: str,
    test_from: dt.date = DEFAULT_TEST_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each stock closes higher in its next session, for dates in the test period."""
    closes_df = open_tables(spark, data_dir).closes()
    return predict_direction(
        closes_df, test_from, model_dir or scratch_folder(spark, "model")
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    test_from: dt.date = DEFAULT_TEST_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each stock's forecast and realised volatility 20 sessions ahead, for dates in the test period."""
    closes_df = open_tables(spark, data_dir).closes()
    return forecast_volatility(
        closes_df, test_from, model_dir or scratch_folder(spark, "model")
    )


def risk_profile_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster stocks into four peer groups by return, risk and trading volume."""
    closes_df = open_tables(spark, data_dir).closes(also=["volume"])
    return cluster_peer_groups(closes_df, model_dir or scratch_folder(spark, "model"))


def bad_print_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score how likely each stored bar is to be a provider error rather than a real price move."""
    return score_bars(
        open_tables(spark, data_dir).bars(), model_dir or scratch_folder(spark, "model")
    )


def market_regimes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Label each trading day with its market regime: calm, trending or stressed."""
    return label_regimes(
        open_tables(spark, data_dir).closes(),
        model_dir or scratch_folder(spark, "model"),
    )
