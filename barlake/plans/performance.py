"""Queries for per-stock return and risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics import performance
from barlake.plans.folder import open_tables


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns over 1, 3, 6 and 12 calendar months at each month end."""
    return performance.compute_month_end_returns(open_tables(spark, data_dir).closes())


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's yearly performance metrics and rank within its sector."""
    tables = open_tables(spark, data_dir)
    return performance.compute_yearly_performance(tables.closes(), tables.stocks())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return performance.compute_max_drawdowns(open_tables(spark, data_dir).closes())


def year_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a stock closes at a new 52-week high or low."""
    return performance.find_breakouts(open_tables(spark, data_dir).closes())


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high trading volume, along with their daily returns."""
    return performance.find_volume_spikes(open_tables(spark, data_dir).silver())


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stocks by ascending volatility at each month end, with their current and previous risk quintiles."""
    return performance.rank_by_volatility(open_tables(spark, data_dir).closes())
