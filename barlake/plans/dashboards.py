"""Queries for dashboards and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.analytics import dashboards
from barlake.analytics.thinning import downsample_closes
from barlake.plans.folder import open_stored, open_tables
from barlake.schemas import GOLD, SILVER, STOCKS
from barlake.sources.lake import Snapshots, lake_path
from barlake.sources.warehouse import stored_buckets

DEFAULT_COMPANY = "Quorvane Union Bank"


def serve_dashboard(
    spark: SparkSession, root: str, company_name: str | None = None
) -> DataFrame:
    """Return prices, indicators and signals for one or all companies, reading only from a data lake or warehouse."""
    if not (tables := open_stored(spark, root)):
        raise FileNotFoundError(f"there is no data lake or warehouse at {root}")
    stocks, silver, gold = map(tables.stored, (STOCKS, SILVER, GOLD))
    snapshot_contents = Snapshots(spark, lake_path(root, SILVER)).contents()
    silver_count = snapshot_contents.rows if snapshot_contents else None
    return dashboards.signal_board(
        stocks, silver, gold, company_name, stored_buckets(spark, root), silver_count
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized table of raw values, cleaned values and indicators, with company, sector and country."""
    tables = open_tables(spark, data_dir)
    return dashboards.wide_facts(tables.stocks(), tables.layered_facts())


def company_slice(
    spark: SparkSession, data_dir: str, company_name: str = DEFAULT_COMPANY
) -> DataFrame:
    """Return the prices and indicators for one company's trend, RSI, MACD and volatility charts."""
    tables = open_tables(spark, data_dir)
    company = tables.stocks().filter(col("company_name") == company_name)
    return dashboards.company_history(company, tables.pruned_to(company).facts())


def latest_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked company's latest indicators and signals for the morning stock screen."""
    tables = open_tables(spark, data_dir)
    return dashboards.morning_screen(tables.watchlist(), tables.newest_facts())


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly, monthly, quarterly and yearly bars."""
    return dashboards.roll_up(open_tables(spark, data_dir).silver())


def calendar_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closing prices to every calendar day so that charts align across exchanges."""
    return dashboards.every_calendar_day(
        open_tables(spark, data_dir).closes(also=["volume"])
    )


def chart_line_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each price series to the fewest points that keep the line within 2% of every close."""
    return downsample_closes(open_tables(spark, data_dir).closes())
