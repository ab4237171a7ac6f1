"""Data quality queries for stored and incoming data."""

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics import constraints, quality
from barlake.jobs.refresh import refresh_gold
from barlake.plans.folder import open_tables
from barlake.schemas import BRONZE, FEED_FILES, KEY_FINDINGS, PRICE_FEED


def key_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the result of each key and not-null check, writing violating keys to the warehouse's ``key_findings``."""
    tables = open_tables(spark, data_dir)
    checks = constraints.build_constraint_checks(
        tables.stocks(), tables.watchlist(), tables.bronze(), tables.feed()
    )
    violations_df = (
        tables.warehouse(warehouse_dir)
        .table(KEY_FINDINGS)
        .replace(constraints.find_violations(checks))
    )
    return constraints.summarize_violations(checks, violations_df)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols in stored and incoming rows that are missing from the company dimension."""
    tables = open_tables(spark, data_dir)
    fact_tables = {
        BRONZE.name: tables.bronze(),
        PRICE_FEED.name: tables.feed(),
        FEED_FILES.name: tables.answers(),
    }
    return constraints.find_orphan_symbols(
        fact_tables, tables.stocks(), tables.watchlist()
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, then reconcile each symbol's row counts across the three layers."""
    tables = open_tables(spark, data_dir)
    warehouse = tables.silver_warehouse()
    refresh_gold(warehouse)
    return quality.reconcile_layers(
        tables.bronze(), warehouse.silver.read(), warehouse.gold.read()
    )


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values imputed during cleaning for each symbol and column."""
    return quality.summarize_imputed_values(open_tables(spark, data_dir).bars())


def bar_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with invalid or suspect values, which cleaning leaves unchanged."""
    return quality.find_suspect_bars(open_tables(spark, data_dir).bars())


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days that are missing from a symbol's history and need a backfill."""
    return quality.find_session_gaps(open_tables(spark, data_dir).bronze())


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of bars with an unchanged cleaned close, which understate volatility and make the RSI null."""
    return quality.find_stale_price_runs(open_tables(spark, data_dir).bars())
