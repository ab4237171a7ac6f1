"""Queries on the typed price feed and its ingestion."""

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics import corporate_actions, feed_audit
from barlake.plans.folder import open_tables


def load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next fetch start date and the lag in days for each tracked symbol."""
    tables = open_tables(spark, data_dir)
    return feed_audit.build_cursor_report(tables.watchlist(), tables.bronze())


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would reject, skip and accept, and the bars it would upsert, per tracked symbol."""
    tables = open_tables(spark, data_dir)
    return feed_audit.dry_run_incremental_load(
        tables.watchlist(), tables.bronze(), tables.feed()
    )


def feed_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each delivered bar and its delivery count."""
    return feed_audit.get_latest_versions(open_tables(spark, data_dir).delivered())


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections that the incremental load skips because they are dated before the cursor."""
    tables = open_tables(spark, data_dir)
    return feed_audit.find_unapplied_corrections(tables.bronze(), tables.delivered())


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's revision history, with the validity interval of each version."""
    return feed_audit.build_revision_history(open_tables(spark, data_dir).delivered())


def correction_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far revisions lag the cursor, which determines the lookback window needed to capture them."""
    tables = open_tables(spark, data_dir)
    return feed_audit.compute_revision_delays(tables.bronze(), tables.delivered())


def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest known close as of each month end, along with its final revised value."""
    return feed_audit.get_point_in_time_closes(open_tables(spark, data_dir).feed())


def split_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted closes for stored bars that were ingested before a split."""
    tables = open_tables(spark, data_dir)
    return corporate_actions.split_adjusted_closes(tables.bars(), tables.delivered())


def dividend_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated dividends, which ingestion discards, with their yield on the previous close."""
    return corporate_actions.dividends(open_tables(spark, data_dir).delivered())


def dividend_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the typed feed's closes for splits and dividends; ingestion only copies the unadjusted close."""
    return corporate_actions.total_return_closes(
        open_tables(spark, data_dir).delivered()
    )


def feed_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with approximate distinct symbol and bar counts to show how much data is refetched."""
    return feed_audit.estimate_distinct_counts(open_tables(spark, data_dir).feed())


def feed_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent symbols (heavy hitters) in the feed for each month."""
    return feed_audit.find_frequent_symbols(open_tables(spark, data_dir).feed())
