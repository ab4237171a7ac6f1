"""Queries on the provider's landed CSV and JSON response files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.analytics.feed_audit import find_channel_mismatches
from barlake.jobs.ingest import (
    ingest_responses,
    ingest_both_channels,
    validate_responses,
)
from barlake.plans.folder import open_tables
from barlake.sources.answers import (
    answer_bars,
    answer_deliveries,
    answer_outcomes,
    parse_answers,
    read_answer_folder,
)


def scan_csv_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Parse typed bars from all valid CSV responses in ``feed_files``, or in ``landing_dir`` if given."""
    return _scan(spark, data_dir, landing_dir, "csv")


def scan_json_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Parse typed bars from all valid JSON responses in ``feed_files``, or in ``landing_dir`` if given."""
    return _scan(spark, data_dir, landing_dir, "json")


def file_outcomes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each response as failed, empty, malformed or loadable, quarantining malformed ones in the warehouse."""
    tables = open_tables(spark, data_dir)
    return answer_outcomes(
        validate_responses(tables.warehouse(warehouse_dir), tables.answers())
    )


def bronze_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze table after one incremental load upserts the response files into the stored bars."""
    tables = open_tables(spark, data_dir)
    responses = tables.answers()
    watchlist = tables.watchlist()
    warehouse = tables.bronze_warehouse()
    ingest_responses(warehouse, responses, watchlist)
    return warehouse.bronze.read()


def bronze_ingest_both_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze table after one incremental load of both the typed feed and the response files."""
    tables = open_tables(spark, data_dir)
    feed = tables.feed()
    responses = tables.answers()
    watchlist = tables.watchlist()
    warehouse = tables.bronze_warehouse()
    ingest_both_channels(warehouse, feed, responses, watchlist)
    return warehouse.bronze.read()


def channel_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that differ between the typed feed and the response files."""
    tables = open_tables(spark, data_dir)
    return find_channel_mismatches(
        tables.delivered(), answer_deliveries(parse_answers(tables.answers()))
    )


def _scan(
    spark: SparkSession, data_dir: str, landing_dir: str | None, file_format: str
) -> DataFrame:
    responses = (
        read_answer_folder(spark, landing_dir)
        if landing_dir
        else open_tables(spark, data_dir).answers()
    )
    return answer_bars(
        parse_answers(responses.filter(col("file_format") == file_format))
    ).drop("fetched_at")
