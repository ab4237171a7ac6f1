"""Ingestion of bars into Bronze from the typed feed, landed text files or direct provider requests."""

import datetime as dt
import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from barlake.jobs.progress import get_latest_stored_dates
from barlake.operators.feed import (
    get_accepted_deliveries,
    rejected_fetches,
    rejected_rows,
    profile_feed,
)
from barlake.operators.keys import latest_in_series
from barlake.operators.loading import (
    DEFAULT_START_DATE,
    build_catch_up_batch,
    cursors,
    build_incremental_batch,
    with_ingestion_timestamp,
    cursor_pushdown_filter,
)
from barlake.schemas import LOAD_LOG, REJECTED_FETCHES, REJECTED_FILES, SYMBOL
from barlake.session import run_concurrently
from barlake.sources.answers import (
    answer_deliveries,
    answer_outcomes,
    parse_answers,
    rejected_answers,
)
from barlake.sources.provider import Provider, fetch_answers
from barlake.sources.scratch import materialize
from barlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Quarantine rejected fetches and return the deliveries from the accepted ones."""
    return get_accepted_deliveries(feed, _quarantine(warehouse, feed))


def validate_responses(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Parse landed responses once, quarantine malformed and failed ones, and return all parsed responses."""
    malformed_body = when(col("outcome") == "bad", col("body"))
    parsed_df = materialize(
        parse_answers(responses_df).withColumn("body", malformed_body)
    )
    warehouse.table(REJECTED_FILES).upsert(rejected_answers(parsed_df))
    return parsed_df


def ingest_feed(
    warehouse: Warehouse,
    feed: DataFrame,
    watchlist: DataFrame,
    run_time: dt.datetime,
    start_date: dt.date = DEFAULT_START_DATE,
    lookback_days: int = 0,
) -> DataFrame:
    """Incrementally upsert each tracked symbol's bars, starting from its latest stored date.

    Symbols without stored bars are loaded from ``start_date``, and ``lookback_days`` picks up corrections
    to recent bars. An incoming bar overwrites the entire stored row, even if it has nulls or was fetched earlier,
    and gets ``run_time`` as its ingestion timestamp. Returns per-symbol row counts, also written to ``load_log``.
    """
    undated, counts = profile_feed(feed)
    deliveries_df, cursors_df = _get_deliveries_and_cursors(
        warehouse, feed, watchlist, start_date, lookback_days, undated
    )
    return _load_and_log(
        warehouse,
        build_incremental_batch(deliveries_df, cursors_df, warehouse.buckets, counts),
        run_time,
    )


def ingest_from_provider(
    warehouse: Warehouse,
    provider: Provider,
    watchlist: DataFrame,
    run_time: dt.datetime,
    start_date: dt.date = DEFAULT_START_DATE,
    lookback_days: int = 0,
    connections: int | None = None,
) -> DataFrame:
    """Fetch only the bars each symbol needs from the provider and load them as ``ingest_feed`` does.

    A symbol whose request fails or whose response cannot be parsed is recorded in ``rejected_files``. Its cursor
    does not advance, so the next load retries the same dates.
    """
    cursors_df = _get_cursors(warehouse, watchlist, start_date, lookback_days)
    parsed_df = validate_responses(
        warehouse, fetch_answers(cursors_df, provider, connections)
    )
    if rejected_count := rejected_answers(parsed_df).count():
        log.warning(
            "no usable answer for %d of the symbols; see the table %s",
            rejected_count,
            REJECTED_FILES.name,
        )
    return _load_and_log(
        warehouse,
        build_incremental_batch(
            answer_deliveries(parsed_df), cursors_df, warehouse.buckets
        ),
        run_time,
    )


def catch_up(
    warehouse: Warehouse,
    feed: DataFrame,
    watchlist: DataFrame,
    start_date: dt.date = DEFAULT_START_DATE,
) -> DataFrame:
    """Load a backlog into Bronze with the same result as running one load per delivery date.

    Each bar's delivery time is used as its ingestion timestamp. Returns the bars written.
    """
    batch_df = build_catch_up_batch(
        *_get_deliveries_and_cursors(warehouse, feed, watchlist, start_date)
    )
    return warehouse.bronze.upsert(with_ingestion_timestamp(batch_df))


def ingest_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    watchlist: DataFrame,
    start_date: dt.date = DEFAULT_START_DATE,
) -> DataFrame:
    """Incrementally load landed CSV and JSON responses and return each response's outcome."""
    parsed_df = validate_responses(warehouse, responses_df)
    batch_df = build_incremental_batch(
        answer_deliveries(parsed_df),
        _get_cursors(warehouse, watchlist, start_date),
        warehouse.buckets,
    )
    warehouse.bronze.upsert(with_ingestion_timestamp(batch_df))
    return answer_outcomes(parsed_df)


def ingest_both_channels(
    warehouse: Warehouse,
    feed: DataFrame,
    responses_df: DataFrame,
    watchlist: DataFrame,
    start_date: dt.date = DEFAULT_START_DATE,
) -> DataFrame:
    """Load the typed feed and landed responses as one incremental batch and return the bars written.

    Loading the channels sequentially would advance the cursor past dates that only the second one has.
    The latest fetch takes precedence; ties go to the file because it may include an adjusted close.
    """
    feed_deliveries_df, cursors_df = _get_deliveries_and_cursors(
        warehouse, feed, watchlist, start_date
    )
    channel_dfs = (
        feed_deliveries_df,
        answer_deliveries(validate_responses(warehouse, responses_df)),
    )
    batch_dfs = (
        build_incremental_batch(df, cursors_df, warehouse.buckets) for df in channel_dfs
    )
    tagged_dfs = (
        batch_df.withColumn("channel", lit(priority))
        for priority, batch_df in enumerate(batch_dfs)
    )
    return warehouse.bronze.upsert(
        with_ingestion_timestamp(
            latest_in_series(
                DataFrame.unionByName(*tagged_dfs), ["fetched_at", "channel"]
            )
        )
    )


def _quarantine(
    warehouse: Warehouse, feed: DataFrame, undated: DataFrame | None = None
) -> DataFrame:
    rejected_df = rejected_fetches(feed if undated is None else undated)
    warehouse.table(REJECTED_FETCHES).upsert(rejected_rows(feed, rejected_df))
    return rejected_df


def _get_deliveries_and_cursors(
    warehouse: Warehouse,
    feed: DataFrame,
    watchlist: DataFrame,
    start_date: dt.date,
    lookback_days: int = 0,
    undated: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Validate the entire feed and return the accepted deliveries, pre-filtered by cursor, along with the cursors.

    Pass the feed's ``undated`` rows if ``profile_feed`` has already computed them.
    """
    load_cursors = partial(
        _get_cursors, warehouse, watchlist, start_date, lookback_days
    )
    cursors_df, rejected_df = run_concurrently(
        warehouse.spark, [load_cursors, partial(_quarantine, warehouse, feed, undated)]
    )
    return (
        get_accepted_deliveries(
            feed.filter(cursor_pushdown_filter(cursors_df)), rejected_df
        ),
        cursors_df,
    )


def _get_cursors(
    warehouse: Warehouse,
    watchlist: DataFrame,
    start_date: dt.date,
    lookback_days: int = 0,
) -> DataFrame:
    return materialize(
        cursors(
            watchlist,
            get_latest_stored_dates(warehouse, watchlist),
            start_date,
            lookback_days,
        )
    )


def _load_and_log(
    warehouse: Warehouse, batch_df: DataFrame, run_time: dt.datetime
) -> DataFrame:
    loaded_df = warehouse.bronze.upsert(with_ingestion_timestamp(batch_df, run_time))
    load_stats_df = loaded_df.groupBy(
        col("data_ingestion_timestamp").alias("run_time"), SYMBOL
    ).agg(
        count("*").alias("rows_taken"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return warehouse.table(LOAD_LOG).upsert(load_stats_df)
