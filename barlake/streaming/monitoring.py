"""Streaming jobs that monitor the provider's data quality and availability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
    window,
    zeroifnull,
)

from barlake.functions.dates import utc_day, utc_hour
from barlake.functions.labels import exchange
from barlake.functions.numbers import bitmap_bit_mask, bitmap_word_index, nan_to_null
from barlake.operators.feed import bar_date
from barlake.operators.runs import collapse_runs
from barlake.schemas import FEED_FILES, SYMBOL, TableSpec
from barlake.sources.answers import OUTCOMES, parse_answers
from barlake.sources.scopes import Scope
from barlake.sources.scratch import materialize
from barlake.streaming.job import StreamJob

# A row counts as old if its bar date is more than this many days before the fetch date.
OLD_AFTER_DAYS = 7

_ROW_COUNTS = ("distinct_rows", "undated_rows", "old_rows", "no_close_rows")

FEED_HOURS = TableSpec(
    "feed_hours",
    {
        "hour_start": "timestamp",
        "landed_rows": "bigint",
        "distinct_rows": "bigint",
        "symbols": "bigint",
        "undated_rows": "bigint",
        "old_rows": "bigint",
        "no_close_rows": "bigint",
    },
    key=("hour_start",),
)

# Bitmaps of the rows in each micro-batch: one bitmask per metric for every 64 consecutive feed_seq
# values. ORing masks across batches avoids double counting, and a replayed batch overwrites
# its own entries.
FEED_ROW_MASKS = TableSpec(
    "feed_row_masks",
    {
        "hour_start": "timestamp",
        **dict.fromkeys(("word", "batch_id", "landed_rows", *_ROW_COUNTS), "bigint"),
    },
    key=("hour_start", "word", "batch_id"),
)

FEED_SYMBOL_HOURS = TableSpec(
    "feed_symbol_hours",
    {SYMBOL: "string", "hour_start": "timestamp"},
    key=(SYMBOL, "hour_start"),
    bucketed=True,
)

RESPONSE_HOURS = TableSpec(
    "answer_hours",
    {
        "hour_start": "timestamp",
        "exchange": "string",
        **dict.fromkeys(
            ("answers", *(f"{outcome}_answers" for outcome in OUTCOMES), "bars"),
            "bigint",
        ),
    },
    key=("hour_start", "exchange"),
)

FETCH_LOG = TableSpec(
    "fetch_log",
    {
        name: FEED_FILES.columns[name]
        for name in ("file_id", SYMBOL, "fetched_at", "fetch_error")
    },
    key=(SYMBOL, "file_id"),
)

FETCH_OUTAGES = TableSpec(
    "fetch_outages",
    {
        "first_file_id": "bigint",
        SYMBOL: "string",
        "started_at": "timestamp",
        "last_failed_at": "timestamp",
        "recovered_at": "timestamp",
        "failures": "bigint",
        "first_error": "string",
    },
    key=(SYMBOL, "first_file_id"),
)


class FeedMonitor(StreamJob):
    """Maintain exact counts of received, distinct, undated, old and missing-close rows per UTC hour.

    Late-arriving rows are counted in the hour they were fetched. The monitor's tables store batch
    IDs, so a new checkpoint requires a new warehouse.
    """

    output = FEED_HOURS

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        masks_table = self.warehouse.table(FEED_ROW_MASKS)
        symbol_hours_table = self.warehouse.table(FEED_SYMBOL_HOURS)
        feed_df = batch_df.withColumn("hour_start", utc_hour("fetched_at"))
        symbol_hours_table.upsert(feed_df.select(*FEED_SYMBOL_HOURS.columns).distinct())
        hours_df = materialize(
            masks_table.upsert(_row_masks(feed_df, batch_id))
            .select("hour_start")
            .distinct()
        )
        affected_hours = Scope(hours_df, "hour_start")
        self.table.upsert(
            _hourly_counts(
                masks_table.read(affected_hours),
                symbol_hours_table.read(affected_hours),
            )
        )


class ResponseHealthMonitor(StreamJob):
    """Count loadable, empty, bad and failed responses, and the bars returned, per UTC hour and exchange.

    This distinguishes provider-wide or exchange-wide problems from symbol-level ones. The aggregation state is
    small enough to never need eviction, so a response is counted in its fetch hour however late it arrives.
    """

    source = FEED_FILES
    output = RESPONSE_HOURS

    def updates(self, stream_df: DataFrame) -> DataFrame:
        outcome_counts = (
            count_if(col("outcome") == outcome).alias(f"{outcome}_answers")
            for outcome in OUTCOMES
        )
        return (
            parse_answers(stream_df)
            .groupBy(
                window("fetched_at", "1 hour"), exchange(col(SYMBOL)).alias("exchange")
            )
            .agg(
                count("*").alias("answers"),
                *outcome_counts,
                zeroifnull(F.sum(array_size("bars"))).alias("bars"),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class OutageTracker(StreamJob):
    """Track consecutive fetch failures per symbol. A late response can extend, split or retract an outage."""

    source = FEED_FILES
    output = FETCH_OUTAGES

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        log_table = self.warehouse.table(FETCH_LOG)
        affected_symbols = Scope(
            log_table.upsert(batch_df.select(*FETCH_LOG.columns).distinct()), SYMBOL
        )
        self.table.sync(outages(log_table.read(affected_symbols)), affected_symbols)


def outages(fetches_df: DataFrame) -> DataFrame:
    """Collapse each symbol's consecutive responses with a ``fetch_error`` into one outage with its recovery time."""
    events_df = fetches_df.select(
        *FETCH_LOG.columns, isnotnull("fetch_error").alias("failed")
    )
    runs_df = collapse_runs(events_df, [SYMBOL], ["fetched_at", "file_id"], ["failed"])
    return runs_df.filter("failed").selectExpr(
        "file_id AS first_file_id",
        SYMBOL,
        "fetched_at AS started_at",
        "last_fetched_at AS last_failed_at",
        "next_fetched_at AS recovered_at",
        "events AS failures",
        "fetch_error AS first_error",
    )


def _row_masks(feed_df: DataFrame, batch_id: int) -> DataFrame:
    row_bit = bitmap_bit_mask("feed_seq")
    conditions = (
        lit(True),
        isnull("date"),
        datediff(utc_day("fetched_at"), "date") > OLD_AFTER_DAYS,
        nan_to_null("close").isNull(),
    )
    masks = (
        bit_or(when(condition, row_bit).otherwise(0)).alias(name)
        for name, condition in zip(_ROW_COUNTS, conditions)
    )
    return (
        feed_df.withColumn("date", bar_date())
        .groupBy("hour_start", bitmap_word_index("feed_seq").alias("word"))
        .agg(lit(batch_id).alias("batch_id"), count("*").alias("landed_rows"), *masks)
    )


def _hourly_counts(masks_df: DataFrame, symbol_hours_df: DataFrame) -> DataFrame:
    bit_counts = (bit_count(bit_or(name)).alias(name) for name in _ROW_COUNTS)
    return (
        masks_df.groupBy("hour_start", "word")
        .agg(F.sum("landed_rows").alias("landed_rows"), *bit_counts)
        .groupBy("hour_start")
        .agg(*(F.sum(name).alias(name) for name in ("landed_rows", *_ROW_COUNTS)))
        .join(
            symbol_hours_df.groupBy("hour_start").agg(count("*").alias("symbols")),
            "hour_start",
        )
    )
