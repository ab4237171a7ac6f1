"""Audit reports on provider deliveries, incremental loads and unapplied corrections."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from barlake.functions.dates import extract_date_string, utc_day, utc_month
from barlake.functions.labels import exchange
from barlake.functions.numbers import bitmap_bit_mask, bitmap_word_index
from barlake.operators.cleaning import deduplicate_bars
from barlake.operators.feed import (
    bar_date,
    get_accepted_deliveries,
    get_latest_deliveries,
    rejected_fetches,
)
from barlake.operators.keys import latest_per_key
from barlake.operators.loading import (
    DEFAULT_START_DATE,
    cursors,
    get_latest_dates,
    max_stored_date,
)
from barlake.operators.runs import collapse_runs
from barlake.operators.skew import join_lookup
from barlake.schemas import BAR_KEY, BAR_VALUES, SYMBOL

_ARRIVAL_ORDER_COLUMNS = ("fetched_at", "feed_seq")

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch of this size has a count error below 0.1% of the input rows.
_MAX_SKETCH_ITEMS = 4096


def build_cursor_report(
    watchlist: DataFrame, bronze: DataFrame, start_date: dt.date = DEFAULT_START_DATE
) -> DataFrame:
    """Report each tracked symbol's next fetch start date and its lag in days behind the latest stored bar."""
    epoch_day = unix_date("date")
    bronze_stats = (
        bronze.groupBy(SYMBOL, bitmap_word_index(epoch_day))
        .agg(
            F.max("date").alias("date"),
            bit_or(bitmap_bit_mask(epoch_day)).alias("days"),
        )
        .groupBy(SYMBOL)
        .agg(
            F.max("date").alias("latest_date"),
            F.sum(bit_count("days")).alias("stored_days"),
        )
    )
    return cursors(watchlist, bronze_stats, start_date).select(
        SYMBOL,
        "latest_date",
        "start_date",
        zeroifnull("stored_days").alias("stored_days"),
        datediff(max_stored_date(bronze), "latest_date")
        .cast("bigint")
        .alias("days_behind"),
    )


def dry_run_incremental_load(
    watchlist: DataFrame,
    bronze: DataFrame,
    feed: DataFrame,
    start_date: dt.date = DEFAULT_START_DATE,
) -> DataFrame:
    """Return the row counts an incremental load would produce for each tracked symbol.

    Each feed row is counted once as rejected, skipped (before the cursor) or taken. Each taken date is
    an insert, except the cursor date, which is the only one that can already be stored.
    """
    accepted_date = when(col("reason").isNull(), bar_date())
    daily_counts = (
        join_lookup(feed, rejected_fetches(feed), ["fetch_id"], "left")
        .groupBy(SYMBOL, accepted_date.alias("date"))
        .agg(count_distinct("feed_seq").alias("delivered"))
    )

    def count_rows_where(condition: str) -> Column:
        return zeroifnull(F.sum(when(expr(condition), col("delivered"))))

    return (
        cursors(watchlist, get_latest_dates(bronze), start_date)
        .join(daily_counts, SYMBOL, "left")
        .groupBy(SYMBOL)
        .agg(
            count_rows_where("date IS NULL").alias("rejected_rows"),
            count_rows_where("date < start_date").alias("skipped_rows"),
            count_rows_where("date >= start_date").alias("taken_rows"),
            expr(
                "count_if(date >= start_date AND date IS DISTINCT FROM latest_date) AS inserted"
            ),
            expr("count_if(date = latest_date) AS updated"),
        )
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with the number of distinct feed rows for that bar."""
    versions = deliveries.select(
        "date", SYMBOL, *BAR_VALUES, *_ARRIVAL_ORDER_COLUMNS
    ).distinct()
    latest = F.max(struct(*_ARRIVAL_ORDER_COLUMNS, *BAR_VALUES))
    bars = versions.groupBy("date", SYMBOL).agg(
        latest.alias("newest"), count("*").alias("versions")
    )
    return bars.select(
        "date",
        SYMBOL,
        *(f"newest.{name}" for name in (*BAR_VALUES, *_ARRIVAL_ORDER_COLUMNS)),
        "versions",
    )


def find_unapplied_corrections(
    bronze: DataFrame, deliveries: DataFrame, start_date: dt.date = DEFAULT_START_DATE
) -> DataFrame:
    """Find deliveries dated before their symbol's cursor that are ``missing`` or ``changed`` relative to Bronze."""
    bar_values = struct(*BAR_VALUES)
    stored_bars = deduplicate_bars(bronze, BAR_VALUES).select(
        *BAR_KEY, bar_values.alias("stored")
    )
    in_date_range = col("date").between(start_date, max_stored_date(bronze))
    latest_deliveries = get_latest_deliveries(
        deliveries.filter(in_date_range), BAR_VALUES
    )
    before_cursor = (
        latest_deliveries.select(*BAR_KEY, bar_values.alias("feed"), "fetched_at")
        .join(get_latest_dates(bronze), SYMBOL)
        .filter("date < latest_date")
    )
    return (
        before_cursor.join(stored_bars, list(BAR_KEY), "left")
        .filter("stored IS DISTINCT FROM feed")
        .selectExpr(
            "date",
            SYMBOL,
            "IF(stored IS NULL, 'missing', 'changed') AS kind",
            "stored.close_price AS stored_close",
            "feed.close_price AS feed_close",
            "stored.volume AS stored_volume",
            "feed.volume AS feed_volume",
            "fetched_at",
        )
    )


def find_channel_mismatches(
    feed_deliveries: DataFrame, file_deliveries: DataFrame
) -> DataFrame:
    """Return one row per bar and column where the latest feed and file deliveries differ.

    Nulls are not counted as mismatches. ``feed_seq`` and ``file_id`` identify the two source deliveries.
    """

    def select_latest(deliveries: DataFrame, channel: str, id_alias: str) -> DataFrame:
        bars = get_latest_deliveries(deliveries, BAR_VALUES)
        return bars.select(
            *BAR_KEY,
            struct(*BAR_VALUES).alias(channel),
            col("feed_seq").alias(id_alias),
        )

    stack_args = ", ".join(
        f"'{name}', double(feed.{name}), double(file.{name})" for name in BAR_VALUES
    )
    return (
        select_latest(feed_deliveries, "feed", "feed_seq")
        .join(select_latest(file_deliveries, "file", "file_id"), list(BAR_KEY))
        .selectExpr(
            "date",
            SYMBOL,
            f"stack({len(BAR_VALUES)}, {stack_args}) AS (column_name, feed_value, file_value)",
            "feed_seq",
            "file_id",
        )
        .filter("feed_value != file_value")
    )


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with one row per version and its validity interval.

    Consecutive deliveries with identical values extend a version; reverting to older values starts a new one.
    """
    events = deliveries.select(*BAR_KEY, *BAR_VALUES, *_ARRIVAL_ORDER_COLUMNS)
    return collapse_runs(
        events, ["date", SYMBOL], _ARRIVAL_ORDER_COLUMNS, BAR_VALUES
    ).selectExpr(
        "date",
        SYMBOL,
        "run_no AS version_no",
        *BAR_VALUES,
        "fetched_at AS valid_from",
        "next_fetched_at AS valid_to",
        "events AS deliveries",
    )


def compute_revision_delays(bronze: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count revisions per exchange by how many days the bar was behind the cursor when they arrived.

    A revision is a delivery that differs from the bar's previous version, starting from the stored one.
    The cursor is the symbol's latest date stored or delivered on an earlier UTC day, as in a daily load.
    ``share_seen`` is therefore the fraction of revisions that a lookback of ``days_behind`` would capture.
    """
    earliest_arrival = {
        "fetched_at": timestamp_seconds(lit(0)),
        "feed_seq": lit(0).cast("bigint"),
    }
    stored_bars = deduplicate_bars(bronze, BAR_VALUES).withColumns(earliest_arrival)
    revisions_per_load = (
        build_revision_history(
            deliveries.unionByName(stored_bars, allowMissingColumns=True)
        )
        .groupBy(*BAR_KEY, unix_date(utc_day("valid_from")).alias("load_day"))
        .agg(expr("count_if(version_no > 1) AS revisions"))
    )
    prior_loads_window = (
        Window.partitionBy(SYMBOL)
        .orderBy("load_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    days_behind = greatest(
        datediff(F.max("date").over(prior_loads_window), "date"), lit(0)
    ).cast("bigint")
    delays = (
        revisions_per_load.withColumn("days_behind", days_behind)
        .filter("revisions > 0")
        .groupBy(exchange(col(SYMBOL)).alias("exchange"), "days_behind")
        .agg(
            F.sum("revisions").alias("revisions"),
            count_distinct(SYMBOL).alias("symbols"),
        )
    )
    window = Window.partitionBy("exchange")
    cumulative_share = F.sum("revisions").over(window.orderBy("days_behind")) / F.sum(
        "revisions"
    ).over(window)
    return delays.withColumn("share_seen", cumulative_share)


def get_point_in_time_closes(feed: DataFrame) -> DataFrame:
    """Return each symbol's latest close as known at the end of each feed month, with its final revised value.

    Backtests need the point-in-time value; using the final value would introduce look-ahead bias.
    """
    versions = get_accepted_deliveries(feed).select(
        *BAR_KEY,
        utc_month("fetched_at").alias("since"),
        "close_price",
        *_ARRIVAL_ORDER_COLUMNS,
    )
    monthly_versions = latest_per_key(
        versions, [*BAR_KEY, "since"], _ARRIVAL_ORDER_COLUMNS
    ).repartition(SYMBOL)
    final_close = max_by("close_price", "since").over(Window.partitionBy(*BAR_KEY))
    quote = struct("date", *_ARRIVAL_ORDER_COLUMNS, "close_price", "final_close")
    month_window = Window.partitionBy(SYMBOL).orderBy("since")
    as_of_quotes = (
        monthly_versions.withColumn("final_close", final_close)
        .groupBy(SYMBOL, "since")
        .agg(F.max(quote).alias("quote"))
        .withColumns(
            {
                "quote": F.max("quote").over(month_window),
                "until": lead("since").over(month_window),
            }
        )
    )
    feed_months = (
        feed.select(utc_month("fetched_at").alias("month"))
        .distinct()
        .agg(collect_list("month"))
    )
    return as_of_quotes.withColumn("months", feed_months.scalar()).selectExpr(
        "explode(filter(months, month -> month >= since AND (until IS NULL OR month < until))) AS month",
        SYMBOL,
        "quote.date AS date",
        "quote.close_price AS known_close",
        "quote.final_close AS final_close",
        "quote.fetched_at AS fetched_at",
    )


def estimate_distinct_counts(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars, per UTC month and overall (period ``all``).

    The overall estimates come from merging the monthly HyperLogLog sketches, so the feed is read once and
    only sketches are shuffled.
    """
    bar_hash = when(
        col("bar_time").isNotNull(), xxhash64(SYMBOL, extract_date_string("bar_time"))
    )
    monthly_sketches = feed.groupBy(utc_month("fetched_at").alias("month")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(SYMBOL), _HLL_PRECISION).alias("symbols"),
        hll_sketch_agg(bar_hash, _HLL_PRECISION).alias("bars"),
    )
    total_placeholder = feed.sparkSession.sql(
        "SELECT 'all' AS period"
    )  # Emit a total even if the feed is empty.
    return (
        monthly_sketches.withColumn(
            "period", expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("symbols", True)).alias("symbols"),
            hll_sketch_estimate(hll_union_agg("bars", True)).alias("bars"),
        )
    )


def find_frequent_symbols(feed: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find symbols whose estimated row count is at least ``min_share`` of a UTC month's feed rows.

    Uses a fixed-size sketch and a single pass, regardless of symbol cardinality.
    """
    top_symbols = expr(
        f"approx_top_k({SYMBOL}, {int(1 / min_share) + 1}, {_MAX_SKETCH_ITEMS})"
    )
    return (
        feed.groupBy(utc_month("fetched_at").alias("month"))
        .agg(count("*").alias("month_rows"), top_symbols.alias("heaviest"))
        .select(
            "month", inline("heaviest").alias(SYMBOL, "estimated_rows"), "month_rows"
        )
        .filter(col("estimated_rows") >= min_share * col("month_rows"))
    )
