"""Select the deliveries to load into Bronze.

Deliveries are filtered by their symbol's cursor first, so untracked and old bars are never sorted. Hot
symbols are deduplicated by bar before any grouping by symbol, so they do not cause skew.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest, least, lit, unix_date

from barlake.functions.dates import utc_day
from barlake.operators.feed import (
    find_hot_symbols,
    get_latest_deliveries_bucketed,
    get_latest_deliveries,
)
from barlake.operators.keys import (
    MAX_LITERAL_VALUES,
    isin_if_small,
    latest_per_key,
    full_outer_join_as_structs,
)
from barlake.operators.skew import join_lookup
from barlake.schemas import BAR_KEY, BAR_VALUES, DELIVERY_ORDER, SYMBOL

# The first day loaded for a symbol that has no stored history.
DEFAULT_START_DATE = dt.date(2020, 1, 1)


def get_latest_dates(bronze: DataFrame) -> DataFrame:
    """Return the ``latest_date`` stored for each symbol."""
    return bronze.groupBy(SYMBOL).agg(F.max("date").alias("latest_date"))


def max_stored_date(bronze: DataFrame) -> Column:
    """Return the maximum date across all symbols as a scalar subquery."""
    return bronze.agg(F.max("date")).scalar()


def cursors(
    watchlist: DataFrame,
    latest_dates: DataFrame,
    start_date: dt.date = DEFAULT_START_DATE,
    lookback_days: int = 0,
) -> DataFrame:
    """Return each tracked symbol's cursor, ``start_date``, along with the columns of ``latest_dates``.

    ``latest_dates`` must include ``latest_date``. That day is reloaded, since it may have been loaded before
    the session settled. The preceding ``lookback_days`` are also reloaded to pick up corrections, but the
    lookback never extends before the ``start_date`` argument.
    """
    if lookback_days < 0:
        raise ValueError(
            f"a load that looks back {lookback_days} days would skip new bars"
        )
    cursor_date = greatest(
        date_sub("latest_date", lookback_days), least("latest_date", lit(start_date))
    )
    return (
        watchlist.select(SYMBOL)
        .distinct()
        .join(latest_dates, SYMBOL, "left")
        .withColumn("start_date", cursor_date)
    )


def filter_from_cursor(
    bars: DataFrame, symbol_cursors: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Keep the bars dated on or after their symbol's cursor, dropping untracked symbols.

    ``symbol_cursors`` should be materialized.
    """
    joined = join_lookup(
        bars,
        symbol_cursors.select(SYMBOL, "start_date"),
        [SYMBOL],
        "inner",
        counts=counts,
    )
    return joined.filter("date >= start_date").select(*bars.columns)


def cursor_pushdown_filter(symbol_cursors: DataFrame) -> Column:
    """Build a pushdown predicate for the feed scan that matches a superset of the rows the cursors select."""
    earliest_cursors = symbol_cursors.orderBy("start_date").take(MAX_LITERAL_VALUES + 1)
    min_start_date = earliest_cursors[0].start_date if earliest_cursors else dt.date.max
    return isin_if_small(SYMBOL, [row[SYMBOL] for row in earliest_cursors]) & (
        col("bar_time") >= min_start_date.isoformat()
    )


def build_incremental_batch(
    deliveries: DataFrame,
    symbol_cursors: DataFrame,
    buckets: int,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the latest delivery of each bar on or after its symbol's cursor, in ``buckets`` partitions.

    Pass the ``counts`` from ``profile_feed`` to detect hot symbols without another pass over the feed.
    """
    return get_latest_deliveries_bucketed(
        filter_from_cursor(deliveries, symbol_cursors, counts),
        find_hot_symbols(deliveries, counts),
        buckets,
    )


def build_catch_up_batch(deliveries: DataFrame, symbol_cursors: DataFrame) -> DataFrame:
    """Compute, in a single pass, the net result of running one incremental load per UTC delivery day.

    Each load would advance the cursor to the latest date delivered so far. A delivery is therefore loaded
    if and only if it is dated on or after both the initial cursor and every bar delivered on earlier days.
    """
    with_load_day = deliveries.select(
        *BAR_KEY,
        *BAR_VALUES,
        "adjusted_close",
        *DELIVERY_ORDER,
        unix_date(utc_day("fetched_at")).alias("load_day"),
    )
    candidates = latest_per_key(
        filter_from_cursor(with_load_day, symbol_cursors),
        [*BAR_KEY, "load_day"],
        DELIVERY_ORDER,
    )
    prior_loads_window = (
        Window.partitionBy(SYMBOL)
        .orderBy("load_day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_cursor = candidates.withColumn(
        "cursor", F.max("date").over(prior_loads_window)
    )
    return get_latest_deliveries(with_cursor.filter("cursor IS NULL OR date >= cursor"))


def build_backfill_batch(
    deliveries: DataFrame,
    watchlist: DataFrame,
    buckets: int,
    start_date: dt.date = DEFAULT_START_DATE,
) -> DataFrame:
    """Return the latest delivery of each tracked bar on or after ``start_date``, ignoring cursors."""
    in_range = deliveries.filter(col("date") >= start_date)
    tracked = join_lookup(
        in_range, watchlist.select(SYMBOL).distinct(), [SYMBOL], "left_semi"
    )
    return get_latest_deliveries_bucketed(
        tracked, find_hot_symbols(deliveries), buckets
    )


def find_corrected_closes(
    stored_bars: DataFrame, deliveries: DataFrame, buckets: int
) -> DataFrame:
    """Return the stored bars whose close the provider has since corrected, with the new close and its delivery.

    Bars whose ingestion timestamp already matches that delivery are included, so a job that was interrupted
    after correcting them still knows which symbols to recompute. ``stored_bars`` is not shuffled if its
    bucket count matches ``buckets``.
    """
    in_range = deliveries.filter(col("date") <= max_stored_date(stored_bars))
    latest = get_latest_deliveries_bucketed(
        in_range, find_hot_symbols(deliveries), buckets, ["close_price"]
    )
    return (
        full_outer_join_as_structs(
            BAR_KEY,
            bar=stored_bars.withColumnRenamed("close_price", "stored_close"),
            delivery=latest,
        )
        .filter("bar IS NOT NULL AND delivery IS NOT NULL")
        .select(*BAR_KEY, "bar.*", "delivery.*")
        .filter(
            "close_price IS DISTINCT FROM stored_close OR data_ingestion_timestamp = fetched_at"
        )
        .drop("stored_close")
    )


def with_ingestion_timestamp(
    batch: DataFrame, run_time: dt.datetime | None = None
) -> DataFrame:
    """Add the ``data_ingestion_timestamp`` audit column: ``run_time`` if given, otherwise each row's ``fetched_at``."""
    audit_time = col("fetched_at") if run_time is None else lit(as_utc(run_time))
    return batch.withColumn("data_ingestion_timestamp", audit_time)


def as_utc(timestamp: dt.datetime) -> dt.datetime:
    """Return a timezone-aware datetime, interpreting a naive one as UTC rather than system local time."""
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)
