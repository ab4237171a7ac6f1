"""From the provider's typed feed to *deliveries*.

A delivery is one version of one bar, under Bronze's column names, with the ``DELIVERY_ORDER`` columns
that tell which version is newer. A *fetch* is one answer of the provider. It is accepted or rejected
whole: one unreadable date means that the answer cannot be trusted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat, expr, lit, when

from barlake.functions.dates import extract_date_string, trading_day
from barlake.functions.numbers import nan_to_null
from barlake.operators.keys import latest_in_series, latest_per_key
from barlake.operators.skew import find_hot_keys, join_lookup
from barlake.schemas import BAR_KEY, BAR_VALUES, DELIVERY_ORDER, PRICE_FEED, SYMBOL
from barlake.sources.scratch import materialize

# Bronze's name for each price column of the feed.
_PRICE_NAMES = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}
_CORPORATE_ACTIONS = ("dividends", "stock_splits")


def bar_date() -> Column:
    """A feed row's trading day; null if it has no real one."""
    return trading_day(col("bar_time"))


def profile_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a load must know before it takes any row, from one pass over the feed.

    Returns the ``fetch_id`` and ``bar_time`` of the undated rows, which are all that ``rejected_fetches`` needs,
    and each symbol's ``count`` of dated rows, which its deliveries cannot exceed.
    """
    evidence = (
        when(col("undated"), col(name)).alias(name) for name in ("fetch_id", "bar_time")
    )
    tally = materialize(
        feed.withColumn("undated", bar_date().isNull())
        .groupBy(SYMBOL, "undated", *evidence)
        .count()
    )
    return tally.filter("undated").select("fetch_id", "bar_time"), tally.filter(
        "NOT undated"
    ).select(SYMBOL, "count")


def rejected_fetches(feed: DataFrame) -> DataFrame:
    """The ``fetch_id`` of every fetch that holds an unreadable date, with a ``reason``.

    The list is stored, so its true size is known, and a small one spares the feed a shuffle.
    """
    example = F.min(
        coalesce(
            concat(lit("'"), extract_date_string("bar_time"), lit("'")), lit("null")
        )
    )
    reason = concat(lit("bar_time holds no real YYYY-MM-DD day: "), example)
    return materialize(
        feed.filter(bar_date().isNull()).groupBy("fetch_id").agg(reason.alias("reason"))
    )


def rejected_rows(feed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Every row of the rejected fetches once, as it came, with the reason."""
    absent = {
        name: lit(None) for name in PRICE_FEED.optional if name not in feed.columns
    }
    return (
        join_lookup(feed, rejected, ["fetch_id"], "inner")
        .distinct()
        .withColumns(absent)
    )


def get_accepted_deliveries(
    feed: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """The rows of all accepted fetches as deliveries, NaN as null. Repeated rows stay.

    ``adjusted_close`` copies the close only if the feed has no ``adj_close`` column; nulls in that
    column stay null. Pass ``rejected`` if ``rejected_fetches`` has been worked out already.
    """
    if rejected is None:
        rejected = rejected_fetches(feed)
    adjusted = "adj_close" if "adj_close" in feed.columns else "close"
    return join_lookup(feed, rejected, ["fetch_id"], "left_anti").select(
        bar_date().alias("date"),
        SYMBOL,
        *(nan_to_null(name).alias(renamed) for name, renamed in _PRICE_NAMES.items()),
        nan_to_null(adjusted).alias("adjusted_close"),
        "volume",
        *(
            nan_to_null(name).alias(name)
            for name in _CORPORATE_ACTIONS
            if name in feed.columns
        ),
        "fetched_at",
        "feed_seq",
        expr("1L AS line_no"),
    )


def get_latest_deliveries(
    delivered: DataFrame, values: Sequence[str] = (*BAR_VALUES, "adjusted_close")
) -> DataFrame:
    """The newest delivery of each bar, with the given value columns. Versions never mix."""
    return latest_per_key(
        delivered.select(*BAR_KEY, *values, *DELIVERY_ORDER), BAR_KEY, DELIVERY_ORDER
    )


def find_hot_symbols(
    delivered: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """The symbols with too many deliveries for one task, by any known ``counts``, stored and marked for broadcast."""
    return broadcast(materialize(find_hot_keys(delivered, [SYMBOL], counts=counts)))


def get_latest_deliveries_bucketed(
    delivered: DataFrame,
    flooding: DataFrame,
    buckets: int,
    values: Sequence[str] = (*BAR_VALUES, "adjusted_close"),
) -> DataFrame:
    """``latest_deliveries`` dealt like the buckets of a price table, so that storing them moves no row again.

    The ``flooding`` symbols are first reduced by bar, so no task gets more than their calendar.
    """
    reduced = get_latest_deliveries(
        delivered.join(flooding, SYMBOL, "left_semi"), values
    )
    ordinary = delivered.join(flooding, SYMBOL, "left_anti").select(*reduced.columns)
    return latest_in_series(
        reduced.union(ordinary).repartition(buckets, SYMBOL), DELIVERY_ORDER
    )
