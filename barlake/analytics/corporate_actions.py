"""Reports on splits and dividends, which are present in the feed but dropped during loading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    product,
    struct,
    try_divide,
    unix_date,
    when,
)

from barlake.functions.dates import utc_day
from barlake.functions.windows import previous_positive
from barlake.operators.feed import get_latest_deliveries
from barlake.operators.keys import filter_by_symbols
from barlake.operators.skew import join_lookup
from barlake.schemas import BAR_KEY, SYMBOL
from barlake.sources.scratch import materialize


def split_adjusted_closes(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return split-adjusted closes for stored bars that were ingested before a later split."""
    split_keys = materialize(
        deliveries.filter("stock_splits > 0").select(*BAR_KEY).distinct()
    )
    versions = join_lookup(deliveries, split_keys, BAR_KEY, "left_semi")
    splits = get_latest_deliveries(versions, ["stock_splits"]).filter(
        "stock_splits > 0"
    )
    timeline = (
        filter_by_symbols(bars, split_keys)
        .select(
            "date",
            SYMBOL,
            "close_price",
            utc_day("data_ingestion_timestamp").alias("day"),
        )
        .unionByName(
            splits.select(SYMBOL, col("date").alias("day"), "stock_splits"),
            allowMissingColumns=True,
        )
    )
    return (
        timeline.withColumn("split_factor", _cumulative_split_factor("stock_splits"))
        .filter("date IS NOT NULL AND split_factor IS NOT NULL")
        .selectExpr(
            "date",
            SYMBOL,
            "close_price",
            "split_factor",
            "try_divide(close_price, split_factor) AS restated_close",
        )
    )


def dividends(deliveries: DataFrame) -> DataFrame:
    """Return the dividends in the latest version of each bar, with their yield on the previous close."""
    return (
        get_latest_deliveries(deliveries, ["close_price", "dividends"])
        .withColumn("previous_close", previous_positive(col("close_price")))
        .filter("dividends > 0")
        .selectExpr(
            "date",
            SYMBOL,
            "dividends AS dividend",
            "previous_close",
            "dividends / previous_close AS dividend_yield",
        )
    )


def total_return_closes(deliveries: DataFrame) -> DataFrame:
    """Compute the split- and dividend-adjusted close, which the typed feed does not provide.

    The provider only adjusts a bar for splits up to its fetch date, so its close and dividend are first
    divided by the ``split_factor`` of all later splits. Each dividend then scales all earlier closes by
    ``1 - dividend / previous close``. Dividends at or above the previous close are ignored as invalid.
    """
    bars = get_latest_deliveries(
        deliveries, ["close_price", "dividends", "stock_splits"]
    )
    fetch_event = struct(
        utc_day("fetched_at").alias("day"), lit(None).cast("double").alias("ratio")
    )
    split_event = struct(col("date").alias("day"), col("stock_splits").alias("ratio"))
    events = when(col("stock_splits") > 0, array(fetch_event, split_event)).otherwise(
        array(fetch_event)
    )
    later_bars_window = (
        Window.partitionBy(SYMBOL)
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dividend_factor = product(
        expr("IF(paid_out > 0 AND paid_out < 1, 1 - paid_out, 1)")
    ).over(later_bars_window)
    return (
        bars.select("*", inline(events))
        .withColumn(
            "split_factor", coalesce(_cumulative_split_factor("ratio"), lit(1.0))
        )
        .filter("ratio IS NULL")
        .withColumn("restated", try_divide("close_price", "split_factor"))
        .withColumn(
            "paid_out",
            try_divide("dividends", "split_factor")
            / previous_positive(col("restated")),
        )
        .withColumn("dividend_factor", coalesce(dividend_factor, lit(1.0)))
        .withColumn("adjusted_close", expr("restated * dividend_factor"))
        .select(
            "date",
            SYMBOL,
            "close_price",
            "split_factor",
            "dividend_factor",
            "adjusted_close",
        )
    )


def _cumulative_split_factor(ratio_col: str) -> Column:
    """Return the product of a symbol's split ratios after each event's ``day``, or null if there are none."""
    window = (
        Window.partitionBy(SYMBOL)
        .orderBy(-unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return product(ratio_col).over(window)
