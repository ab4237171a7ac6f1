"""Tracks Silver and Gold refresh progress against Bronze for each symbol.

Each refresh records the last Bronze batch it processed, so the next refresh only needs to read later batches.
It also records a *resume point*: a bar some way before the symbol's latest, with the last known prices and
the EMAs as of that bar. All later values can be recomputed exactly from this state and the subsequent bars.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from barlake.functions.windows import bar_number, fill_gaps, unbounded_symbol_window
from barlake.operators.indicators import (
    LONG_TREND_PERIOD,
    MACD_FAST_SPAN,
    MACD_SLOW_SPAN,
)
from barlake.operators.keys import MAX_LITERAL_VALUES
from barlake.operators.loading import get_latest_dates
from barlake.schemas import PRICE_COLUMNS, SYMBOL, TableSpec
from barlake.sources.warehouse import Warehouse

# Changes within this many of a symbol's latest bars (about one quarter) are recomputed from its resume point.
# Older changes trigger a full recompute from the symbol's first bar.
REVISABLE_BARS = 70

_RESUME_FIELDS = {
    "date": "date",
    "covers_from": "date",
    **dict.fromkeys((*PRICE_COLUMNS, "fast_ema", "slow_ema"), "double"),
}

REFRESH_PROGRESS = TableSpec(
    "refresh_progress",
    {
        SYMBOL: "string",
        "bronze_batch": "int",
        "first_date": "date",
        "latest_date": "date",
        "resume": f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _RESUME_FIELDS.items())}>",
    },
    key=(SYMBOL,),
)


def get_bronze_status(
    warehouse: Warehouse, symbols: DataFrame, full_refresh: bool = False
) -> DataFrame:
    """Return each symbol's refresh progress, updated with the Bronze batches after its ``bronze_batch``.

    ``changed_from`` is the earliest date written by those batches, if any. ``resume`` is null unless it
    covers that change. ``full_refresh`` ignores the stored progress.
    """
    progress_table = warehouse.table(REFRESH_PROGRESS)
    full_refresh = full_refresh or progress_table.is_new()
    stored_df = (
        progress_table.read().limit(0) if full_refresh else progress_table.read()
    )
    progress_df = (
        symbols.select(SYMBOL)
        .distinct()
        .join(stored_df, SYMBOL, "left")
        .fillna({"bronze_batch": 0})
    )
    versions_df = (
        warehouse.bronze.versions()
        if full_refresh
        else _read_unprocessed_versions(warehouse, progress_df)
    )
    batch_stats_df = versions_df.groupBy(col(SYMBOL).alias("symbol"), "written").agg(
        F.min("date").alias("from_date"),
        F.max("date").alias("to_date"),
        *(count(price).alias(price) for price in PRICE_COLUMNS),
    )
    # The first non-null price in a column is backfilled into all earlier bars.
    needs_backfill = " OR ".join(
        f"({price} > 0 AND resume.{price} IS NULL)" for price in PRICE_COLUMNS
    )
    return (
        progress_df.join(
            batch_stats_df,
            expr(f"{SYMBOL} = symbol AND written > bronze_batch"),
            "left",
        )
        .groupBy(*REFRESH_PROGRESS.columns)
        .agg(
            F.min("from_date").alias("changed_from"),
            F.max("to_date").alias("changed_to"),
            expr(
                f"any(from_date < resume.covers_from OR {needs_backfill}) AS uncovered"
            ),
        )
        .selectExpr(
            SYMBOL,
            "bronze_batch",
            "least(first_date, changed_from) AS first_date",
            "greatest(latest_date, changed_to) AS latest_date",
            "IF(uncovered, NULL, resume) AS resume",
            "changed_from",
        )
    )


def get_latest_stored_dates(warehouse: Warehouse, symbols: DataFrame) -> DataFrame:
    """Return the ``latest_date`` in Bronze for at least the given symbols, reading incrementally where possible."""
    if warehouse.table(REFRESH_PROGRESS).is_new():
        return get_latest_dates(warehouse.bronze.written_keys())
    return get_bronze_status(warehouse, symbols).select(SYMBOL, "latest_date")


def with_resumed_prices(bars: DataFrame) -> DataFrame:
    """Restore the last known prices on each symbol's ``resume`` bar so that forward filling continues from it."""
    is_resume_bar = expr("date = resume.date")
    return bars.withColumns(
        {
            p: when(is_resume_bar, col(f"resume.{p}")).otherwise(col(p))
            for p in PRICE_COLUMNS
        }
    )


def compute_resume_points(bars: DataFrame) -> DataFrame:
    """Compute each symbol's next ``resume`` point from the output of ``with_resumed_prices``.

    The result is null if the history is too short, or if a price at that point is backfilled from a later bar.
    """
    trailing_bars = LONG_TREND_PERIOD + REVISABLE_BARS - 2
    # Age is the number of bars before the resume point, so it is negative for later bars.
    numbered_df = bars.withColumns(
        {
            "clean_close": fill_gaps("close_price"),
            "bar_no": bar_number(),
            "bars": count("*").over(unbounded_symbol_window()),
        }
    ).withColumn("age", expr(f"bars - bar_no - {trailing_bars}"))
    fields = {
        "date": "max(IF(age = 0, date, NULL))",
        "covers_from": f"max(IF(age = {1 - LONG_TREND_PERIOD}, date, NULL))",
        **{
            price: f"max_by({price}, IF(age >= 0 AND {price} IS NOT NULL, date, NULL))"
            for price in PRICE_COLUMNS
        },
        "fast_ema": _ema_at_resume_point(MACD_FAST_SPAN, "resume.fast_ema"),
        "slow_ema": _ema_at_resume_point(MACD_SLOW_SPAN, "resume.slow_ema"),
    }
    no_backfill = " AND ".join(
        f"({fields[price]} IS NOT NULL OR count({price}) = 0)"
        for price in PRICE_COLUMNS
    )
    fields_sql = ", ".join(f"{fields[name]} AS {name}" for name in _RESUME_FIELDS)
    return numbered_df.groupBy(SYMBOL).agg(
        expr(
            f"IF(max(age) >= 0 AND {no_backfill}, struct({fields_sql}), NULL) AS next_resume"
        )
    )


def _ema_at_resume_point(span: int, initial_ema: str) -> str:
    """Build SQL for the EMA at age 0 as a single weighted sum, seeded with ``initial_ema`` if it is not null."""
    alpha = 2 / (span + 1)
    term = f"IF(bar_no = 1, coalesce({initial_ema}, clean_close), {alpha!r}D * clean_close)"
    return f"sum(IF(age >= 0, pow({1 - alpha!r}D, age) * {term}, NULL))"


def _read_unprocessed_versions(warehouse: Warehouse, progress: DataFrame) -> DataFrame:
    """Read Bronze versions after the earliest recorded batch, without a few lagging symbols widening the whole scan."""
    lagging_rows = (
        progress.select(SYMBOL, "bronze_batch")
        .orderBy("bronze_batch")
        .take(MAX_LITERAL_VALUES + 1)
    )
    predicate = col(SYMBOL).isin(
        [row[SYMBOL] for row in lagging_rows[:MAX_LITERAL_VALUES]]
    )
    if len(lagging_rows) > MAX_LITERAL_VALUES:
        predicate |= col("written") > lagging_rows[-1].bronze_batch
    return warehouse.bronze.versions(
        after=lagging_rows[0].bronze_batch if lagging_rows else 0
    ).filter(predicate)
