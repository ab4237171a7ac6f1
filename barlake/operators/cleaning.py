"""Bronze-to-Silver cleaning: deduplicate bars by symbol and date, and fill missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by

from barlake.functions.numbers import nan_to_null
from barlake.functions.windows import fill_gaps
from barlake.operators.keys import latest_in_series
from barlake.operators.skew import HOT_KEY_ROWS, find_hot_keys, estimate_partition_count
from barlake.schemas import BAR_KEY, BAR_VALUES, PRICE_COLUMNS, SILVER, SYMBOL

_INGESTION_TIME_COLUMN = "data_ingestion_timestamp"
_BRONZE_PRICES = (*PRICE_COLUMNS, "adjusted_close")


def deduplicate_bars(
    bronze: DataFrame,
    values: Sequence[str] = (*_BRONZE_PRICES, "volume"),
    hot_rows: int = HOT_KEY_ROWS,
    buckets: int | None = None,
) -> DataFrame:
    """Return the most recently ingested version of each bar, with the given value columns and NaN converted to null.

    Versions with the same ingestion time must be exact duplicates.

    Bars are shuffled once, by symbol, and returned in the sort order that time series windows need. Hot
    symbols are pre-aggregated by date, so each contributes at most one row per date to its task.
    The partition count scales with the input size, unless ``buckets`` gives the target table's bucket count.
    """
    versions = bronze.select("date", SYMBOL, *values, _INGESTION_TIME_COLUMN)
    hot_symbols = find_hot_keys(versions, [SYMBOL], hot_rows)
    hot_deduplicated = (
        versions.join(hot_symbols, SYMBOL, "left_semi")
        .groupBy(*BAR_KEY)
        .agg(
            F.max(_INGESTION_TIME_COLUMN).alias(_INGESTION_TIME_COLUMN),
            *(max_by(name, _INGESTION_TIME_COLUMN).alias(name) for name in values)
        )
    )
    combined = versions.join(hot_symbols, SYMBOL, "left_anti").unionByName(
        hot_deduplicated
    )
    latest = latest_in_series(
        combined.repartition(buckets or estimate_partition_count(bronze), SYMBOL),
        [_INGESTION_TIME_COLUMN],
    )
    without_nan = [
        nan_to_null(name).alias(name) if name in _BRONZE_PRICES else name
        for name in values
    ]
    return latest.select("date", SYMBOL, *without_nan, _INGESTION_TIME_COLUMN)


def fill_bars(bars: DataFrame) -> DataFrame:
    """Fill nulls in whichever price and volume columns are present. Missing dates are not added.

    Each price column is forward-filled per symbol, then backward-filled.
    Null volume becomes 0, since carrying it forward would double-count a day's trades.
    """
    fill_exprs = {
        name: fill_gaps(name) for name in PRICE_COLUMNS if name in bars.columns
    }
    if "volume" in bars.columns:
        fill_exprs["volume"] = coalesce("volume", lit(0))
    return bars.withColumns(fill_exprs)


def silver_rows(bars: DataFrame) -> DataFrame:
    """Build Silver rows from bars that are already unique by symbol and date."""
    return fill_bars(bars.select(*SILVER.columns))


def clean_bars(bronze: DataFrame, buckets: int | None = None) -> DataFrame:
    """Build Silver rows from Bronze rows that may contain duplicates and NaN. See ``deduplicate_bars`` for ``buckets``."""
    return silver_rows(deduplicate_bars(bronze, BAR_VALUES, buckets=buckets))


def drop_unpriced_symbols(filled_bars: DataFrame) -> DataFrame:
    """Drop symbols with no close price at all. Only these still have a null close after filling."""
    return filled_bars.filter("close_price IS NOT NULL")


def clean_closes(bronze: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return each symbol's deduplicated, null-filled ``close_price`` series, plus any Silver ``extra_columns``."""
    return drop_unpriced_symbols(
        fill_bars(
            deduplicate_bars(bronze, ["close_price", *extra_columns]).drop(
                _INGESTION_TIME_COLUMN
            )
        )
    )
