"""Builders for small test inputs. All companies, symbols and prices in the tests are synthetic."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import (
    BRONZE,
    FEED_FILES,
    PRICE_COLUMNS,
    PRICE_FEED,
    STOCKS,
    WATCHLIST,
    TableSpec,
)

NAN = float("nan")
FIRST_DAY = dt.date(2020, 1, 1)
LOADED_AT = dt.datetime(2022, 12, 30, 22, tzinfo=dt.UTC)
FETCHED_AT = dt.datetime(2023, 1, 2, 22, tzinfo=dt.UTC)
RUN_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=offset)


def bar(symbol: str, day_offset: int, close: float | None, **overrides) -> dict:
    """Build a Bronze row with every price column defaulting to ``close``."""
    prices = dict.fromkeys((*PRICE_COLUMNS, "adjusted_close"), close)
    return {
        "date": day(day_offset),
        "stock_symbol": symbol,
        **prices,
        "volume": 100,
        "data_ingestion_timestamp": LOADED_AT,
        **overrides,
    }


def feed_row(
    seq: int,
    symbol: str,
    day_offset: int,
    close: float | None,
    hours: float = 0,
    **overrides,
) -> dict:
    """Build a feed row with its own fetch ID, fetched ``hours`` after ``FETCHED_AT``."""
    return {
        "feed_seq": seq,
        "fetch_id": seq,
        "stock_symbol": symbol,
        "fetched_at": FETCHED_AT + dt.timedelta(hours=hours),
        "bar_time": f"{day(day_offset)} 00:00:00+05:30",
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 100,
        "dividends": 0.0,
        "stock_splits": 0.0,
        **overrides,
    }


def response_row(
    file_id: int,
    body: str | None,
    file_format: str = "csv",
    hours: float = 0,
    **overrides,
) -> dict:
    return {
        "file_id": file_id,
        "stock_symbol": "A",
        "fetched_at": FETCHED_AT + dt.timedelta(hours=hours),
        "file_format": file_format,
        "fetch_error": None,
        "body": body,
        **overrides,
    }


def watchlist_rows(*symbols: str) -> list[dict]:
    return [
        {
            "entry_no": entry_no,
            "company_name": f"Bank {entry_no}",
            "stock_symbol": symbol,
        }
        for entry_no, symbol in enumerate(symbols, start=1)
    ]


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    columns = {
        **spec.columns,
        **{name: dtype for name, dtype in spec.optional.items() if name != "adj_close"},
    }
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def make_closes_df(
    spark: SparkSession, series: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build a DataFrame of clean close prices on consecutive days for each symbol."""
    rows = (
        bar(symbol, n, float(close))
        for symbol, closes in series.items()
        for n, close in enumerate(closes)
    )
    return make_df(spark, BRONZE, rows).select(
        "date", "stock_symbol", "close_price", "volume"
    )


def write_tables(output_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all five input tables as Parquet. Tables omitted from ``rows`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in (WATCHLIST, STOCKS, BRONZE, PRICE_FEED, FEED_FILES):
        pq.write_table(
            make_arrow_table(spec, rows.get(spec.name, ())),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by symbol and date, as scalars for a single column or tuples otherwise."""
    sort_keys = [name for name in ("stock_symbol", "date") if name in rows.columns]
    table = rows.orderBy(*sort_keys, *columns).select(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))
