"""Schemas and primary keys of the input and warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Parquet compression codec for warehouse tables and snapshots.
COMPRESSION = "zstd"

SYMBOL = "stock_symbol"
BAR_KEY = (SYMBOL, "date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICE_COLUMNS, "volume")
INDICATOR_COLUMNS = ("daily_return", "ma50", "ma200", "volatility", "rsi", "macd")

# Ordering columns that determine the latest version of a bar: provider response time, then
# ingestion order (of the row in the typed feed, or of the file), then line number within the file.
DELIVERY_ORDER = {"fetched_at": "timestamp", "feed_seq": "bigint", "line_no": "bigint"}


def ddl(columns: Mapping[str, str]) -> str:
    """Format a column-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key and storage layout of a table.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Column names and Spark SQL types, in order.
        key: Primary key columns.
        optional: Optional input columns, read as null when missing from a file.
        stand_ins: Maps an optional column to the fallback column used when it is missing from a file.
        precedence: Stored ordering columns that decide whether a conditional upsert replaces an existing row.
            The highest value wins, and ties go to the latest write.
        bucketed: Whether stored rows are bucketed by symbol and sorted by key. If so, the key must be
            the symbol followed by a date or timestamp.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: Mapping[str, str] = field(default_factory=dict)
    stand_ins: Mapping[str, str] = field(default_factory=dict)
    precedence: Mapping[str, str] = field(default_factory=dict)
    bucketed: bool = False


_BAR_KEY_TYPES = {"date": "date", SYMBOL: "string"}
_PRICE_TYPES = dict.fromkeys(PRICE_COLUMNS, "double")

WATCHLIST = TableSpec(
    "watchlist",
    {"entry_no": "bigint", "company_name": "string", SYMBOL: "string"},
    key=("entry_no",),
)

PRICE_FEED = TableSpec(
    "price_feed",
    {
        "feed_seq": "bigint",
        "fetch_id": "bigint",
        SYMBOL: "string",
        "fetched_at": "timestamp",
        "bar_time": "string",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "volume": "bigint",
    },
    key=("feed_seq",),
    optional={"adj_close": "double", "dividends": "double", "stock_splits": "double"},
    stand_ins={"adj_close": "close"},
)

FEED_FILES = TableSpec(
    "feed_files",
    {
        "file_id": "bigint",
        SYMBOL: "string",
        "fetched_at": "timestamp",
        "file_format": "string",
        "fetch_error": "string",
        "body": "string",
    },
    key=("file_id",),
)

STOCKS = TableSpec(
    "stocks",
    {
        SYMBOL: "string",
        "company_name": "string",
        "sector": "string",
        "country": "string",
    },
    key=(SYMBOL,),
)

BRONZE = TableSpec(
    "raw_stock_data",
    {
        **_BAR_KEY_TYPES,
        **_PRICE_TYPES,
        "adjusted_close": "double",
        "volume": "bigint",
        "data_ingestion_timestamp": "timestamp",
    },
    key=BAR_KEY,
    precedence=DELIVERY_ORDER,
    bucketed=True,
)

SILVER = TableSpec(
    "processed_stock_prices",
    {**_BAR_KEY_TYPES, **_PRICE_TYPES, "volume": "bigint"},
    key=BAR_KEY,
    bucketed=True,
)

GOLD = TableSpec(
    "stock_analytics",
    {**_BAR_KEY_TYPES, **dict.fromkeys(INDICATOR_COLUMNS, "double")},
    key=BAR_KEY,
    bucketed=True,
)

REJECTED_FETCHES = TableSpec(
    "rejected_fetches",
    {**PRICE_FEED.columns, **PRICE_FEED.optional, "reason": "string"},
    key=PRICE_FEED.key,
)

REJECTED_FILES = TableSpec(
    "rejected_files",
    {**FEED_FILES.columns, "outcome": "string", "reason": "string"},
    key=FEED_FILES.key,
)

LOAD_LOG = TableSpec(
    "load_log",
    {
        "run_time": "timestamp",
        SYMBOL: "string",
        "rows_taken": "bigint",
        "first_date": "date",
        "last_date": "date",
    },
    key=(SYMBOL, "run_time", "first_date"),
)

# Symbols whose backfill has started but has not reached Gold yet.
PENDING_BACKFILLS = TableSpec("pending_backfills", {SYMBOL: "string"}, key=(SYMBOL,))

KEY_FINDINGS = TableSpec(
    "key_findings",
    {
        "table_name": "string",
        "rule": "string",
        "offending_key": "string",
        "row_count": "bigint",
    },
    key=("table_name", "rule", "offending_key"),
)
