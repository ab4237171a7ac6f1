"""Materialized views built only from the feed: quotes, RSI and weekly bars for all symbols."""

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    isnotnull,
    max_by,
    min_by,
    trunc,
    when,
    zeroifnull,
)

from barlake.functions.labels import rsi_zone
from barlake.operators.cleaning import fill_bars, drop_unpriced_symbols
from barlake.operators.dimension import with_company_name
from barlake.operators.feed import get_accepted_deliveries, get_latest_deliveries
from barlake.operators.indicators import (
    RSI_PERIOD,
    get_last_n_rows,
    with_bar_numbers,
    with_returns,
    with_rsi,
)
from barlake.operators.keys import repartition_by_bucket
from barlake.schemas import (
    BAR_KEY,
    BAR_VALUES,
    DELIVERY_ORDER,
    PRICE_COLUMNS,
    SILVER,
    SYMBOL,
    TableSpec,
)
from barlake.sources.scopes import Scope, Since
from barlake.sources.warehouse import Warehouse
from barlake.streaming.job import StreamJob
from barlake.streaming.lead_in import get_lookback_start_dates

QUOTE_BOARD = TableSpec(
    "quote_board",
    {
        SYMBOL: "string",
        "company_name": "string",
        "date": "date",
        "close_price": "double",
        "previous_close": "double",
        "daily_return": "double",
        "volume": "bigint",
        "fetched_at": "timestamp",
    },
    key=(SYMBOL,),
)

RSI_WATCH = TableSpec(
    "rsi_watch",
    {
        SYMBOL: "string",
        "date": "date",
        "close_price": "double",
        "rsi": "double",
        "zone": "string",
    },
    key=(SYMBOL,),
)

WEEKLY_BARS = TableSpec(
    "weekly_bars",
    {
        SYMBOL: "string",
        "week_start": "date",
        **dict.fromkeys(PRICE_COLUMNS, "double"),
        "volume": "bigint",
        "bars": "bigint",
    },
    key=(SYMBOL, "week_start"),
    bucketed=True,
)


class FeedMaterializedView(StreamJob):
    """Base class for materialized views over the latest version of each bar.

    Each view stores the ``values`` columns in its own input table, because a revision can set a close to
    null and make a much older close relevant again.
    """

    values: ClassVar[tuple[str, ...]]

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        columns = {name: SILVER.columns[name] for name in (*BAR_KEY, *self.values)}
        self.bars = warehouse.table(
            TableSpec(
                f"{self.output.name}_input",
                columns,
                BAR_KEY,
                precedence=DELIVERY_ORDER,
                bucketed=True,
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.update(
            self.bars.offer(
                get_latest_deliveries(get_accepted_deliveries(batch_df), self.values)
            )
        )

    @abstractmethod
    def update(self, incoming_df: DataFrame) -> None:
        """Recompute the rows of the view affected by the incoming bars."""

    def last_bars(self, incoming_df: DataFrame, closes: int) -> DataFrame:
        """Read enough recent bars for each incoming symbol to include ``closes`` non-null closes, if available."""
        affected_df = incoming_df.groupBy(SYMBOL).agg(F.max("date").alias("touched_on"))
        return self.bars.read(
            Since(
                get_lookback_start_dates(self.bars, affected_df, closes), "read_from"
            ),
            with_precedence=True,
        )


class QuoteBoard(FeedMaterializedView):
    """Maintain each symbol's latest close and its change from the previous close."""

    output = QUOTE_BOARD
    values = ("close_price", "volume")

    def __init__(self, warehouse: Warehouse, stocks: DataFrame):
        super().__init__(warehouse)
        self.stocks = stocks

    def update(self, incoming_df: DataFrame) -> None:
        quotes_df = self.last_bars(incoming_df, closes=2).filter(
            "close_price IS NOT NULL"
        )
        self.table.sync(
            with_company_name(get_last_n_rows(with_returns(quotes_df)), self.stocks),
            Scope(incoming_df, SYMBOL),
        )


class RsiWatch(FeedMaterializedView):
    """Maintain the current RSI and zone for each symbol with a full period of price changes."""

    output = RSI_WATCH
    values = ("close_price",)

    def update(self, incoming_df: DataFrame) -> None:
        recent_df = get_last_n_rows(
            drop_unpriced_symbols(
                fill_bars(self.last_bars(incoming_df, RSI_PERIOD + 1))
            ),
            RSI_PERIOD + 1,
        )
        rsi_df = with_rsi(with_returns(with_bar_numbers(recent_df))).filter(
            col("bar_no") > RSI_PERIOD
        )
        self.table.sync(
            rsi_df.withColumn("zone", rsi_zone(col("rsi"))), Scope(incoming_df, SYMBOL)
        )


class WeeklyBars(FeedMaterializedView):
    """Aggregate bars by symbol and week (starting Monday). Missing prices are skipped, not filled."""

    output = WEEKLY_BARS
    values = BAR_VALUES

    def update(self, incoming_df: DataFrame) -> None:
        week_start = trunc("date", "week")
        affected_df = incoming_df.groupBy(SYMBOL).agg(
            F.min(week_start).alias("first"), collect_set(week_start).alias("all")
        )
        weekly_df = (
            self.bars.read(Since(affected_df, "first"))
            .join(repartition_by_bucket(affected_df, self.warehouse.buckets), SYMBOL)
            .filter(array_contains("all", week_start))
            .groupBy(SYMBOL, week_start.alias("week_start"))
            .agg(
                min_by("open_price", _date_if_known("open_price")).alias("open_price"),
                F.max("high_price").alias("high_price"),
                F.min("low_price").alias("low_price"),
                max_by("close_price", _date_if_known("close_price")).alias(
                    "close_price"
                ),
                zeroifnull(F.sum("volume")).alias("volume"),
                count("*").alias("bars"),
            )
        )
        self.table.upsert(weekly_df)


def _date_if_known(price_col: str) -> Column:
    return when(isnotnull(price_col), col("date"))
