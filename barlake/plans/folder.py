"""Query input sources backed by a directory of tables, a warehouse or a data lake."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.jobs.setup import import_bronze
from barlake.operators.cleaning import (
    clean_bars,
    clean_closes,
    deduplicate_bars,
    fill_bars,
    drop_unpriced_symbols,
)
from barlake.operators.feed import get_accepted_deliveries
from barlake.operators.indicators import (
    gold_rows,
    get_latest_gold_rows,
    get_last_n_rows,
    with_gold_columns,
    with_moving_averages,
)
from barlake.operators.keys import pruning_filter, full_outer_join_as_structs
from barlake.operators.skew import join_lookup
from barlake.schemas import (
    BAR_KEY,
    BRONZE,
    FEED_FILES,
    GOLD,
    PRICE_FEED,
    SILVER,
    STOCKS,
    SYMBOL,
    WATCHLIST,
    TableSpec,
    ddl,
)
from barlake.sources.filesystem import Location
from barlake.sources.inputs import read_with_declared_types, read_table, table_path
from barlake.sources.lake import LAKE_PREFIX, Snapshots, lake_path
from barlake.sources.scratch import materialize, scratch_folder
from barlake.sources.warehouse import Warehouse, stored_buckets


@dataclass(frozen=True)
class TableFolder:
    """Reader for the five input tables and the derived views used by most reports.

    ``price_filter`` is a predicate on the symbol that is applied to every scan of stored prices.
    Their schema is validated against a single file by default. Set ``check_every_file`` to validate
    all files, at the cost of an extra pass.
    """

    spark: SparkSession
    path: str
    price_filter: Column | str = "true"
    check_every_file: bool = False

    def watchlist(self) -> DataFrame:
        return read_table(self.spark, self.path, WATCHLIST)

    def stocks(self) -> DataFrame:
        return read_table(self.spark, self.path, STOCKS)

    def bronze(self) -> DataFrame:
        bronze_df = read_with_declared_types(
            self.spark, table_path(self.path, BRONZE), BRONZE, self.check_every_file
        )
        return bronze_df.filter(self.price_filter)

    def feed(self) -> DataFrame:
        return read_table(self.spark, self.path, PRICE_FEED)

    def answers(self) -> DataFrame:
        return read_table(self.spark, self.path, FEED_FILES)

    def delivered(self) -> DataFrame:
        return get_accepted_deliveries(self.feed())

    def bars(self) -> DataFrame:
        return deduplicate_bars(self.bronze())

    def silver(self, buckets: int | None = None) -> DataFrame:
        return clean_bars(self.bronze(), buckets)

    def closes(self, also: Sequence[str] = ()) -> DataFrame:
        return clean_closes(self.bronze(), also)

    def gold(self) -> DataFrame:
        return gold_rows(self.closes())

    def facts(self) -> DataFrame:
        """Return all Silver rows with their indicators, which are null where there is no matching Gold row."""
        return with_gold_columns(self.silver())

    def averages(self) -> DataFrame:
        """Return the subset of ``facts`` used to detect crossovers: closes with ``ma50`` and ``ma200``."""
        return with_moving_averages(self.closes())

    def newest_facts(self) -> DataFrame:
        """Return the latest Gold row for each symbol, with its close price."""
        return get_latest_gold_rows(self.closes())

    def layered_facts(self) -> DataFrame:
        """Return each bar's ``raw_close``, ``adjusted_close``, cleaned close and volume, and indicators."""
        raw_df = self.bars().select(*BAR_KEY, "close_price", "adjusted_close", "volume")
        return with_gold_columns(
            fill_bars(raw_df.withColumn("raw_close", col("close_price")))
        )

    def pruned_to(self, symbols_df: DataFrame) -> "TableFolder":
        """Return a copy whose price scans are pruned to the given symbols. Other symbols may still be included."""
        return replace(self, price_filter=pruning_filter(symbols_df))

    def warehouse(self, root: str | None = None) -> Warehouse:
        """Return the warehouse at ``root``, or a new one in scratch space, with enough buckets for these tables."""
        input_paths = (
            table_path(self.path, spec) for spec in (BRONZE, PRICE_FEED, FEED_FILES)
        )
        buckets = stored_buckets(self.spark, self.path)
        return Warehouse(
            self.spark,
            root or scratch_folder(self.spark, "warehouse"),
            buckets,
            input_paths,
        )

    def bronze_warehouse(self) -> Warehouse:
        """Create a warehouse and load ``raw_stock_data`` into Bronze, checking every file for missing columns."""
        bronze_df = replace(self, check_every_file=True).bronze()
        warehouse = self.warehouse()
        import_bronze(warehouse, bronze_df)
        return warehouse

    def silver_warehouse(self) -> Warehouse:
        """Create a warehouse with only Silver populated, cleaning rows in partitions that match its buckets."""
        warehouse = self.warehouse()
        warehouse.silver.upsert(self.silver(warehouse.buckets))
        return warehouse


class SnapshotFolder(TableFolder):
    """Reader for a directory with persisted Silver and Gold tables, so reports need not recompute them.

    Only symbols that have never been refreshed are derived from Bronze. The watchlist and the feed are
    read from ``NAME.parquet`` in the directory.
    """

    def stored(self, spec: TableSpec) -> DataFrame:
        """Read a star schema table as stored, or return an empty DataFrame if it does not exist."""
        return (
            self._read(spec)
            if self._has(spec)
            else self.spark.createDataFrame([], ddl(spec.columns)).limit(0)
        )

    def stocks(self) -> DataFrame:
        return self.stored(STOCKS)

    def bronze(self) -> DataFrame:
        return self.stored(BRONZE).filter(self.price_filter)

    def silver(self, buckets: int | None = None) -> DataFrame:
        return self._completed(SILVER, lambda df: clean_bars(df, buckets))

    def closes(self, also: Sequence[str] = ()) -> DataFrame:
        return drop_unpriced_symbols(
            self.silver().select("date", SYMBOL, "close_price", *also)
        )

    def gold(self) -> DataFrame:
        return (
            self._completed(GOLD, lambda df: gold_rows(clean_closes(df)))
            if self._has(GOLD)
            else super().gold()
        )

    def facts(self) -> DataFrame:
        joined_df = full_outer_join_as_structs(
            BAR_KEY, clean=self.silver(), gold=self.gold()
        )
        return joined_df.filter("clean IS NOT NULL").select(
            "date", SYMBOL, "clean.*", "gold.*"
        )

    def averages(self) -> DataFrame:
        return self.facts()

    def newest_facts(self) -> DataFrame:
        return get_last_n_rows(self.facts().filter("ma200 IS NOT NULL"))

    def layered_facts(self) -> DataFrame:
        raw_df = self.bars().select(
            *BAR_KEY, col("close_price").alias("raw_close"), "adjusted_close"
        )
        joined_df = full_outer_join_as_structs(
            BAR_KEY, raw=raw_df, clean=self.silver(), gold=self.gold()
        )
        return joined_df.filter("raw IS NOT NULL").select(
            "date", SYMBOL, "raw.*", "clean.*", "gold.*"
        )

    def _completed(
        self, spec: TableSpec, from_bronze: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        stored_df = self.stored(spec).filter(self.price_filter)
        return (
            stored_df
            if self._unrefreshed is None
            else stored_df.unionByName(from_bronze(self._unrefreshed))
        )

    @cached_property
    def _unrefreshed(self) -> DataFrame | None:
        """Bronze rows for symbols missing from Silver, or ``None`` if no symbols are missing."""
        bronze_df, silver_df = (
            self._keys(spec).filter(self.price_filter).select(SYMBOL).distinct()
            for spec in (BRONZE, SILVER)
        )
        missing_df = materialize(bronze_df.join(silver_df, SYMBOL, "left_anti"))
        if missing_df.isEmpty():
            return None
        return join_lookup(
            self.bronze().filter(pruning_filter(missing_df)),
            missing_df,
            [SYMBOL],
            "left_semi",
        )

    def _read(self, spec: TableSpec) -> DataFrame:
        return read_with_declared_types(
            self.spark, self._location(spec), spec, self.check_every_file
        )

    def _keys(self, spec: TableSpec) -> DataFrame:
        return self.stored(spec)

    def _has(self, spec: TableSpec) -> bool:
        return Snapshots(self.spark, self._location(spec)).exists()

    def _location(self, spec: TableSpec) -> str:
        return table_path(self.path, spec)


class LakeFolder(SnapshotFolder):
    """Reader for the tables under a data lake root."""

    def _location(self, spec: TableSpec) -> str:
        return lake_path(self.path, spec)


class WarehouseFolder(SnapshotFolder):
    """Reader for a warehouse. Its layers are bucketed, so time series reports on refreshed symbols need no shuffle."""

    def bars(self) -> DataFrame:
        return self.bronze()

    def _read(self, spec: TableSpec) -> DataFrame:
        return self._warehouse.table(spec).read()

    def _keys(self, spec: TableSpec) -> DataFrame:
        return self._warehouse.table(spec).written_keys()

    def _has(self, spec: TableSpec) -> bool:
        return not self._warehouse.table(spec).is_new()

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.path)


def open_stored(spark: SparkSession, path: str) -> SnapshotFolder | None:
    """Open the warehouse, data lake or snapshot directory at ``path``, or return ``None`` if there is none."""
    if stored_buckets(spark, path):
        return WarehouseFolder(spark, path)
    if Location(spark, table_path(path, SILVER)).exists():
        return SnapshotFolder(spark, path)
    return (
        LakeFolder(spark, path)
        if Location(spark, f"{path}/{LAKE_PREFIX}").exists()
        else None
    )


def open_tables(spark: SparkSession, path: str) -> TableFolder:
    """Open the persisted layers at ``path``, falling back to a directory of ``NAME.parquet`` inputs."""
    return open_stored(spark, path) or TableFolder(spark, path)
