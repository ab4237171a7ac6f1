"""Jobs that initialize the warehouse and import existing tables."""

from pyspark.sql import DataFrame

from barlake.operators.cleaning import deduplicate_bars
from barlake.operators.dimension import new_companies
from barlake.sources.warehouse import Warehouse


def set_up_warehouse(warehouse: Warehouse, watchlist: DataFrame) -> DataFrame:
    """Create the four tables if they don't exist and insert new watchlist symbols into the company dimension.

    Existing companies are never updated, since they may have been edited manually. Returns the inserted rows.
    """
    warehouse.create()
    return warehouse.stocks.upsert(new_companies(watchlist, warehouse.stocks.read()))


def import_stocks(warehouse: Warehouse, stocks: DataFrame) -> DataFrame:
    """Upsert an existing company dimension into the warehouse."""
    return warehouse.stocks.upsert(stocks)


def import_bronze(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Upsert an existing raw table into Bronze, keeping the latest ingested version of each bar.

    Imported bars overwrite stored ones. They are not tied to a delivery, so any later delivery overwrites them.
    """
    return warehouse.bronze.upsert(deduplicate_bars(bronze, buckets=warehouse.buckets))
