"""Dry runs of the export job that write to a scratch data lake and read back the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from barlake.jobs.export import Export, ExportStatus, export_tables, published_rows
from barlake.jobs.refresh import refresh_gold
from barlake.plans.folder import TableFolder, open_tables
from barlake.schemas import BRONZE, GOLD, SILVER, STOCKS, SYMBOL
from barlake.sources.lake import lake_path, read_published, write_snapshot
from barlake.sources.scratch import scratch_folder


def export_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension and raw tables unchanged, along with the derived Silver and Gold tables.

    Return each table's export status with the row count, symbol count and date range read back from the lake.
    """
    exports = build_layer_exports(open_tables(spark, data_dir))
    lake_root = scratch_folder(spark, "lake")
    statuses = export_tables(
        spark, exports, scratch_folder(spark, "snapshots"), lake_root
    )
    published_dfs = (
        published_rows(spark, lake_root, export.spec, statuses) for export in exports
    )
    return reduce(DataFrame.union, map(_summarize_export, statuses, published_dfs))


def export_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the current raw bars for dashboards that expect dates and audit timestamps as strings."""
    export = Export(BRONZE, open_tables(spark, data_dir).bars).with_text_dates()
    lake_root = scratch_folder(spark, "lake")
    write_snapshot(export.read(), lake_path(lake_root, export.spec))
    return read_published(spark, lake_root, export.spec)


def build_layer_exports(tables: TableFolder) -> list[Export]:
    """Build exports for the unchanged dimension and raw tables and the derived Silver and Gold tables."""
    warehouse = tables.silver_warehouse()
    refresh_gold(warehouse)
    return [
        Export(STOCKS, tables.stocks),
        Export(BRONZE, tables.bronze),
        Export(SILVER, warehouse.silver.read),
        Export(GOLD, warehouse.gold.read),
    ]


def _summarize_export(status: ExportStatus, rows: DataFrame) -> DataFrame:
    date_col = col("date") if "date" in rows.columns else lit(None).cast("date")
    return rows.select(
        lit(status.table_name).alias("table_name"),
        lit(status.folder).alias("folder"),
        lit(status.status).alias("status"),
        count("*").alias("row_count"),
        count_distinct(SYMBOL).alias("symbols"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
