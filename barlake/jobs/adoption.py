"""Migration of an existing installation's data lake, so that daily loads resume where it left off."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, count, count_if, expr, lit

from barlake.functions.dates import from_utc_clock, trading_day, utc_day
from barlake.functions.numbers import nan_to_null
from barlake.jobs.progress import REFRESH_PROGRESS
from barlake.schemas import TableSpec
from barlake.session import run_concurrently
from barlake.sources.filesystem import Location
from barlake.sources.inputs import read_with_stored_types
from barlake.sources.lake import Snapshots, lake_path
from barlake.sources.warehouse import STAR_SCHEMA, Warehouse

# File name of each table in a lake written from a single machine.
_SINGLE_FILE = "data.parquet"

# One day per bit of a bigint bitmap.
_DAYS_PER_BLOCK = 64


class InvalidSnapshotError(ValueError):
    """Raised when a snapshot has rows that violate the target table's schema or key constraints."""


class AdoptionResult(NamedTuple):
    """Row counts for one table: rows read from its snapshot, and new or changed rows written."""

    table_name: str
    rows_read: int
    rows_stored: int


def adopt_lake(
    warehouse: Warehouse, lake_root: str, time_zone: str = "UTC"
) -> list[AdoptionResult]:
    """Import the dimension and the three layers from loosely typed Parquet in ``ROOT/data-lake/FOLDER/TABLE``.

    Dates and timestamps may be strings, and volumes may be doubles. Naive timestamps are interpreted in
    ``time_zone``. A missing column, an unparseable date or a duplicate key in any table fails the import before
    anything is written. A table without a snapshot is treated as empty. The import is idempotent.
    """
    spark = warehouse.spark
    specs = [
        spec
        for spec in STAR_SCHEMA
        if Snapshots(spark, lake_path(lake_root, spec)).exists()
    ]
    if not specs:
        raise FileNotFoundError(f"there is no data lake at {lake_root}")
    source_dfs = [
        _read_typed(spark, lake_path(lake_root, spec), spec, time_zone)
        for spec in specs
    ]
    rows_read = run_concurrently(
        spark,
        [partial(_validate_and_count, df, spec) for df, spec in zip(source_dfs, specs)],
    )

    warehouse.create()
    if not (progress_table := warehouse.table(REFRESH_PROGRESS)).is_new():
        progress_table.clear()

    def upsert_table(spec: TableSpec, rows: DataFrame) -> int:
        return warehouse.table(spec).upsert_changed(rows).count()

    rows_stored = run_concurrently(
        spark, [partial(upsert_table, spec, df) for spec, df in zip(specs, source_dfs)]
    )
    return [
        AdoptionResult(spec.name, *counts)
        for spec, *counts in zip(specs, rows_read, rows_stored)
    ]


def _read_typed(
    spark: SparkSession, path: str, spec: TableSpec, time_zone: str
) -> DataFrame:
    single_file = Location(spark, path) / _SINGLE_FILE
    df = read_with_stored_types(
        spark, single_file.uri if single_file.exists() else path, spec
    )
    stored_types = dict(df.dtypes)
    return df.select(
        *(
            _cast_to_declared_type(col(c), stored_types[c], dtype, time_zone).alias(c)
            for c, dtype in spec.columns.items()
        )
    )


def _cast_to_declared_type(
    value: Column, stored_type: str, declared_type: str, time_zone: str
) -> Column:
    """Cast the value to its declared type. NaN and unparseable dates or timestamps become null."""
    match declared_type, stored_type:
        case "date", "timestamp":
            return utc_day(value)
        case "date", _:
            return trading_day(value.cast("string"))
        case "timestamp", "string" | "timestamp_ntz":
            return from_utc_clock(
                convert_timezone(
                    lit(time_zone), lit("UTC"), value.try_cast("timestamp_ntz")
                )
            )
        case "bigint", "double" | "float":
            return F.round(nan_to_null(value)).cast("bigint")
        case "double", _:
            return nan_to_null(value.cast("double"))
    return value.cast(declared_type)


def _validate_and_count(rows: DataFrame, spec: TableSpec) -> int:
    required_cols = [
        name
        for name, dtype in spec.columns.items()
        if name in spec.key or dtype == "timestamp"
    ]
    is_invalid = expr(" OR ".join(f"{name} IS NULL" for name in required_cols))
    # Build a bitmap per block with one bit per day. A block with more rows than set bits has duplicate keys.
    day_expr = "unix_date(date)" if "date" in spec.key else "0"
    group_cols = [
        *(name for name in spec.key if name != "date"),
        expr(f"floor({day_expr} / {_DAYS_PER_BLOCK})"),
    ]
    block_counts_df = rows.groupBy(*group_cols).agg(
        count("*").alias("rows"),
        count_if(is_invalid).alias("unreadable"),
        expr(
            f"bit_count(bit_or(shiftleft(1L, pmod({day_expr}, {_DAYS_PER_BLOCK})))) AS keys"
        ),
    )
    row_count, invalid_count, key_count = block_counts_df.agg(
        F.sum("rows"), F.sum("unreadable"), F.sum("keys")
    ).first()
    if invalid_count:
        raise InvalidSnapshotError(
            f"{invalid_count} rows of {spec.name} have no readable {' or '.join(required_cols)}"
        )
    if row_count != key_count:
        duplicate_key_count = (
            rows.groupBy(*spec.key).count().filter("count > 1").count()
        )
        raise InvalidSnapshotError(
            f"{duplicate_key_count} keys of {spec.name} are repeated"
        )
    return row_count or 0
