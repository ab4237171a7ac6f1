"""Parquet input readers that enforce the declared schemas."""

import json
from collections.abc import Collection, Iterable, Mapping
from itertools import compress

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barlake.functions.dates import from_utc_clock
from barlake.schemas import WATCHLIST, TableSpec, ddl
from barlake.sources.filesystem import has_multiple_files
from barlake.sources.lake import Snapshots

# Spark fills a column that is missing from a file with its default value. These sentinel defaults never
# occur in real data, so they distinguish a missing column from an all-null one.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147480001",
    "bigint": "-4611684918915760128L",
    "float": "-3.1E38F",
    "double": "-1.7E308D",
    "string": "'\U0010ffff'",
    "date": "DATE '9876-05-04'",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def read_with_declared_types(
    spark: SparkSession, path: str, spec: TableSpec, check_every_file: bool = True
) -> DataFrame:
    """Read the declared columns of a Parquet file, directory or snapshot, cast to their declared types.

    A column stored as a different type, such as a date stored as a string, is cast. Values that
    cannot be cast raise an error.
    """
    df = read_with_stored_types(spark, path, spec, check_every_file)
    declared_types = {**spec.columns, **spec.optional}
    casts = {
        name: _cast_to_declared_type(name, dtype, declared_types[name])
        for name, dtype in df.dtypes
        if dtype != declared_types[name]
    }
    return df.withColumns(casts) if casts else df


def read_with_stored_types(
    spark: SparkSession, path: str, spec: TableSpec, check_every_file: bool = True
) -> DataFrame:
    """Read the declared columns without casting, failing fast if a file is missing a required column.

    Spark would read a missing column as all null, causing a load to drop rows or null out stored values.
    Read-only callers can disable ``check_every_file`` to validate a single file instead of scanning them all.
    """
    data_path = Snapshots(spark, path).files()
    inferred_df = spark.read.parquet(data_path)
    require_columns(spec, inferred_df.columns, path)
    stored_types = dict(inferred_df.dtypes)
    columns = {
        name: stored_types.get(name, dtype)
        for name, dtype in {**spec.columns, **spec.optional}.items()
    }
    if check_every_file and has_multiple_files(inferred_df):
        required = [
            name for name in spec.columns if columns[name] in _MISSING_COLUMN_SENTINELS
        ]
        missing_checks = [
            f"{name} = {_MISSING_COLUMN_SENTINELS[columns[name]]}" for name in required
        ]
        # Parquet statistics rule out the sentinels, so most valid files only need their footer read.
        invalid_df = _load_with_sentinels(
            spark.read, data_path, columns, required
        ).filter(" OR ".join(missing_checks))
        for row in invalid_df.selectExpr(*missing_checks).take(1):
            require_columns(
                spec, set(spec.columns).difference(compress(required, row)), path
            )
    return _with_fallback_columns(
        _load_with_sentinels(spark.read, data_path, columns, spec.stand_ins),
        spec,
        columns,
    )


def load_stream(reader: DataStreamReader, path: str, spec: TableSpec) -> DataFrame:
    """Stream the declared columns. A required column missing from a file fails the micro-batch that uses it."""
    columns = {**spec.columns, **spec.optional}
    error_prefix = f"a file of {spec.name} lacks the column"
    guards = {
        name: expr(
            f"IF({name} = {_MISSING_COLUMN_SENTINELS[dtype]}, raise_error('{error_prefix} {name}'), {name})"
        )
        for name, dtype in spec.columns.items()
    }
    df = _load_with_sentinels(reader, path, columns, [*spec.columns, *spec.stand_ins])
    return _with_fallback_columns(df.withColumns(guards), spec, columns)


def require_columns(
    spec: TableSpec, actual_columns: Collection[str], path: str
) -> None:
    """Raise ``MissingColumnsError`` if any required column is not in ``actual_columns``."""
    if missing := [name for name in spec.columns if name not in actual_columns]:
        raise MissingColumnsError(
            f"a file of {spec.name} at {path} lacks the columns {', '.join(missing)}"
        )


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return a table's path within a data directory, such as the export's snapshot directory."""
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from a data directory."""
    return read_with_declared_types(spark, table_path(data_dir, spec), spec)


def watchlist_from_mapping(
    spark: SparkSession, symbol_by_name: Mapping[str, str]
) -> DataFrame:
    """Build a watchlist from a mapping of company names to tickers, preserving its order."""
    entries = [
        (entry_no, *entry)
        for entry_no, entry in enumerate(symbol_by_name.items(), start=1)
    ]
    return spark.createDataFrame(entries, ddl(WATCHLIST.columns))


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist from a Parquet table or a manually maintained ``.json`` mapping of names to tickers."""
    if not path.endswith(".json"):
        return read_with_declared_types(spark, path, WATCHLIST)
    return watchlist_from_mapping(
        spark, json.loads(spark.read.text(path, wholetext=True).first()[0])
    )


def _load_with_sentinels(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    columns: Mapping[str, str],
    sentinel_columns: Iterable[str],
) -> DataFrame:
    """Read Parquet, filling any ``sentinel_columns`` missing from a file from ``_MISSING_COLUMN_SENTINELS``."""
    schema = StructType.fromDDL(ddl(columns))
    for name in sentinel_columns:
        schema[name].metadata = {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS.get(columns[name], "NULL")
        }
    return reader.schema(schema).parquet(path)


def _with_fallback_columns(
    df: DataFrame, spec: TableSpec, columns: Mapping[str, str]
) -> DataFrame:
    for name, fallback_column in spec.stand_ins.items():
        sentinel = _MISSING_COLUMN_SENTINELS.get(columns[name], "NULL")
        df = df.withColumn(
            name, expr(f"IF({name} = {sentinel}, {fallback_column}, {name})")
        )
    return df


def _cast_to_declared_type(name: str, stored_type: str, declared_type: str) -> Column:
    if declared_type == "timestamp" and stored_type in ("string", "timestamp_ntz"):
        return from_utc_clock(col(name))
    return col(name).cast(declared_type)
