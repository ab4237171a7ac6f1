"""Checks for the key and not-null constraints that Parquet tables declare but don't enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    zeroifnull,
)

from barlake.functions.dates import extract_date_string
from barlake.schemas import BAR_KEY, BRONZE, PRICE_FEED, STOCKS, SYMBOL, WATCHLIST

UNIQUE_KEY = "unique_key"
NOT_NULL = "not_null"


@dataclass(frozen=True)
class Check:
    """A constraint check on a table, with the violating keys and their ``row_count``."""

    table_name: str
    rule: str
    rows: DataFrame
    offenders: DataFrame

    @classmethod
    def unique(
        cls, table_name: str, df: DataFrame, key_cols: Sequence[Column | str]
    ) -> "Check":
        """Build a unique key check. As in SQL, keys containing a null are never duplicates."""
        keys = df.select(*key_cols).dropna()
        return cls(
            table_name,
            UNIQUE_KEY,
            df,
            _count_by(keys, keys.columns).filter("row_count > 1"),
        )

    @classmethod
    def not_null(
        cls, table_name: str, df: DataFrame, column: str, key_cols: Sequence[str]
    ) -> "Check":
        """Build a not-null check on ``column``, grouping violations by ``key_cols``."""
        return cls(
            table_name,
            NOT_NULL,
            df,
            _count_by(df.filter(col(column).isNull()), key_cols),
        )

    def labels(self) -> list[Column]:
        return [lit(self.table_name).alias("table_name"), lit(self.rule).alias("rule")]


def build_constraint_checks(
    stocks: DataFrame, watchlist: DataFrame, bronze: DataFrame, feed: DataFrame
) -> list[Check]:
    """Build the constraint checks for stored and incoming data."""
    return [
        Check.unique(STOCKS.name, stocks, [SYMBOL]),
        Check.not_null(STOCKS.name, stocks, "company_name", [SYMBOL]),
        Check.unique(WATCHLIST.name, watchlist, [SYMBOL]),
        Check.unique(BRONZE.name, bronze, BAR_KEY),
        Check.unique(
            PRICE_FEED.name,
            feed,
            ["fetch_id", extract_date_string("bar_time").alias("day")],
        ),
        Check.not_null(PRICE_FEED.name, feed, "bar_time", ["fetch_id"]),
    ]


def find_violations(checks: Sequence[Check]) -> DataFrame:
    """Return each violating key as a JSON string, with its table, rule and row count."""
    return reduce(
        DataFrame.union,
        (check.offenders.select(*check.labels(), "*") for check in checks),
    )


def summarize_violations(checks: Sequence[Check], violations: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_violations`` to one row per check."""
    row_counts = (
        check.rows.select(*check.labels(), count("*").alias("rows_checked"))
        for check in checks
    )
    return (
        reduce(DataFrame.union, row_counts)
        .unionByName(violations, allowMissingColumns=True)
        .groupBy("table_name", "rule")
        .agg(
            F.max("rows_checked").alias("rows_checked"),
            count_if(col("row_count").isNotNull() & (col("rule") == UNIQUE_KEY)).alias(
                "bad_keys"
            ),
            zeroifnull(F.sum("row_count")).alias("bad_rows"),
        )
        .withColumn("passed", expr("bad_rows = 0"))
    )


def find_orphan_symbols(
    fact_tables: Mapping[str, DataFrame], stocks: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Find the symbols in each fact table that are missing from the dimension, with first and last seen times.

    ``tracked`` indicates whether the symbol is on the watchlist, in which case the next setup run will add it.
    """

    def summarize_symbols(table_name: str, df: DataFrame) -> DataFrame:
        time_col = (
            "fetched_at" if "fetched_at" in df.columns else "data_ingestion_timestamp"
        )
        return df.groupBy(lit(table_name).alias("table_name"), SYMBOL).agg(
            count("*").alias("row_count"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )

    fact_symbols = reduce(
        DataFrame.union, (summarize_symbols(*table) for table in fact_tables.items())
    )
    tracked = watchlist.select(SYMBOL, lit(True).alias("tracked")).distinct()
    return (
        fact_symbols.join(stocks, SYMBOL, "left_anti")
        .join(tracked, SYMBOL, "left")
        .select(*fact_symbols.columns, col("tracked").isNotNull().alias("tracked"))
    )


def _count_by(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    return counts.select(to_json(struct(*key_cols)).alias("offending_key"), "row_count")
