"""Operations on keyed rows: deduplication, change detection and filtering by symbol."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, first, lead, lit, row_number, struct, when

from barlake.schemas import SYMBOL

# Maximum number of values inlined in the query plan as a filter pushed down to the Parquet scan.
MAX_LITERAL_VALUES = 100


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the latest row per key according to the ``order_by`` columns, with nulls ranked lowest.

    Spark applies the one-row limit in each task before the shuffle, so a key with many versions
    does not cause skew.
    """
    newest_first = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def latest_in_series(
    df: DataFrame, order_by: Iterable[str], step: str = "date"
) -> DataFrame:
    """Like ``latest_per_key`` keyed by symbol and ``step``, but using a single sort of each symbol's rows.

    Requires no shuffle on a bucketed table and leaves the rows in the sort order that time series windows need.
    The caller must ensure that no symbol has too many rows for one task.
    """
    next_step = lead(step).over(Window.partitionBy(SYMBOL).orderBy(step, *order_by))
    flagged = df.withColumn("_superseded", next_step.eqNullSafe(col(step)))
    return flagged.filter("NOT _superseded").drop("_superseded")


def full_outer_join_as_structs(key: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Full outer join tables that are unique by key, packing each table's non-key columns into a struct named after it.

    Implemented as a union and an aggregation because, unlike a join, these need no shuffle when the tables
    are bucketed by only a subset of the join key.
    """
    # Spark recognises that the union's inputs share the same bucketing only if the key columns are re-aliased.
    key_aliases = {f"key_{column}": column for column in key}
    packed = (
        df.select(
            *(col(column).alias(alias) for alias, column in key_aliases.items()),
            struct(*(column for column in df.columns if column not in key)).alias(name),
        )
        for name, df in tables.items()
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), packed
    )
    structs = (first(name, ignorenulls=True).alias(name) for name in tables)
    return unioned.groupBy(*key_aliases).agg(*structs).withColumnsRenamed(key_aliases)


def diff_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str], deletes: bool = False
) -> DataFrame:
    """Compute the changes from upserting ``source`` into ``target``.

    Both inputs must be unique by key. Comparisons are null-safe.

    Returns the source columns, ``change`` (``insert``, ``update`` or ``delete``) and the target values
    as the struct ``old``. Target keys missing from the source are ignored unless ``deletes`` is set.
    """
    new, old = col("new"), col("old")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        full_outer_join_as_structs(key, new=source, old=target.select(*source.columns))
        .filter(~new.eqNullSafe(old) & (new.isNotNull() | deletes))
        .select(*key, "new.*", change_type.alias("change"), old)
    )


def repartition_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Repartition per-symbol rows to match a price table's buckets, so a join does not shuffle the price table."""
    return df.repartition(buckets, SYMBOL).hint("shuffle_hash")


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose symbol has an exact match in ``symbols``."""
    return df.join(symbols.select(SYMBOL), SYMBOL, "left_semi").select(*df.columns)


def pruning_filter(df: DataFrame, column: str = SYMBOL) -> Column:
    """Build a predicate that lets a scan prune buckets and row groups with none of the values in ``df[column]``.

    Above ``MAX_LITERAL_VALUES`` distinct values the predicate is always true, so it can speed up a
    join on the column but cannot replace it.
    """
    # Arrow keeps timestamps in UTC, whereas collect() returns local times, which can be ambiguous.
    return isin_if_small(
        column,
        df.select(column)
        .distinct()
        .limit(MAX_LITERAL_VALUES + 1)
        .toArrow()[column]
        .to_pylist(),
    )


def isin_if_small(column: str, values: list) -> Column:
    """Return an ``isin`` predicate, or a literal true if there are too many values to inline."""
    return col(column).isin(values) if len(values) <= MAX_LITERAL_VALUES else lit(True)
