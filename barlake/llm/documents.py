"""Helpers for keying document rows and joining per-document results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from barlake.operators.skew import broadcast_if_small
from barlake.sources.scratch import materialize


def row_key() -> Column:
    """Build the join ``key`` from the id and a text hash, so texts with null or duplicate ids stay distinct."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("digest")
    ).alias("key")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns in a ``row`` struct to avoid clashing with temporary columns."""
    return docs.select(row_key(), struct("*").alias("row"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), "text")


def join_results_by_key(df: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join at most one result per ``key``, materializing first so small results are broadcast and no text shuffles."""
    return df.join(broadcast_if_small(materialize(results)), "key", how)


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the extra columns, overwriting any of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row").getField(name).alias(name) for name in names}
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in extra_columns.items()}
        ).values()
    )
