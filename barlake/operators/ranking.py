"""Distributed ranking within groups that are too large for one task, such as all stocks in a month.

A window partitioned only by the group would sort the entire group in one task. Instead, each group is split
into ordered slices; each slice is numbered independently and offset by the size of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from barlake.operators.skew import join_lookup, with_slices
from barlake.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add the ``running_total`` of ``amount`` within each group, ordered by ``order_by``, and the ``group_total``."""
    sliced = materialize(with_slices(df, [*group_by, *order_by]))
    offset_window = Window.partitionBy(*group_by).orderBy("slice")
    offsets = (
        sliced.groupBy(*group_by, "slice")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *group_by,
            "slice",
            (F.sum("_amount").over(offset_window) - col("_amount")).alias("_offset"),
            F.sum("_amount").over(Window.partitionBy(*group_by)).alias("group_total"),
        )
    )
    slice_window = (
        Window.partitionBy(*group_by, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(offsets, [*group_by, "slice"])
        .withColumn("running_total", col("_offset") + F.sum(amount).over(slice_window))
        .drop("slice", "_offset")
    )


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    The ordering must have no ties, and group keys must not be null.
    """
    numbered = with_running_total(df, group_by, order_by, lit(1))
    return numbered.withColumnsRenamed(
        {"running_total": "place", "group_total": "group_size"}
    )


def with_rank_from_top(
    df: DataFrame, group_by: Sequence[str], score: Column
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher score, or null if the score is null.

    Rows are aggregated by score before ranking, so any number of ties collapses to a single row.
    """
    scored = df.withColumn("_score", score)
    score_counts = (
        scored.filter("_score IS NOT NULL")
        .groupBy(*group_by, "_score")
        .agg(count("*").alias("_ties"))
    )
    order_by = [desc("_score")]
    ranks = with_running_total(score_counts, group_by, order_by, col("_ties")).select(
        *group_by, "_score", expr("running_total - _ties + 1 AS rank")
    )
    return join_lookup(scored, ranks, [*group_by, "_score"], "left").drop("_score")
