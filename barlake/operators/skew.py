"""Join and partitioning helpers that balance work across tasks, even when keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, spark_partition_id

from barlake.sources.filesystem import input_size

# Row count above which a key is hot. Eighty years of daily bars for one symbol stay below this threshold.
HOT_KEY_ROWS = 20_000

# Caps the number of hot keys to broadcast. Any key beyond the cap holds less than 0.01% of all rows.
MAX_HOT_KEYS = 10_000

# Target bars per task for time series windows. Each window may buffer all of them in a separate sort.
ROWS_PER_TASK = 300_000

# Minimum row count that justifies an additional core.
_ROWS_PER_CORE = 10_000

# Maximum input file count and total size for a DataFrame to be considered small.
_SMALL_FILES = 64
_SMALL_BYTES = 8 * 2**20

# Files up to this total size usually have a single row group each, so they cannot be split across tasks.
_UNSPLIT_BYTES = 32 * 2**20


def find_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the most frequent keys with more than ``hot_rows`` rows, with a broadcast hint.

    Callers process these keys with a more expensive plan that distributes them across tasks. Other keys use
    the standard plan, which gives the same result. Pass precomputed per-key ``counts`` to avoid scanning ``rows``.
    """
    return _select_top_hot_keys(
        rows.groupBy(*key).count() if counts is None else counts, key, hot_rows
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small; otherwise leave the DataFrame to a shuffle join."""
    return broadcast(rows) if _is_small(rows) else rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    hot_rows: int = HOT_KEY_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Broadcast the lookup table if it is small; otherwise use ``join_around_hot_keys``.
    """
    if _is_small(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    return join_around_hot_keys(rows, lookup, key, how, hot_rows, counts)


def join_around_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    hot_rows: int = HOT_KEY_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, using a shuffle join for all but the hot keys.

    Lookup entries for hot keys are broadcast so that the skewed rows are not shuffled. Pass precomputed
    ``counts``, with a ``count`` of rows per key, to avoid an extra scan.
    """
    key = list(key)
    hot_keys = (
        find_hot_keys(rows, key, hot_rows)
        if counts is None
        else _select_top_hot_keys(counts, key, hot_rows)
    )
    hot_lookup = broadcast(lookup.join(hot_keys, key, "left_semi"))
    regular_joined = rows.join(hot_keys, key, "left_anti").join(lookup, key, how)
    return regular_joined.union(
        rows.join(hot_keys, key, "left_semi").join(hot_lookup, key, how)
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame read from a few small files, which would otherwise run in a single task.

    Use before expensive per-row work. Larger inputs already split well and are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if _is_small(rows, num_cores - 1, _UNSPLIT_BYTES)
        else rows
    )


def estimate_partition_count(rows: DataFrame, known_count: int | None = None) -> int:
    """Return a partition count that keeps task size bounded as the input grows, rounded up to full task waves.

    Spark sizes tasks by compressed bytes, but price data is many times larger in memory. Without ``known_count``
    this triggers a count, so ``rows`` should be materialized.
    """
    row_count = rows.count() if known_count is None else known_count
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    parallelism = min(num_cores, row_count // _ROWS_PER_CORE + 1)
    # Use at least two partitions: with one, Spark plans no further shuffle and runs all later steps in one task.
    return max(parallelism * math.ceil(row_count / (ROWS_PER_TASK * parallelism)), 2)


def with_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition ID as ``slice``.

    A window can then be partitioned by group and slice instead of by group alone. Range boundaries are
    sampled, so any result derived from them must be materialized before it is reused.
    """
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(num_slices, *order).withColumn(
        "slice", spark_partition_id()
    )


def _select_top_hot_keys(
    counts: DataFrame, key: Sequence[str], hot_rows: int
) -> DataFrame:
    hot_key_counts = counts.filter(col("count") > hot_rows)
    return broadcast(
        hot_key_counts.orderBy(desc("count"), *key).limit(MAX_HOT_KEYS).select(*key)
    )


def _is_small(
    rows: DataFrame, max_files: int = _SMALL_FILES, max_bytes: int = _SMALL_BYTES
) -> bool:
    """Return whether the DataFrame's input files are known to be within the count and size limits."""
    size_bytes = input_size(rows, max_files)
    return size_bytes is not None and size_bytes <= max_bytes
