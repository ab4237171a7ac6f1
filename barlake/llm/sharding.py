"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose hash starts with its ``prefix`` of ``depth`` bits. Only buckets over the
byte limit split on the next bit, so as the corpus grows, shards that still fit keep their prefixes.
Implemented entirely with DataFrame functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from barlake.llm.documents import unpack_rows
from barlake.operators.ranking import with_row_numbers
from barlake.operators.skew import broadcast_if_small
from barlake.sources.scratch import materialize

SHARD_BYTES = 64 * 2**20

# Broadcast directories of up to this many shards (about 250 MB). Larger ones use a shuffle join.
MAX_BROADCAST_SHARDS = 4_000_000

_HASH_BITS = 63

# Number of prefix tree levels resolved in each pass over the document sizes.
_LEVELS_PER_PASS = 4


def build_shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per ``shard`` with its bucket's ``depth`` and ``prefix``, plus ``bytes`` and ``documents``.

    Shards are numbered from 0 in hash order. Document size is the UTF-8 byte length of the text, or 0 for
    null. The hash covers both id and text, so duplicate texts are distributed across shards. Rows with the
    same id and text cannot be separated by a split, so if they exceed the limit, their bucket overflows into
    additional shards, numbered by ``page``. A shard exceeds ``max_bytes`` only if a single text does.
    """
    pending = materialize(
        docs.select(_hash().alias("hash"), _text_size_bytes().alias("bytes"))
    )
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length()
    buckets = []
    while True:
        max_depth = min(max_depth + _LEVELS_PER_PASS, _HASH_BITS)
        tree = materialize(_build_prefix_tree(pending, min_depth, max_depth, max_bytes))
        buckets.append(_find_leaf_buckets(tree, min_depth))
        oversized = tree.filter(col("splits") & (col("depth") == max_depth))
        if oversized.isEmpty():
            break
        matches_prefix = _hash_prefix("hash", lit(max_depth)) == col("prefix")
        pending = materialize(
            pending.join(broadcast_if_small(oversized), matches_prefix, "left_semi")
        )
        min_depth = max_depth + 1
    numbered = with_row_numbers(
        _split_into_pages(reduce(DataFrame.unionByName, buckets), max_bytes),
        [],
        ["lowest", "page"],
    )
    return materialize(
        numbered.selectExpr(
            "int(place - 1) AS shard", "depth", "prefix", "page", "bytes", "documents"
        )
    )


def with_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Assign every row to its shard, with one partition per shard. ``directory`` must be built from ``docs``.

    Adds ``shard``, ``shard_prefix`` (a bit string) and ``shard_bytes``.
    """
    num_shards, min_depth, has_overflow = directory.agg(
        count("*"), F.min("depth"), F.max("page") > 0
    ).first()
    # Use the prefix at the minimum depth (the slot) as the join key. Each bucket maps to exactly one slot,
    # and a slot contains only the few buckets created by its own splits.
    slot_depth = lit(min_depth or 0)
    slot = call_function("shiftright", col("prefix"), col("depth") - slot_depth)
    slots = directory.filter("page = 0").withColumn("slot", slot)
    rows = docs.select(struct("*").alias("row"), _hash().alias("hash"))
    assigned = (
        rows.withColumn("slot", _hash_prefix("hash", slot_depth))
        .join(broadcast(slots) if num_shards <= MAX_BROADCAST_SHARDS else slots, "slot")
        .filter(_hash_prefix("hash", col("depth")) == col("prefix"))
    )
    if has_overflow:
        assigned = _assign_overflow_pages(assigned, directory)
    prefix_bits = lpad(F.bin("prefix"), col("depth"), "0")
    sharded = unpack_rows(
        assigned, shard=col("shard"), shard_prefix=prefix_bits, shard_bytes=col("bytes")
    )
    return sharded.repartitionById(max(num_shards, 1), "shard")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one file per shard to ``PATH/shard=N``, then write the directory to ``PATH/_directory`` and return it.

    The path must not already exist. The shard directory is written last and marks the output as complete.
    """
    directory = build_shard_directory(docs, max_bytes)
    with_shards(docs, directory).drop("shard_prefix", "shard_bytes").write.partitionBy(
        "shard"
    ).parquet(path)
    directory.write.parquet(f"{path}/_directory/shards")
    return directory


def _hash() -> Column:
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("long"), "text"), 64 - _HASH_BITS
    )


def _text_size_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0))


def _hash_prefix(hash_column: str, depth: Column) -> Column:
    return call_function("shiftright", col(hash_column), _HASH_BITS - depth)


def _build_prefix_tree(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Compute totals and the ``splits`` flag for every prefix of ``min_depth`` to ``max_depth`` bits."""
    prefix_totals = sizes.groupBy(_hash_prefix("hash", lit(max_depth))).agg(
        F.sum("bytes").alias("bytes"),
        count("*").alias("documents"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    levels = prefix_totals.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return levels.groupBy(
        "depth", _hash_prefix("lowest", col("depth")).alias("prefix")
    ).agg(
        F.sum("bytes").alias("bytes"),
        F.sum("documents").alias("documents"),
        F.min("lowest").alias("lowest"),
        ((F.sum("bytes") > max_bytes) & (F.min("lowest") < F.max("highest"))).alias(
            "splits"
        ),
    )


def _find_leaf_buckets(tree: DataFrame, min_depth: int) -> DataFrame:
    """Return unsplit prefixes whose parent splits. Ancestors shallower than ``min_depth`` are known to split."""
    unsplit = tree.filter("NOT splits").withColumn("parent", shiftright("prefix", 1))
    parents = tree.filter("splits").selectExpr("depth + 1 AS depth", "prefix AS parent")
    deeper_leaves = unsplit.join(
        broadcast_if_small(parents), ["depth", "parent"], "left_semi"
    )
    return unsplit.filter(col("depth") == min_depth).unionByName(deeper_leaves)


def _split_into_pages(buckets: DataFrame, max_bytes: int) -> DataFrame:
    """Return one page per bucket, or several if it is still oversized, which implies its rows are duplicates."""
    is_oversized = f"bytes > {max_bytes}"
    row_bytes = "(bytes DIV documents)"
    return (
        buckets.selectExpr(
            "*",
            f"IF({is_oversized}, greatest({max_bytes} DIV {row_bytes}, 1), documents) AS capacity",
        )
        .selectExpr(
            "*", "explode(sequence(0, int((documents - 1) DIV capacity))) AS page"
        )
        .selectExpr("*", "least(capacity, documents - page * capacity) AS rows")
        .withColumns(
            {
                "bytes": expr(f"IF({is_oversized}, rows * {row_bytes}, bytes)"),
                "documents": col("rows"),
            }
        )
    )


def _assign_overflow_pages(assigned: DataFrame, directory: DataFrame) -> DataFrame:
    """Reassign rows that exceed the capacity of a bucket's first page to its overflow pages."""
    overflowing_shards = broadcast_if_small(
        directory.filter("page = 1").selectExpr("shard - 1 AS shard")
    )
    duplicates = assigned.join(overflowing_shards, "shard", "left_semi").withColumn(
        "tie", monotonically_increasing_id()
    )
    reassigned = (
        with_row_numbers(materialize(duplicates), ["shard"], ["tie"])
        .selectExpr("row", "int(shard + (place - 1) DIV documents) AS shard")
        .join(broadcast_if_small(directory), "shard")
    )
    return (
        assigned.join(overflowing_shards, "shard", "left_anti")
        .select(*reassigned.columns)
        .union(reassigned)
    )
