"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Duplicate groups are the connected components of a fingerprint graph. Texts are read once and later steps
operate on distinct fingerprints, so a text with a billion copies is a single node in the graph.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from barlake.llm.documents import pack_keyed_rows, row_key
from barlake.llm.pigeonring import find_hamming_links
from barlake.llm.texts import map_texts
from barlake.operators.components import connected_components
from barlake.operators.skew import broadcast_if_small, join_lookup
from barlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: a bit is 1 if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return map_texts(lambda text: _simhash(text, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` (in rows) for each input row.

    Documents are in the same group if a path of fingerprints connects them, each within Hamming distance
    ``max_distance`` of the next. ``component_id`` is the group's smallest id, and is null only if all its
    ids are null. Null and blank texts belong to the same group.
    """
    members, groups = _cluster_documents(docs, shingle_words, max_distance)
    return join_lookup(members, groups, ["root"], "left", counts=groups).selectExpr(
        "key.doc_id",
        "fingerprint",
        "coalesce(keeper.doc_id, key.doc_id) AS component_id",
        "coalesce(count, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id (nulls last) and preserving all columns.

    Ties are broken by content hash, so the result is deterministic.
    """
    members, groups = _cluster_documents(docs, shingle_words, max_distance)
    grouped = join_lookup(members, groups, ["root"], "inner", counts=groups)
    key_counts = grouped.groupBy("key", expr("key = keeper AS kept")).count()
    duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    rows = pack_keyed_rows(docs)
    result = join_lookup(
        rows, duplicate_keys, ["key"], "left_anti", counts=duplicate_keys
    )
    tied_keys = duplicate_keys.filter("kept")
    if not tied_keys.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_keys), "key", "left_semi")
        result = result.union(
            tied_rows.groupBy("key").agg(min_by("row", xxhash64(to_json("row"))))
        )
    return result.select("row.*")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return rows with their component ``root``, and multi-row groups with ``keeper`` (canonical key) and ``count``."""
    fingerprints = materialize(
        docs.select(row_key(), fingerprint(shingle_words).alias("fingerprint"))
    )
    edges = find_hamming_links(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    members = join_lookup(fingerprints, roots, ["fingerprint"], "left")
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    groups = members.groupBy("root").agg(
        canonical_key.alias("keeper"), count("*").alias("count")
    )
    return members, materialize(groups.filter("count > 1"))


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
