"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Vectors are sparse: an ``id``, its ``terms`` and their integer ``weights``. Candidates are hash-partitioned
into shards and queries into blocks, both of bounded size. Each shard-block pair is a tile, the unit of work.
A tile builds posting lists from its shard; each query then accumulates its terms' weighted postings into a
dense score array and selects the top k. Spark merges the per-shard results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from barlake.sources.scratch import materialize

# Approximate number of weights per shard or block, which limits task memory to about 100 MB.
TILE_ENTRIES = 2**20


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Convert dense vectors to sparse format, quantizing each component ``x`` to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped. Vectors may differ in
    length; missing components are treated as 0.
    """
    dense = df.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return dense.filter(is_finite).select(
        "id",
        transform("vector", lambda _, index: index).alias("terms"),
        transform("vector", lambda x: floor(x * scale)).alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    All candidates are ranked; those sharing no term with the query score 0. Ties are broken by ascending id.
    Rows are dropped if ``id``, ``terms`` or ``weights`` is or contains null, or the arrays differ in length.
    Duplicate ids keep the lexicographically greatest vector. A score that overflows 64 bits raises an error.
    """
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    num_blocks = _count_tiles(queries, tile_entries)
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(
        _count_tiles(candidates, tile_entries), math.ceil(num_partitions / num_blocks)
    )

    first_tile = pmod(xxhash64("id"), num_blocks) * num_shards
    shard_id = pmod(xxhash64("id"), num_shards)
    query_tiles = sequence(first_tile, first_tile + num_shards - 1)
    candidate_tiles = sequence(
        shard_id, lit(num_blocks * num_shards - 1), lit(num_shards)
    )
    query_groups = queries.withColumn("tile", explode(query_tiles)).groupBy("tile")
    candidate_groups = candidates.withColumn("tile", explode(candidate_tiles)).groupBy(
        "tile"
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_own_id)

    tile_results = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return tile_results.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("id").cast("long"),
        *(col(c).cast("array<long>") for c in ("terms", "weights")),
    )
    valid = typed.filter(
        "id IS NOT NULL AND array_size(terms) = array_size(weights) AND forall(terms || weights, x -> x IS NOT NULL)"
    )
    deduplicated = valid.groupBy("id").agg(
        F.max(struct("terms", "weights")).alias("vector")
    )
    return materialize(deduplicated.select("id", "vector.*"))


def _count_tiles(vectors: DataFrame, tile_entries: int) -> int:
    num_entries = vectors.agg(F.sum(size("terms") + 1)).first()[0]
    return math.ceil((num_entries or 1) / tile_entries)


@dataclass(frozen=True)
class _PostingLists:
    """Inverted index of a shard: its vector entries sorted by term, each with its source row index."""

    row_count: int
    terms: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    largest_norm: float

    @classmethod
    def of(cls, vectors: pa.Table) -> "_PostingLists":
        term_lists = vectors["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        weights = vectors["weights"].combine_chunks().flatten().to_numpy()
        rows = np.repeat(
            np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
        )
        norms = np.bincount(rows, np.abs(weights.astype(float)))
        order = np.argsort(terms, kind="stable")
        return cls(
            len(term_lists),
            terms[order],
            rows[order],
            weights[order],
            norms.max(initial=0),
        )

    def overflows(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the indices of rows whose inner product with the query overflows 64 bits."""
        if np.abs(weights.astype(float)).max(initial=0) * self.largest_norm < 2**63:
            return self.rows[:0]
        return np.flatnonzero(
            np.abs(self.scores(terms, weights.astype(float))) >= 2**63
        )

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the inner product of one query with every row."""
        scores = np.zeros(self.row_count, weights.dtype)
        starts = np.searchsorted(self.terms, terms, "left")
        ends = np.searchsorted(self.terms, terms, "right")
        for start, end, weight in zip(starts.tolist(), ends.tolist(), weights.tolist()):
            if weight and start < end:
                np.add.at(
                    scores, self.rows[start:end], weight * self.weights[start:end]
                )
        return scores


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    postings = _PostingLists.of(shard)
    results = [np.empty((3, 0), np.int64)]
    for query_id, terms, weights in zip(
        block["id"].to_pylist(), block["terms"], block["weights"]
    ):
        query = terms.values.to_numpy(), weights.values.to_numpy()
        excluded_id = query_id if skip_own_id else None
        if np.any(ids[postings.overflows(*query)] != excluded_id):
            raise OverflowError(
                f"a score of query {query_id} doesn't fit 64 bits; quantize on a smaller scale"
            )
        scores = postings.scores(*query)
        # Select k + 1 in case the query matches itself.
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[ids[top_indices] != excluded_id]
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "id", "score"]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in linear time, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
