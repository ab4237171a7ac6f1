"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of ``m = d + 1`` segments. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``n`` consecutive segments differs in at most
``n * d / m`` bits. The threshold for a single segment is below 1, so the first segment must match exactly and
serves as the bucket key. Longer chains prune a bucket's candidate pairs before the full distance is computed.

Oversized buckets are split recursively before comparison. Their members share the key, so the same principle
applies to the remaining bits, which form a smaller ring and yield smaller buckets without losing any links.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from barlake.operators.skew import join_lookup
from barlake.sources.scratch import materialize

BUCKET_ROWS = 512

# Above this distance, segments are too short to distinguish unrelated fingerprints.
MAX_DISTANCE = 9


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Link distinct ``fingerprint`` values into the same connected components as all pairs within ``max_distance``.

    Tasks emit spanning trees, so the number of links in a dense cluster grows linearly, not quadratically.
    """
    if not 1 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 1 to {MAX_DISTANCE}")
    # A bucket above this size has more than max_distance free bits, enough to form another ring.
    max_bucket_rows = max(bucket_rows, 2**max_distance)
    ring, links = _SegmentRing(64, max_distance), []
    members = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS bits", "0L AS bucket"
    )
    while True:
        members = members.select(
            "fingerprint", inline(ring.chains(col("bucket"), col("bits")))
        )
        skewed = materialize(
            members.groupBy("bucket").count().filter(col("count") > max_bucket_rows)
        )
        links.append(
            _link_within_buckets(
                join_lookup(members, skewed, ["bucket"], "left_anti", counts=skewed),
                ring,
            )
        )
        if skewed.isEmpty():
            return reduce(DataFrame.union, links)
        members = materialize(
            join_lookup(members, skewed, ["bucket"], "left_semi", counts=skewed)
        )
        ring = _SegmentRing(ring.width - ring.segment_width, max_distance)


@dataclass(frozen=True)
class _SegmentRing:
    """Equal-width segments of the lowest ``width`` bits. Remainder bits do not count towards any chain threshold."""

    width: int
    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    @property
    def segment_width(self) -> int:
        return self.width // self.segments

    def chains(self, bucket: Column, bits: Column) -> Column:
        """Return each starting segment's ``bucket`` key and remaining ``bits``, packed low to high in ring order."""
        size = self.segment_width
        segments = [
            shiftrightunsigned(bits, n * size).bitwiseAND(2**size - 1)
            for n in range(self.segments)
        ]
        remainder = (
            [shiftrightunsigned(bits, self.segments * size)]
            if self.width % self.segments
            else []
        )
        chains = []
        for start, key in enumerate(segments):
            others = [*segments[start + 1 :], *segments[:start], *remainder]
            packed = reduce(
                lambda a, b: a.bitwiseOR(b),
                (shiftleft(part, n * size) for n, part in enumerate(others)),
            )
            chains.append(
                struct(
                    xxhash64(bucket, lit(start), key).alias("bucket"),
                    packed.alias("bits"),
                )
            )
        return array(*chains)

    def within_budgets(self, xor_bits: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within every chain threshold, given the XOR of their remaining bits."""
        candidates = np.arange(len(xor_bits))
        for length in range(2, self.segments):
            chain = xor_bits[candidates] & np.uint64(
                2 ** ((length - 1) * self.segment_width) - 1
            )
            candidates = candidates[
                np.bitwise_count(chain) <= length * self.max_distance // self.segments
            ]
        return candidates


def _link_within_buckets(members: DataFrame, ring: _SegmentRing) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _find_spanning_links(batch["members"], ring)

    buckets = members.groupBy("bucket").agg(
        collect_list(struct("fingerprint", "bits")).alias("members")
    )
    return (
        buckets.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(find_links, "fingerprint long, other long")
    )


def _find_spanning_links(buckets: pa.ListArray, ring: _SegmentRing) -> pa.RecordBatch:
    """Compare members at increasing offsets in all buckets at once, and emit at most one link per fingerprint."""
    fingerprints, bits = (column.to_numpy() for column in buckets.flatten().flatten())
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    indices = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < bucket_end[indices]]
        candidates = indices[
            ring.within_budgets(
                (bits[indices] ^ bits[indices + offset]).view(np.uint64)
            )
        ]
        distances = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                np.uint64
            )
        )
        matches = candidates[distances <= ring.max_distance]
        roots = _union_trees(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"fingerprint": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find trees, compressing paths so every node points to the smallest in its tree."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
