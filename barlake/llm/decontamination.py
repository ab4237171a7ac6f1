"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the tokens that a mask selects from a span of text; the other positions are wildcards.
Corpus seeds are joined with benchmark seeds, and each candidate match is verified by comparing the
surrounding tokens. A size-bounded Bloom filter lets tasks drop nearly all non-matching seeds before the
join, regardless of the size of the benchmark.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
)

from barlake.llm.documents import (
    join_results_by_key,
    pack_keyed_rows,
    select_keyed_texts,
)
from barlake.llm.texts import map_texts
from barlake.operators.skew import repartition_if_small
from barlake.sources.scratch import materialize

# Benchmarks with up to this many seeds (about 40 MB) are broadcast. Larger ones use a salted shuffle join
# to mitigate skew, since a single passage may appear in a large fraction of the documents.
MAX_BROADCAST_SEEDS = 250_000
_SALTS = 16

# The Bloom filter has at most 2 ** 22 words (32 MB). A seed sets three bits in one word, each indexed by six seed bits.
_MAX_FILTER_BITS = 22
_PROBE_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18

_TOKEN = re.compile(r"[^\W_]+")
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Padding sentinels. Token hashes are non-negative, so padding never matches a token or the other side's padding.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = -1, -2

_SEEDS = "array<struct<seed: long, position: int, context: array<int>>>"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks, at least one of which matches any ``window`` with up to ``substitutions`` changed tokens.

    The first mask must have no gaps. Its length is the minimum detectable item length.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if (
            "0" in self.masks[0]
            or min(map(len, self.masks)) < len(self.masks[0])
            or self.context > 62
        ):
            raise ValueError(
                "the first mask must be the shortest and gapless, and the window at most 31 tokens"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"these masks miss a window with substitutions at {mismatches}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of tokens that can precede a seed within a window."""
        return self.window - len(self.masks[0])

    @property
    def context(self) -> int:
        """Number of tokens needed to cover every window that contains a given seed."""
        return self.lead + self.window

    def seeds(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per mask, holding the seed at each valid start position."""
        for mask in self.masks:
            seeds = np.zeros(max(len(tokens) - len(mask) + 1, 0), np.uint64)
            for offset in _mask_offsets(mask):
                seeds += tokens[offset : offset + len(seeds)]
                seeds *= _GOLDEN_RATIO_64
            yield seeds + np.uint64(int(mask, 2))


def find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Find the documents that overlap a benchmark item (``item_id``, ``text``).

    Tokens are lowercased alphanumeric runs. Two texts overlap if ``window`` consecutive tokens match with at most
    ``substitutions`` mismatches. Items too short for that must appear in full. Items shorter than the first
    mask are ignored, as are null and empty texts. There are no false negatives.

    Returns ``doc_id``, the smallest matching ``item_id``, the ``overlap_tokens`` count and the index of the
    first overlapping token (``first_token``). Rows are deduplicated by id and text; null ids are preserved.
    """
    return _find_overlaps(docs, benchmark, family).select(
        "key.doc_id", "item_id", "overlap_tokens", "first_token"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows flagged by ``find_contaminated_documents``, preserving all columns."""
    contaminated_keys_df = _find_overlaps(docs, benchmark, family).select("key")
    return join_results_by_key(
        pack_keyed_rows(docs), contaminated_keys_df, "left_anti"
    ).select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    benchmark_seeds_df = _build_benchmark_seeds(benchmark, family)
    seed_count = benchmark_seeds_df.count()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds_df, seed_count)
    )
    doc_seeds = map_texts(
        lambda text: _extract_seeds_with_context(
            text, family, _OUTSIDE_DOCUMENT, bloom.value
        ),
        _SEEDS,
    )
    candidates_df = _join_seeds(
        select_keyed_texts(docs).select("key", inline(doc_seeds)),
        benchmark_seeds_df,
        seed_count,
    )
    # The explode acts as an optimizer barrier; without it, Catalyst would repeat the token comparison for each window.
    bitmasks_df = candidates_df.select(
        "key",
        "position",
        "item_id",
        "needed",
        explode(array(_token_match_bitmask(family))).alias("bits"),
    )
    verified_df = bitmasks_df.withColumn(
        "bits", _bits_in_matching_windows(family)
    ).filter("bits != 0")
    positions_df = verified_df.groupBy("key", "position").agg(
        bit_or("bits").alias("bits"), F.min("item_id").alias("item_id")
    )
    offsets = F.filter(
        sequence(lit(0), lit(family.context - 1)), lambda n: bit_get("bits", n) == 1
    )
    token_indices = flatten(
        collect_list(transform(offsets, lambda n: col("position") - family.lead + n))
    )
    return positions_df.groupBy("key").agg(
        F.min("item_id").alias("item_id"),
        size(array_distinct(token_indices)).alias("overlap_tokens"),
        array_min(token_indices).alias("first_token"),
    )


def _join_seeds(
    doc_seeds: DataFrame, benchmark_seeds: DataFrame, seed_count: int
) -> DataFrame:
    if seed_count <= MAX_BROADCAST_SEEDS:
        return doc_seeds.join(broadcast(benchmark_seeds), "seed")
    salted_df = benchmark_seeds.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALTS - 1)))
    )
    return doc_seeds.withColumn("salt", pmod(F.hash("key"), _SALTS)).join(
        salted_df, ["seed", "salt"]
    )


def _build_benchmark_seeds(benchmark: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the distinct (seed, context) pairs across all items, with the number of matching tokens ``needed``."""
    seeds = map_texts(
        lambda text: _extract_seeds_with_context(text, family, _OUTSIDE_ITEM), _SEEDS
    )
    seeds_df = repartition_if_small(benchmark).select("item_id", inline(seeds))
    distinct_df = seeds_df.groupBy("seed", col("context").alias("item_context")).agg(
        F.min("item_id").alias("item_id")
    )
    # A context has fewer tokens than the match threshold only if it contains the entire item.
    token_count = size(array_remove("item_context", _OUTSIDE_ITEM))
    return materialize(
        distinct_df.withColumn(
            "needed", least(lit(family.window - family.substitutions), token_count)
        )
    )


def _token_match_bitmask(family: SeedFamily) -> Column:
    """Build a bitmask of the context positions where the document and item tokens are equal."""
    matches = (
        col("context")[n] == col("item_context")[n] for n in range(family.context)
    )
    return _bitwise_or_all(
        shiftleft(is_match.cast("long"), n) for n, is_match in enumerate(matches)
    )


def _bits_in_matching_windows(family: SeedFamily) -> Column:
    """Keep only the ``bits`` that fall in a window with at least ``needed`` matching tokens."""
    windows = (
        col("bits").bitwiseAND((2**family.window - 1) << start)
        for start in range(family.lead + 1)
    )
    return _bitwise_or_all(
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    )


def _bitwise_or_all(values: Iterator[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)


def _build_bloom_filter(benchmark_seeds: DataFrame, seed_count: int) -> np.ndarray:
    words = np.zeros(2 ** min(seed_count.bit_length(), _MAX_FILTER_BITS), np.int64)
    probes = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    word_index = shiftright("seed", _WORD_SHIFT).bitwiseAND(len(words) - 1)
    word_bits = (
        benchmark_seeds.groupBy(word_index.alias("word"))
        .agg(bit_or(expr(probes)).alias("bits"))
        .toArrow()
    )
    words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
    return words.view(np.uint64)


def _bloom_might_contain(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    words = bloom[(seeds >> _WORD_SHIFT) & (len(bloom) - 1)]
    return (
        reduce(
            np.bitwise_and,
            (words >> ((seeds >> shift) & 63) for shift in _PROBE_SHIFTS),
        )
        & 1
    )


def _extract_seeds_with_context(
    text: str, family: SeedFamily, pad_value: int, bloom: np.ndarray | None = None
) -> list[tuple]:
    """Return (seed, position, surrounding token hashes) for each seed, applying the Bloom filter if given."""
    words = " ".join(_TOKEN.findall(text.lower())).encode().split()
    token_hashes = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> 33
    )
    seed_positions = []
    for seeds in family.seeds(token_hashes):
        positions = (
            np.arange(len(seeds))
            if bloom is None
            else np.flatnonzero(_bloom_might_contain(seeds, bloom))
        )
        seed_positions += zip(
            seeds[positions].view(np.int64).tolist(), positions.tolist()
        )
    if not seed_positions:
        return []
    padded = (
        [pad_value] * family.lead + token_hashes.tolist() + [pad_value] * family.window
    )
    return [
        (seed, position, padded[position : position + family.context])
        for seed, position in seed_positions
    ]
