"""Passage-level deduplication by hashing sliding spans of consecutive sentences.

Only hashes and offsets are shuffled to find the first document containing each span. Duplicates are then
removed from the original rows, and only texts with duplicates are sent to Python a second time.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from barlake.llm.documents import (
    join_results_by_key,
    pack_keyed_rows,
    select_keyed_texts,
    unpack_rows,
)
from barlake.llm.sentence_spans import SpanRule, hash_spans, merge_overlapping_ranges
from barlake.llm.texts import map_texts, iter_strings
from barlake.operators.skew import join_around_hot_keys
from barlake.sources.scratch import materialize

_RANGES_SCHEMA = "array<struct<start: int, end: int>>"
_MAX_ID = 2**63 - 1


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove from ``text`` every sentence covered by a previously seen span, ignoring case and whitespace.

    If a repeated passage has too few complete sentences, the words in its fallback spans are removed instead.

    "Previously seen" means in a document with a smaller id, or earlier in the same text. Null ids sort last,
    and rows with the same id are not deduplicated against each other. Adds ``removed_spans`` (the code point
    ranges removed from the original text) and ``removed_chars``. All rows are retained, even if their text
    becomes empty, and null text stays null.
    """
    span_hashes = map_texts(
        lambda text: hash_spans(text, rule),
        "array<struct<span: long, start: int, end: int>>",
    )
    spans = materialize(select_keyed_texts(docs).select("key", inline(span_hashes)))
    first_occurrences = spans.filter("span IS NOT NULL").withColumn(
        "place", coalesce("key.doc_id", lit(_MAX_ID))
    )
    span_stats = first_occurrences.groupBy("span").agg(
        F.min("place").alias("first_place"), count("*").alias("count")
    )
    shared_spans = materialize(span_stats.filter("count > 1"))
    # Shared spans grow with the corpus and outnumber its documents, so they are never broadcast.
    matched = join_around_hot_keys(
        first_occurrences, shared_spans, ["span"], "inner", counts=shared_spans
    )
    duplicates = (
        matched.filter("place > first_place")
        .select(*spans.columns)
        .union(spans.filter("span IS NULL"))
    )
    removal_ranges = duplicates.groupBy("key").agg(
        _merge_ranges_column(collect_set(struct("start", "end"))).alias("cuts")
    )

    rows = join_results_by_key(pack_keyed_rows(docs), removal_ranges, "left")
    text = col("row.text")
    has_duplicates = isnotnull("cuts")
    removed_spans = coalesce("cuts", array().cast(_RANGES_SCHEMA))
    return unpack_rows(
        rows,
        text=coalesce(
            arrow_udf(_remove_ranges_batch, "string")(
                when(has_duplicates, text), "cuts"
            ),
            text,
        ),
        removed_chars=aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=removed_spans,
    )


def _merge_ranges_column(ranges: Column) -> Column:
    @arrow_udf(_RANGES_SCHEMA)
    def merge_ranges(batch: pa.Array) -> pa.Array:
        bounds = (
            (bound.to_numpy().tolist() for bound in row_ranges.values.flatten())
            for row_ranges in batch
        )
        return pa.array(
            [merge_overlapping_ranges(zip(starts, ends)) for starts, ends in bounds],
            batch.type,
        )

    return merge_ranges(ranges)


def _remove_ranges_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    pairs = zip(iter_strings(texts), cuts.to_pylist())
    return pa.array(
        [_remove_ranges(text, ranges) if ranges else None for text, ranges in pairs],
        pa.string(),
    )


def _remove_ranges(text: str, ranges: list[dict]) -> str:
    """Remove the ranges from the text, preserving the line break when a range ends a line."""
    segments, position = [], 0
    for span in ranges:
        segment = text[position : span["start"]]
        position = span["end"]
        if (
            segment.strip()
            and _ends_line(text[span["start"] : position])
            and not _ends_line(segment)
        ):
            segment = segment.rstrip() + "\n"
        segments.append(segment)
    return "".join(segments) + text[position:]


def _ends_line(text: str) -> bool:
    return "\n" in text[len(text.rstrip()) :]
