"""Detect personal data (PII) by bootstrapping from identifiers with known formats (Agichtein and Gravano, 2000).

Well-formed emails, IP addresses, card numbers and phone numbers are the seeds. *Patterns* (the context words
around a mention) and *instances* (the mentioned strings) form a bipartite graph over the corpus. A pattern's
confidence comes from its instances of a single PII kind and propagates to its other instances, which in turn
support further patterns. For example, "call me at" can be learned to detect phone numbers in unknown formats.

The graph stores only instance hashes, never the raw identifiers.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from barlake.llm.documents import (
    join_results_by_key,
    pack_keyed_rows,
    row_key,
    unpack_rows,
)
from barlake.llm.identifiers import PII_KINDS, mentions
from barlake.llm.texts import map_texts, iter_strings
from barlake.operators.skew import join_lookup
from barlake.sources.scratch import materialize

_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: int, instance: long, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern bootstrapping.

    Pattern confidence is ``support / (support + conflicts + unknown_weight * unknown + 1)``. The three counts
    are the pattern's distinct instances of its top kind, of other kinds and of no kind, with discovered
    instances weighted by their belief score. With the defaults, a pattern needs over four seeds of one kind,
    plus over four more per conflict. Belief scores decay over the ``iterations``, which limits semantic drift.
    """

    iterations: int = 3
    min_confidence: float = 0.8
    unknown_weight: float = 0.1


def find_personal_data_spans(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind (in ``PII_KINDS`` order) and then by start.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, and a ``learned`` flag that is false
    for known formats. Null and empty texts have no spans. Instances are deduplicated per pattern, so duplicate
    texts and rows do not affect confidence. Ties between kinds are broken by ``PII_KINDS`` order.
    """
    return _detect_spans(docs, settings).select("key.doc_id", "spans")


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return all rows with each PII span in ``text`` replaced by its kind, e.g. ``<EMAIL>``, merging overlaps."""
    detections = (
        _detect_spans(docs, settings).filter("size(spans) > 0").dropDuplicates(["key"])
    )
    rows = join_results_by_key(pack_keyed_rows(docs), detections, "left")
    text = col("row.text")
    redacted = arrow_udf(_redact_texts, "string")(
        when(isnotnull("spans"), text), "spans"
    )
    return unpack_rows(rows, text=coalesce(redacted, text))


def learn_context_patterns(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return the trusted patterns for review: ``pattern``, ``kind``, ``confidence`` and number of ``instances``."""
    patterns, _ = _bootstrap(_scan(docs), settings)
    return patterns.withColumn("kind", _kind_name(col("kind")))


def _scan(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(row_key(), map_texts(mentions, _MENTIONS_SCHEMA).alias("mentions"))
    )


def _detect_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    doc_mentions = _scan(docs)
    _, beliefs = _bootstrap(doc_mentions, settings)
    candidates = (
        doc_mentions.select("key", inline("mentions"))
        .filter("kind IS NULL")
        .drop("kind", "patterns")
    )
    learned_span = struct("kind", "start", "end", lit(True).alias("learned"))
    discovered = (
        join_lookup(candidates, beliefs, ["instance"], "inner")
        .groupBy("key")
        .agg(collect_set(learned_span))
    )
    rows = join_results_by_key(
        doc_mentions, discovered.toDF("key", "discovered"), "left"
    )
    seed_spans = expr(
        "transform(filter(mentions, m -> m.kind IS NOT NULL), m -> struct(m.kind, m.start, m.end, false AS learned))"
    )
    sorted_spans = sort_array(concat(seed_spans, coalesce("discovered", array())))
    named_spans = transform(
        sorted_spans, lambda span: span.withField("kind", _kind_name(span["kind"]))
    )
    return rows.select("key", named_spans.alias("spans"))


def _bootstrap(
    doc_mentions: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the instances they discovered, each with its ``kind`` and ``belief`` score."""
    pairs = doc_mentions.select(inline("mentions")).select(
        explode("patterns").alias("pattern"), "instance", "kind"
    )
    edges = materialize(
        pairs.groupBy("pattern", "instance").agg(F.min("kind").alias("kind"))
    )
    seeds = edges.filter("kind IS NOT NULL").withColumn("belief", lit(1.0))
    unlabelled_edges = edges.filter("kind IS NULL").drop("kind")
    scored, discovered_count = unlabelled_edges, 0
    for _ in range(max(settings.iterations, 1)):
        patterns = materialize(
            _select_trusted_patterns(
                seeds.unionByName(scored, allowMissingColumns=True), settings
            )
        )
        matched_edges = join_lookup(unlabelled_edges, patterns, ["pattern"], "inner")
        top_kind_columns = _unpack_kind_sort_key(
            F.min(_kind_sort_key(col("confidence"), col("kind"))), "belief"
        )
        beliefs = materialize(matched_edges.groupBy("instance").agg(*top_kind_columns))
        previous_count = discovered_count
        discovered_count = beliefs.count()
        if discovered_count == previous_count:
            break
        scored = join_lookup(unlabelled_edges, beliefs, ["instance"], "left")
    return patterns, beliefs


def _select_trusted_patterns(
    edges: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    supports = [
        F.sum(when(col("kind") == kind, col("belief")).otherwise(0.0))
        for kind in range(len(PII_KINDS))
    ]
    top_kind = least(
        *(
            _kind_sort_key(F.round(support, 9), lit(kind))
            for kind, support in enumerate(supports)
        )
    )
    pattern_stats = edges.groupBy("pattern").agg(
        *_unpack_kind_sort_key(top_kind, "support"),
        F.sum("belief").alias("known"),
        count("*").alias("instances"),
    )
    evidence = (
        col("known") + settings.unknown_weight * (col("instances") - col("known")) + 1
    )
    # Round so that floating-point summation order cannot move a pattern across the threshold.
    confidence = F.round(col("support") / evidence, 9)
    scored = pattern_stats.select(
        "pattern", "kind", confidence.alias("confidence"), "instances"
    )
    return scored.filter(col("confidence") >= settings.min_confidence)


def _kind_sort_key(score: Column, kind: Column) -> Column:
    """Build a sort key that orders kinds by descending score, then by ``PII_KINDS`` order."""
    return struct((-score).alias("negated"), kind.alias("kind"))


def _unpack_kind_sort_key(sort_key: Column, score_name: str) -> list[Column]:
    return [sort_key["kind"].alias("kind"), (-sort_key["negated"]).alias(score_name)]


def _kind_name(index: Column) -> Column:
    return lit(list(PII_KINDS))[index]


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(iter_strings(texts), spans.to_pylist())
    return pa.array(
        [
            _redact(text, text_spans) if text_spans else None
            for text, text_spans in pairs
        ],
        pa.string(),
    )


def _redact(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"<{span['kind'].upper()}>"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]
