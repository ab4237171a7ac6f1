"""Queries that run each corpus operator on a folder of tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from barlake.llm.decontamination import find_contaminated_documents
from barlake.llm.identifiers import PII_KINDS
from barlake.llm.language import train_language_model, with_language
from barlake.llm.licenses import detect_document_licenses
from barlake.llm.mixing import assign_cyclic_weights, build_mix_plan
from barlake.llm.personal_data import find_personal_data_spans
from barlake.llm.quality import (
    extract_quality_features,
    score_quality,
    train_quality_model,
)
from barlake.llm.search import quantize_vectors, top_k_search
from barlake.llm.sentence_dedup import remove_repeated_spans
from barlake.llm.sharding import SHARD_BYTES, build_shard_directory, with_shards
from barlake.llm.simhash import find_near_duplicate_groups
from barlake.operators.skew import repartition_if_small

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license detected in each document's text, if any, and all other close matches."""
    return detect_document_licenses(_read_documents(spark, folder)).withColumn(
        "licenses", array_join("licenses", ",")
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_step``."""
    vectors = quantize_vectors(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    return top_k_search(
        vectors.filter(col("id") % query_step == 0), vectors, k
    ).withColumnRenamed("id", "vec_id")


def document_shards(
    spark: SparkSession, folder: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Assign each document to a shard, partitioned so that a write produces one file per shard."""
    docs = read_table(spark, folder, "documents")
    return with_shards(docs, build_shard_directory(docs, max_bytes))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = _read_documents(spark, folder)
    model = train_language_model(docs.filter(~_is_holdout()))
    return with_language(docs, model).select(
        "doc_id", _is_holdout(), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and list each document's removed spans as ``start:end``."""
    ranges = transform(
        "removed_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    deduplicated = remove_repeated_spans(
        _read_documents(spark, folder).select("doc_id", "text")
    )
    return deduplicated.withColumn("removed_spans", array_join(ranges, ","))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash, and the minimum id and size of its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words allocated to each document in a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    docs = _read_documents(spark, folder)
    plan = build_mix_plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents that contain a benchmark passage, even with a few words changed."""
    return find_contaminated_documents(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def document_quality(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality with a model trained on positive labels outside the 20% ``held_out`` split."""
    features = extract_quality_features(_read_documents(spark, folder))
    positives = read_table(spark, folder, "labels").filter("quality = 1")
    scores = score_quality(
        features, train_quality_model(features.filter(~_is_holdout()), positives)
    )
    return scores.select(
        "doc_id",
        _is_holdout(),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's known-format PII spans, and all spans as ``kind:start:end``."""
    seed_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_seed_spans(kind: str) -> Column:
        return (
            size(F.filter(seed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data_spans(_read_documents(spark, folder)).select(
        "doc_id",
        *map(count_seed_spans, PII_KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seed_spans)).cast("long").alias("n_learned"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def _is_holdout() -> Column:
    """Flag a deterministic 20% of documents that are held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")
