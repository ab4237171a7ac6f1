"""Build training shards from raw documents: language filtering, near-dedup, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the
last preserve the input columns and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from barlake.llm.decontamination import drop_contaminated
from barlake.llm.language import keep_identified, train_language_model
from barlake.llm.mixing import assign_cyclic_weights, mix_documents
from barlake.llm.queries import SOURCE_WEIGHTS, read_table
from barlake.llm.sharding import build_shard_directory, with_shards
from barlake.llm.simhash import drop_near_duplicates
from barlake.operators.skew import repartition_if_small
from barlake.session import build_session
from barlake.sources.scratch import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match any language in ``lang``.

    If no document is labelled, languages cannot be identified, so every text containing a letter is kept.
    """
    docs = repartition_if_small(docs)
    model = train_language_model(docs)
    return (
        keep_identified(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, near-duplicates and repeated rows, keeping one row with each cluster's lowest ID."""
    return drop_near_duplicates(repartition_if_small(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count.

    One text per source may be truncated to meet the target exactly; ``n_chars`` is recomputed after mixing.
    """
    mixed_df = mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return (
        mixed_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard``, ``shard_prefix`` and ``shard_bytes`` columns. Each shard is written as one file."""
    return with_shards(docs, build_shard_directory(docs))


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training shards from the ``documents`` table, materializing to shared Parquet files between stages."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the shards, one Parquet file each"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
