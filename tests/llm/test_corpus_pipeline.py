from collections import Counter

import pytest

import corpus_pipeline
from barlake.sources.scratch import materialize
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    row_multiset,
    with_clashing_columns,
)

_ITEM = random_text(1, 20, "abcdef")


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.createDataFrame([(1, _ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    clean = [(n, random_text(n, 100, "abcdef"), "aa", "web") for n in range(100, 130)]
    clean += [
        (n, random_text(n, 100, "uvwxyz"), "bb", "books") for n in range(130, 140)
    ]
    clean += [
        (None, random_text(2, 100, "uvwxyz"), None, None),
        (140, random_text(3, 30_000, "abcdef"), "aa", "web"),
    ]
    unidentified = [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, "12 34 !!", "bb", "books"),
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1].upper(), "aa", "books"),
        (201, f"{clean[-1][1]} fade", "aa", "web"),
    ]
    contaminated = [(300, f"{random_text(4, 50, 'abcdef')} {_ITEM}", "aa", "web")]
    docs = with_clashing_columns(
        documents(spark, clean + unidentified + duplicates + contaminated)
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")

    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs, folder))
        )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    identified, deduplicated, decontaminated, mixed, sharded = (
        row_multiset(output, "doc_id", "text", "lang", "source") for output in outputs
    )
    assert [identified, deduplicated, decontaminated] == [
        Counter(clean + duplicates + contaminated),
        Counter(clean + contaminated),
        Counter(clean),
    ]

    word_counts = Counter()
    for _, text, _, source in mixed.elements():
        word_counts[source] += len(text.split())
    assert word_counts == {"books": 3000, None: 300, "web": 34_100 - 3300}
    assert sharded == mixed
    rows = outputs[-1].collect()
    assert all(row.shard == 0 and row.n_chars == len(row.text) for row in rows)
    assert_clashing_columns_preserved(rows, replaced=["shard"])


def test_empty_input_produces_no_shards(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_language_filter_without_labels_keeps_texts_with_letters(spark, folder):
    filtered_df = corpus_pipeline.filter_by_language(
        spark, documents(spark, [(1, "é"), (2, "42"), (3, None)]), folder
    )
    assert row_multiset(filtered_df, "doc_id") == Counter([(1,)])


def test_sample_output_is_deduplicated_and_capped_at_three_epochs(
    spark, sample, sample_documents
):
    rows = corpus_pipeline.run(spark, sample).collect()
    epochs = Counter(row.doc_id for row in rows)
    assert (
        len({sample_documents[doc_id]["text"] for doc_id in epochs})
        == len(epochs)
        > len(sample_documents) / 2
    )
    assert 1 < max(epochs.values()) <= 3
    assert all(
        sample_documents[row.doc_id]["text"].startswith(row.text) for row in rows
    )
