from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, spark_partition_id, xxhash64

from barlake.llm import sharding
from barlake.llm.queries import document_shards
from barlake.llm.sharding import build_shard_directory, with_shards, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_text,
    row_multiset,
    with_clashing_columns,
)


def _reference_buckets(rows, max_bytes, prefix=""):
    """Assign rows to buckets by recursively splitting on hash prefix. Each row is (hash bit string, byte size, ID)."""
    if (
        sum(size for _, size, _ in rows) <= max_bytes
        or len({bits for bits, _, _ in rows}) == 1
    ):
        return Counter((doc_id, prefix) for _, _, doc_id in rows)
    halves = ([row for row in rows if row[0].startswith(prefix + bit)] for bit in "01")
    return sum(
        (
            _reference_buckets(half, max_bytes, prefix + bit)
            for bit, half in zip("01", halves)
        ),
        Counter(),
    )


def _assert_extendible(sharded_df, max_bytes):
    hash_bits = lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    rows = sharded_df.withColumns(
        {"bits": hash_bits, "task": spark_partition_id()}
    ).collect()
    sizes = [(row.bits, len((row.text or "").encode()), row.doc_id) for row in rows]
    assert Counter(
        (row.doc_id, row.shard_prefix) for row in rows
    ) == _reference_buckets(sizes, max_bytes)
    shards = sorted({(row.shard_prefix, row.shard) for row in rows})
    bytes_by_shard = Counter()
    for row, (_, size, _) in zip(rows, sizes):
        bytes_by_shard[row.shard] += size
    assert [shard for _, shard in shards] == list(range(len(shards))) and all(
        row.task == row.shard for row in rows
    )
    assert all(row.shard_bytes == bytes_by_shard[row.shard] for row in rows)
    return rows


def test_splits_only_oversized_buckets_in_sample(spark, sample, sample_documents):
    sharded_df = document_shards(spark, sample, max_bytes=100_000)
    rows = _assert_extendible(sharded_df, 100_000)
    assert {row.doc_id: row.text for row in rows} == {
        key: doc["text"] for key, doc in sample_documents.items()
    }
    assert max(row.shard_bytes for row in rows) <= 100_000
    assert len({len(row.shard_prefix) for row in rows}) > 1
    assert_no_python_udfs(sharded_df)


def test_handles_edge_case_rows_without_broadcasting_directory(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SHARDS", 0)
    duplicates = [(doc_id, "é" * 5) for doc_id in range(10, 2010)]
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, None),
        (3, "x" * 20_000),
        *[(4, "y" * 30)] * 1000,
    ]
    docs = with_clashing_columns(documents(spark, duplicates + edge_cases))
    rows = _assert_extendible(
        with_shards(docs, build_shard_directory(docs, 5000)), 5000
    )
    assert len(rows) == len(duplicates + edge_cases)
    assert {row.doc_id: row.shard_bytes for row in rows if row.shard_bytes > 5000} == {
        3: 20_000
    }
    assert sorted(Counter(row.shard for row in rows if row.doc_id == 4).values()) == [
        4,
        *[166] * 6,
    ]
    assert_clashing_columns_preserved(rows, replaced=["shard"])


def test_bucket_at_size_limit_is_not_split_and_empty_input_has_no_shards(spark):
    docs = documents(spark, [(1, "12345"), (2, "67890")])
    assert row_multiset(build_shard_directory(docs, 10)) == Counter(
        [(0, 0, 0, 0, 10, 2)]
    )
    empty_df = documents(spark, [])
    assert with_shards(empty_df, build_shard_directory(empty_df)).count() == 0


def test_writes_each_row_once_with_one_file_per_shard(spark, tmp_path):
    docs = documents(spark, [(n, random_text(n, 30)) for n in range(100)])
    path = tmp_path / "shards"
    write_shards(docs, str(path), max_bytes=4000)
    for entry in pq.read_table(path / "_directory" / "shards").to_pylist():
        (file,) = (path / f"shard={entry['shard']}").glob("*.parquet")
        assert (
            sum(map(len, pq.read_table(file)["text"].to_pylist()))
            == entry["bytes"]
            <= 4000
        )
    assert row_multiset(spark.read.parquet(str(path)), *docs.columns) == row_multiset(
        docs
    )
