import math
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from barlake.llm.__main__ import main
from barlake.llm.queries import nearest_embeddings
from barlake.llm.queries_sql import NEAREST_EMBEDDINGS
from barlake.llm.search import top_k_search
from tests.llm.corpus import row_multiset, with_clashing_columns

_SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def _assert_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = Counter(connection.sql(NEAREST_EMBEDDINGS).fetchall())
    result = nearest_embeddings(spark, str(data_dir))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert expected and row_multiset(result) == expected


def test_nearest_embeddings_matches_sql_on_sample(spark, sample):
    _assert_matches_sql(spark, sample)


def test_nearest_embeddings_matches_sql_on_edge_case_vectors(spark, tmp_path):
    vectors = {
        -100: [-0.0001, 1],
        0: [1, 1],
        100: None,
        200: [],
        300: [math.nan, 1],
        400: [2],
        1: [None, 9],
    }
    vectors |= {
        2: [math.inf, 0],
        3: [0, 0, 5],
        **{vec_id: [0.5, 0.5] for vec_id in range(10, 25)},
    }
    columns = {
        "vec_id": list(vectors),
        "embedding": pa.array(vectors.values(), pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    _assert_matches_sql(spark, tmp_path)


@pytest.mark.parametrize("tile_entries", [60, 2**20])
def test_sparse_search_with_ties_matches_brute_force_across_tile_sizes(
    spark, tile_entries
):
    rng = random.Random(2)
    vectors = {
        key: {
            term * 10**12: rng.randint(-2, 2)
            for term in rng.sample(range(30), rng.randint(0, 5))
        }
        for key in range(200)
    }
    expected = Counter()
    for query_id in range(0, 200, 4):
        scores = {
            key: sum(
                weight * vector.get(term, 0)
                for term, weight in vectors[query_id].items()
            )
            for key, vector in vectors.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:7]
        expected.update(
            (query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)
        )
    df = spark.createDataFrame(
        [(key, list(v), list(v.values())) for key, v in vectors.items()],
        _SPARSE_VECTOR_SCHEMA,
    )
    assert (
        row_multiset(
            top_k_search(df.filter("id % 4 = 0"), df, k=7, tile_entries=tile_entries)
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_vector = (9, list(range(50_000)), [1] * 50_000)
    edge_cases = [
        (1, [0], [2]),
        (1, [0], [2]),
        (2, [0], [1]),
        (2, [0], [3]),
        (None, [0], [9]),
        (3, None, [9]),
        (4, [0], []),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(
            [*edge_cases, (5, [0], [None]), long_vector], _SPARSE_VECTOR_SCHEMA
        )
    )
    result = top_k_search(df.filter("id = 9"), df, skip_own_id=False)
    assert row_multiset(result) == Counter(
        [(9, 1, 9, 50_000), (9, 2, 2, 3), (9, 3, 1, 2)]
    )
    assert (
        top_k_search(df, df.limit(0)).count()
        == top_k_search(df.limit(0), df).count()
        == 0
    )


def test_int64_score_overflow_raises(spark):
    df = spark.createDataFrame(
        [(1, [0], [2**40]), (2, [0], [2**40])], _SPARSE_VECTOR_SCHEMA
    )
    with pytest.raises(PythonException, match="64 bits"):
        top_k_search(df, df).collect()
    small_df = spark.createDataFrame([(3, [0], [2])], _SPARSE_VECTOR_SCHEMA)
    assert row_multiset(
        top_k_search(df.filter("id = 1"), df.filter("id = 1").union(small_df))
    ) == Counter([(1, 1, 3, 2**41)])


def test_cli_writes_result(spark, sample, tmp_path):
    main(["nearest_embeddings", sample, str(tmp_path / "result")])
    assert set(pq.read_table(tmp_path / "result")["rank"].to_pylist()) == set(
        range(1, 11)
    )
