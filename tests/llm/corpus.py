"""Helpers for small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CLASHING_COLUMNS = "key row hash size bytes count cuts spans root fingerprint seed position score Shard taken a.b".split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words so that texts with different seeds do not overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(_DOCUMENTS.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENTS)).repartition(
        num_partitions
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows, replaced=()) -> None:
    assert rows and all(
        row[name] == name
        for row in rows
        for name in CLASHING_COLUMNS
        if name.lower() not in replaced
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))


def component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
