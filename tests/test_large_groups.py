"""Compare operators that distribute a single group across tasks with pure Python reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from barlake.operators.components import connected_components
from barlake.operators.ranking import with_row_numbers, with_rank_from_top
from barlake.operators.runs import collapse_runs
from barlake.operators.skew import join_lookup
from barlake.sources.scratch import materialize
from tests.comparing import assert_same_rows

DIMENSIONS = 40
VECTORS = "scope int, id string, indices array<int>, values array<double>"


def compute_reference_components(edges) -> dict:
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(0)
    return [
        (rng.choice("aaab"), name, rng.choice([0.0, -0.0, None, rng.random()]))
        for name in range(400)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join_for_unknown_and_small_lookup_sizes(spark, how):
    df = spark.range(200).selectExpr(
        "IF(id < 150, id % 3, nullif(id, 199)) AS key", "id"
    )
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "-id AS found")
    expected = df.join(lookup_df, "key", how).collect()
    for lookup_variant_df in (lookup_df, materialize(lookup_df)):
        assert_same_rows(
            join_lookup(df, lookup_variant_df, ["key"], how, hot_rows=10).collect(),
            expected,
        )


def test_row_numbers_are_consecutive_across_partitions(spark, scores):
    non_null = [row for row in scores if row[2] is not None]
    df = spark.createDataFrame(non_null, "team string, name int, score double")
    numbered_df = with_row_numbers(df, ["team"], ["score", "name"])
    expected = []
    for _, members in itertools.groupby(
        sorted(non_null, key=lambda row: (row[0], row[2], row[1])), lambda row: row[0]
    ):
        names = [name for _, name, _ in members]
        expected += [
            (name, row_number, len(names))
            for row_number, name in enumerate(names, start=1)
        ]
    assert_same_rows(
        numbered_df.select("name", "place", "group_size").collect(), expected
    )


def test_rank_is_one_plus_count_of_higher_scores(spark, scores):
    df = spark.createDataFrame(scores, "team string, name int, score double")
    expected = {
        name: (
            None
            if score is None
            else 1
            + sum(t == team and s is not None and s > score for t, _, s in scores)
        )
        for team, name, score in scores
    }
    assert (
        dict(
            with_rank_from_top(df, ["team"], col("score"))
            .select("name", "rank")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("hot_rows", [0, 100, 10_000])
def test_collapse_runs_is_independent_of_hot_key_threshold(spark, hot_rows):
    rng = random.Random(0)
    states = {
        "restless": [rng.choice([1, 1, 2, None]) for _ in range(300)],
        "constant": [None] * 300,
        "blocks": [1] * 150 + [2] + [1] * 150,
        "short": [1, 2, 2],
    }
    events = [
        (key, seq, state, f"note {seq}")
        for key, series in states.items()
        for seq, state in enumerate(series)
    ]
    df = spark.createDataFrame(
        events + rng.sample(events, 200), "key string, at int, level int, note string"
    )
    runs_df = collapse_runs(df, ["key"], ["at"], ["level"], hot_rows)

    expected = []
    for key, series in states.items():
        for run_no, (state, run) in enumerate(
            itertools.groupby(enumerate(series), lambda event: event[1]), start=1
        ):
            seqs = [seq for seq, _ in run]
            next_seq = seqs[-1] + 1 if seqs[-1] + 1 < len(series) else None
            expected.append(
                (key, run_no, len(seqs), state, f"note {seqs[0]}", seqs[-1], next_seq)
            )
    actual_df = runs_df.select(
        "key", "run_no", "events", "level", "note", "last_at", "next_at"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(rng.sample(range(300), 300)),
        *((999, leaf) for leaf in range(400, 500)),
        *((rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)),
        (1000, 1000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges + edges[:9], "a int, b int")
    ).collect()
    assert_same_rows(actual, compute_reference_components(edges).items())


@pytest.fixture(scope="module")
def points(spark):
    """Return clustered unit vectors, including exact duplicates, and all same-scope pairs with cosine >= 0.8."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, DIMENSIONS)).repeat(10, axis=0)
    matrix += rng.normal(scale=0.5, size=matrix.shape)
    matrix[:50] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [
        (1, f"{i:03}", list(range(DIMENSIONS)), row.tolist())
        for i, row in enumerate(matrix)
    ]
    rows.append((2, "other scope", *rows[0][2:]))
    cosines = np.triu(matrix @ matrix.T, 1)
    pairs = {
        (f"{a:03}", f"{b:03}"): cosines[a, b]
        for a, b in zip(*np.nonzero(cosines >= 0.8))
    }
    return materialize(spark.createDataFrame(rows, VECTORS)), pairs
