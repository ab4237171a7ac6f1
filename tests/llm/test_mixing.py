import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from itertools import cycle

import pytest

from barlake.llm import mixing
from barlake.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    build_mix_plan,
    mix_documents,
)
from barlake.llm.queries import source_mix
from barlake.operators.skew import join_around_hot_keys
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_text,
    row_multiset,
    with_clashing_columns,
)


def _count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def _compute_redistributed_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = Fraction(
            sum(source_sizes.values()) - sum(capped_targets.values())
        )
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source, target in targets.items()
            if target > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


def _assert_exact_mix(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in _compute_redistributed_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(float(target))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert (
            max(epochs) <= 3
            and max(epochs) - min(epochs) <= 1
            and sum(n % 1 > 0 for n in epochs) <= 1
        )


def _assert_mixed_as_planned(mixed_rows, plan):
    expected_word_counts = Counter()
    actual_word_counts = Counter()
    for row in plan:
        expected_word_counts[row.doc_id] += row.taken
    for row in mixed_rows:
        actual_word_counts[row.doc_id] += _count_words(row.text)
    assert actual_word_counts == +expected_word_counts


def test_sample_mix_matches_target_word_counts(spark, sample, sample_documents):
    plan_df = source_mix(spark, sample)
    plan = plan_df.collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: _count_words(doc["text"]) for doc_id, doc in sample_documents.items()
    }
    _assert_exact_mix(plan)
    assert_no_python_udfs(plan_df)


def test_handles_edge_case_rows_and_cascading_epoch_caps(spark):
    rows = [(n, random_text(n, 20 + n % 7), None, "hot") for n in range(100, 500)]
    rows += [
        (1, "a b\x0bc", None, "A"),
        (2, random_text(2, 4000), None, "É"),
        (3, random_text(3, 30_000), None, "B"),
    ]
    rows += [
        (4, None, None, "void"),
        (5, "", None, "void"),
        (None, random_text(4, 700), None, None),
    ]
    rows += [(6, random_text(6, 900), None, "twice")] * 2 + [
        (7, random_text(7, 2900), None, "😀"),
        (8, "x", None, "￿"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = build_mix_plan(docs, weights).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], _count_words(row[1])) for row in rows
    )
    _assert_exact_mix(plan)

    mixed_rows = mix_documents(docs.repartition(5), weights).collect()
    texts_by_id = {row[0]: row[1] for row in rows}
    _assert_mixed_as_planned(mixed_rows, plan)
    assert all(texts_by_id[row.doc_id].startswith(row.text) for row in mixed_rows)
    assert_clashing_columns_preserved(mixed_rows)


def test_mix_is_exact_with_heavily_duplicated_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_MAX_RANGE_ROWS", 50)
    rows = [(None, "one two three")] * 900 + [
        (n, random_text(n, 5), None, "a" if n % 2 else None) for n in range(200)
    ]
    docs = documents(spark, rows)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = build_mix_plan(docs, weights).collect()
    assert len(plan) == len(rows) and {0, 3} <= {
        row.taken for row in plan if row.doc_id is None
    }
    _assert_exact_mix(plan)
    _assert_mixed_as_planned(mix_documents(docs, weights).collect(), plan)


def test_mix_matches_plan_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(
        mixing, "join_lookup", partial(join_around_hot_keys, hot_rows=50)
    )
    docs = documents(
        spark,
        [
            (n, random_text(n, n % 9), None, f"site{n % 40}" if n % 3 else None)
            for n in range(600)
        ],
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    _assert_mixed_as_planned(
        mix_documents(docs, weights).collect(), build_mix_plan(docs, weights).collect()
    )


def test_respects_custom_weights_share_and_seed(spark):
    docs = documents(spark, [(n, "word " * 10, None, "abc"[n % 3]) for n in range(300)])
    weights = spark.createDataFrame(
        [("a", 0.75), ("b", 0.25), ("absent", 9.0)], "source string, weight double"
    )
    plans = [
        build_mix_plan(docs, weights, MixSettings(share=0.2, seed=seed))
        for seed in (1, 2)
    ]
    assert row_multiset(plans[0].groupBy("source").sum("taken")) == Counter(
        [("a", 450), ("b", 150), ("c", 0)]
    )
    assert row_multiset(plans[0]) != row_multiset(plans[1])


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None)], [(1, None, 0, 0, 0.0, 0)])]
)
def test_corpus_without_words_produces_empty_mix(spark, rows, expected):
    docs = documents(spark, rows)
    weights = assign_cyclic_weights(docs, (1,))
    assert row_multiset(build_mix_plan(docs, weights)) == Counter(expected)
    assert mix_documents(docs, weights).isEmpty()
