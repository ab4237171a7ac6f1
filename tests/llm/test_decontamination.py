import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from barlake.llm import decontamination
from barlake.llm.decontamination import (
    SeedFamily,
    find_contaminated_documents,
    drop_contaminated,
)
from barlake.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    row_multiset,
    with_clashing_columns,
)


def _make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(2)


def _tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def _overlapping_tokens(text, item):
    """Return the matching token positions in windows that meet the overlap threshold, trying every alignment."""
    text, item, covered = _tokenize(text), _tokenize(item), set()
    for offset in range(-len(item), len(text)) if len(item) >= 7 else ():
        match_positions = [
            n
            for n, token in enumerate(item, offset)
            if 0 <= n < len(text) and text[n] == token
        ]
        for start in match_positions:
            window = [n for n in match_positions if start <= n < start + 13]
            covered.update(window if len(window) >= min(11, len(item)) else ())
    return covered


@pytest.mark.parametrize("broadcast", [True, False])
def test_edited_passages_match_brute_force(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 1)
    rng = random.Random(4)
    items = [
        random_text(n, num_words)
        for n, num_words in enumerate([6, 7, 9, 10, 11, 12, 13, 20, 40])
    ]
    items.append(f"{items[-1]} and more")
    rows, expected = [], Counter()
    for doc_id in range(200):
        edit_rate = rng.choice([0, 0.1, 0.25])
        passage = " ".join(
            "edit" if rng.random() < edit_rate else word
            for word in rng.choice(items).split()
        )
        rows.append(
            (
                doc_id,
                f"{random_text(-doc_id - 99, doc_id % 5)} {passage} {random_text(doc_id + 999, doc_id % 3)}",
            )
        )
        overlaps = {
            n: positions
            for n, item in enumerate(items)
            if (positions := _overlapping_tokens(rows[-1][1], item))
        }
        if covered := set().union(*overlaps.values()):
            expected[doc_id, min(overlaps), len(covered), min(covered)] = 1
    assert (
        row_multiset(
            find_contaminated_documents(
                documents(spark, rows), _make_benchmark_df(spark, enumerate(items))
            )
        )
        == expected
    )
    assert 50 < len(expected) < 150


def test_matches_with_any_two_substitutions_but_not_three(spark):
    item = random_text(1, 13).split()
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("edit" if n in edit else word for n, word in enumerate(item))
        for edit in edits
    ]
    contaminated_df = find_contaminated_documents(
        documents(spark, enumerate(texts)),
        _make_benchmark_df(spark, [(1, " ".join(item))]),
    )
    assert {row.doc_id for row in contaminated_df.collect()} == {
        n for n, edit in enumerate(edits) if len(edit) == 2
    }


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample, sample_documents
):
    items = {
        row["item_id"]: row["text"]
        for row in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    }
    normalized_items = [" ".join(_tokenize(item)) for item in items.values()]
    normalized_docs = {
        doc_id: " ".join(_tokenize(doc["text"]))
        for doc_id, doc in sample_documents.items()
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized_docs.items()
        if any(item in text for item in normalized_items)
    }
    contaminated = benchmark_leaks(spark, sample).collect()
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in contaminated}
    assert all(
        _overlapping_tokens(normalized_docs[row.doc_id], items[row.item_id])
        for row in contaminated
    )


def test_handles_edge_case_rows(spark):
    item = random_text(1, 15)
    contaminated = [
        (None, item),
        (4, item.upper().replace(" ", ",\n")),
        (4, item),
        (4, item),
    ]
    contaminated.append((5, f"{random_text(2, 60_000)} {item}"))
    clean = [
        (1, None),
        (2, ""),
        (None, random_text(3, 20)),
        (4, random_text(4, 20)),
        (6, "twice"),
        (6, "twice"),
    ]
    docs = with_clashing_columns(documents(spark, contaminated + clean))
    benchmark_df = with_clashing_columns(
        _make_benchmark_df(
            spark, [(8, item), (7, item), (None, item), (2, None), (3, "")]
        )
    )
    expected = [(None, 7, 15, 0), (4, 7, 15, 0), (4, 7, 15, 0), (5, 7, 15, 60_000)]
    assert row_multiset(find_contaminated_documents(docs, benchmark_df)) == Counter(
        expected
    )
    decontaminated = drop_contaminated(docs, benchmark_df).collect()
    assert Counter((row.doc_id, row.text) for row in decontaminated) == Counter(clean)
    assert_clashing_columns_preserved(decontaminated)
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(
        contaminated + clean
    )
    assert find_contaminated_documents(documents(spark, []), benchmark_df).count() == 0


def test_spaced_seed_ignores_tokens_in_mask_gaps():
    tokens = np.arange(10, dtype=np.uint64)
    edited = np.where(tokens == 3, np.uint64(99), tokens)
    (contiguous, spaced, _), (edited_contiguous, edited_spaced, _) = (
        SeedFamily().seeds(sequence) for sequence in (tokens, edited)
    )
    assert spaced[0] == edited_spaced[0] and contiguous[0] != edited_contiguous[0]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedFamily(substitutions=3)
