import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from barlake.llm.pigeonring import _SegmentRing, find_hamming_links
from barlake.llm.queries import near_duplicates
from barlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from barlake.operators import skew
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    component_roots,
    documents,
    random_text,
    row_multiset,
    with_clashing_columns,
)


def _reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def _find_near_duplicate_pairs(simhashes, max_distance):
    unsigned = np.array([value % 2**64 for value in simhashes], np.uint64)
    return zip(
        *np.nonzero(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance)
    )


def test_sample_matches_brute_force(spark, sample, sample_documents):
    ids = sorted(sample_documents)
    simhashes = [_reference_simhash(sample_documents[key]["text"]) for key in ids]
    roots = component_roots(
        ids, ((ids[a], ids[b]) for a, b in _find_near_duplicate_pairs(simhashes, 3))
    )
    expected = Counter(
        (key, f"{value:016x}", roots[key]) for key, value in zip(ids, simhashes)
    )
    assert (
        row_multiset(
            near_duplicates(spark, sample), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    assert len(set(roots.values())) < len(ids)


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "two\x0bWORDS",
        "É é x\x1cy z 😀",
        "a b c d",
        "a " * 70_000 + random_text(1, 9),
    ]
    rows = (
        documents(spark, enumerate(texts))
        .select("text", fingerprint().alias("value"))
        .collect()
    )
    assert all(row.value % 2**64 == _reference_simhash(row.text) for row in rows)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(1, 512), (3, 512), (3, 12), (4, 40), (6, 100)]
)
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, distance, bucket_rows
):
    rng, simhashes = random.Random(distance), set()
    for walk in range(200):
        value = rng.getrandbits(64) if walk % 2 else rng.getrandbits(30) << 17
        for _ in range(4):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([distance, distance + 1]))
            )
            simhashes.add(value - 2**63)
    simhashes = sorted(simhashes)
    links = find_hamming_links(
        spark.createDataFrame(pa.table({"fingerprint": simhashes})),
        distance,
        bucket_rows,
    ).collect()
    expected = component_roots(
        simhashes,
        (
            (simhashes[a], simhashes[b])
            for a, b in _find_near_duplicate_pairs(simhashes, distance)
        ),
    )
    assert component_roots(simhashes, links) == expected
    assert 200 < len(set(expected.values())) < len(simhashes)


def test_dense_cluster_yields_few_links(spark):
    simhashes = list(range(512))
    links = find_hamming_links(
        spark.createDataFrame(pa.table({"fingerprint": simhashes})), 3
    ).collect()
    assert set(component_roots(simhashes, links).values()) == {0}
    assert (
        len(links)
        < 4 * len(simhashes)
        < len(list(_find_near_duplicate_pairs(simhashes, 3))) / 20
    )


def test_chains_over_budget_are_pruned():
    second, third, fourth = 0, 16, 32
    xor_masks = [
        1 << second,
        0b11 << second,
        0b11 << third,
        1 << second | 0b11 << third,
        0b111 << fourth,
    ]
    assert _SegmentRing(64, 3).within_budgets(
        np.array(xor_masks, np.uint64)
    ).tolist() == [0, 2, 4]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_handles_edge_case_rows(spark, monkeypatch, broadcasts):
    if not broadcasts:
        monkeypatch.setattr(skew, "_is_small", lambda *_: False)
    text = random_text(1, 3000)
    other = random_text(2, 30)
    unique = random_text(3, 30)
    rows = [
        (7, text),
        (5, f"{text} more"),
        (None, text),
        (3, None),
        (4, ""),
        (6, other),
        (6, other),
        (None, unique),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert row_multiset(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "group_size"
    ) == Counter(
        [
            (7, 5, 3),
            (5, 5, 3),
            (None, 5, 3),
            (3, 3, 2),
            (4, 3, 2),
            (6, 6, 2),
            (6, 6, 2),
            (None, None, 1),
        ]
    )
    result = drop_near_duplicates(docs).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [rows[1], (3, None), (6, other), (None, unique)]
    )
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
