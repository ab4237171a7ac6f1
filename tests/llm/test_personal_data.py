"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm.identifiers import PII_KINDS, mentions
from barlake.llm.personal_data import (
    BootstrapSettings,
    learn_context_patterns,
    find_personal_data_spans,
    redact_personal_data,
)
from barlake.llm.queries import personal_data
from barlake.operators import skew
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    row_multiset,
    with_clashing_columns,
)


def _extract_digits(value):
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits):
    return (
        sum(
            map(
                int,
                "".join(
                    str(int(digit) * (1 + n % 2))
                    for n, digit in enumerate(digits[::-1])
                ),
            )
        )
        % 10
        == 0
    )


_REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def _reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


_FRAGMENTS = [
    *"a_@.+-( )1é😀٣\n",
    "x@y.z",
    "255",
    "256",
    "0001",
    "1.2.3",
    "+1 555",
    "0100",
    "4111 1111 1111 1111",
]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=14).map("".join))
def test_known_formats_match_reference_regexes(text):
    known_spans = sorted(
        (mention.kind, mention.start, mention.end)
        for mention in mentions(text)
        if mention.kind is not None
    )
    assert [
        (PII_KINDS[kind], start, end) for kind, start, end in known_spans
    ] == _reference_spans(text)


def test_candidates_include_identifier_like_strings_but_not_plain_words():
    for candidate in (
        "(202) 555-0100",
        "ann [at] example [dot] com",
        "ann(AT)example.com",
        "ann_le",
        "ann.le",
        "fe80::1",
    ):
        assert [mention[:3] for mention in mentions(f"Tel:{candidate}.")] == [
            (4, 4 + len(candidate), None)
        ]
    assert not mentions("Well-known words (at times), e.g. these... and 1999.")


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "a.", "+1", "a@", "a:", "(", "a(at)", "a-"):
        mentions(fragment * 100_000 + " @")
    assert time.process_time() - start_time < 20


def test_sample_spans_match_reference_regexes(spark, sample, sample_documents):
    rows = personal_data(spark, sample).collect()
    assert len(rows) == len(sample_documents) and any(row.spans for row in rows)
    for row in rows:
        spans = _reference_spans(sample_documents[row.doc_id]["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def _make_two_hop_corpus(spark):
    """Build a corpus that needs two bootstrap iterations: seeds -> "call" -> local numbers -> "fax" -> 555-0399."""
    texts = [f"please call +1 202 555 01{n:02}" for n in range(20)]
    texts += [f"please call 555-02{n:02}" for n in range(10)] + [
        f"our fax 555-02{n:02}" for n in range(10)
    ]
    texts += [
        "our fax 555-0399",
        "😀 555-0399",
        "order 555-0777",
        "please call home",
        "please call 112",
    ]
    texts += (
        [f"see user{n}@example.com" for n in range(9)]
        + [f"see 192.0.2.{n}" for n in range(9)]
        + ["see part-77"]
    )
    return documents(spark, enumerate(texts)), texts


def _collect_learned_spans(spans_df, texts):
    return {
        (span.kind, texts[row.doc_id][span.start : span.end], row.doc_id)
        for row in spans_df.collect()
        for span in row.spans
        if span.learned
    }


def test_bootstrapping_learns_new_patterns_from_discovered_instances(
    spark, monkeypatch
):
    docs, texts = _make_two_hop_corpus(spark)
    first_iteration_spans = {
        ("phone", texts[doc_id][-8:], doc_id) for doc_id in range(20, 40)
    }
    assert (
        _collect_learned_spans(
            find_personal_data_spans(docs, BootstrapSettings(iterations=1)), texts
        )
        == first_iteration_spans
    )
    patterns = {row.pattern for row in learn_context_patterns(docs).collect()}
    assert patterns == {"call _", "please call _", "fax _", "our fax _"}
    monkeypatch.setattr(skew, "_is_small", lambda *_: False)
    assert _collect_learned_spans(
        find_personal_data_spans(docs), texts
    ) == first_iteration_spans | {("phone", "555-0399", doc_id) for doc_id in (40, 41)}


def test_duplicates_of_a_single_seed_do_not_support_a_pattern(spark):
    texts = ["write to someone@example.com"] * 50 + ["write to room-101"]
    assert not _collect_learned_spans(
        find_personal_data_spans(documents(spark, enumerate(texts))), texts
    )


def test_handles_edge_case_rows(spark):
    filler = random_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "é a@example.com"),
        (3, f"{filler} 192.0.2.1"),
    ] + [(4, "+192.168.10.10!")] * 2
    docs = with_clashing_columns(documents(spark, rows))
    spans = Counter(
        (row.doc_id, *(span[:3] for span in row.spans))
        for row in find_personal_data_spans(docs).collect()
    )
    assert spans == Counter(
        [
            (1,),
            (2,),
            (None, ("email", 2, 15)),
            (3, ("ip", len(filler) + 1, len(filler) + 10)),
        ]
        + [(4, ("ip", 1, 14), ("phone", 0, 14))] * 2
    )
    redacted_df = redact_personal_data(docs)
    expected = [
        *rows[:2],
        (None, "é <EMAIL>"),
        (3, f"{filler} <IP>"),
        (4, "<PHONE>!"),
        (4, "<PHONE>!"),
    ]
    assert row_multiset(redacted_df, "doc_id", "text") == Counter(expected)
    assert_clashing_columns_preserved(redacted_df.collect())
    assert find_personal_data_spans(documents(spark, [])).count() == 0
