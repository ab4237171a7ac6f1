import random
import re
from collections import Counter
from functools import lru_cache, reduce
from itertools import accumulate

from xxhash import xxh3_64_intdigest

from barlake.llm.queries import repeated_passages
from barlake.llm.sentence_dedup import remove_repeated_spans
from barlake.llm.sentence_spans import SpanRule, hash_spans
from barlake.operators import skew
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    row_multiset,
    with_clashing_columns,
)


def _make_sentences(seed, count, words=8):
    return " ".join(f"{random_text(seed * 100_000 + n, words)}." for n in range(count))


@lru_cache
def _hash(words):
    return reduce(
        lambda h, word: (h + xxh3_64_intdigest(word.encode()))
        * 0x9E3779B97F4A7C15
        % 2**64,
        words[::-1],
        0,
    )


def _brute_force_dedup(texts, rule):
    """Return the deduplicated text for each list of sentences, checking every sentence span and word window."""

    def meets_min_length(span):
        word_count = len(" ".join(span).split())
        return word_count >= rule.long_words or (
            len(span) >= rule.sentences and word_count >= rule.min_words
        )

    seen, deduplicated = set(), []
    for sentences in texts:
        words, spans = " ".join(sentences).split(), set()
        word_offsets = list(
            accumulate((len(sentence.split()) for sentence in sentences), initial=0)
        )
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                if meets_min_length(span[1:]) and meets_min_length(span[:-1]):
                    break
                if meets_min_length(span):
                    spans.add((word_offsets[start], word_offsets[end]))
        windows_with_span = {
            n
            for a, b in spans
            for n in range(a - rule.sure_words, a)
            if b < n + rule.sure_words
        }
        for window in set(range(len(words) - rule.sure_words + 1)) - windows_with_span:
            starts = range(window, window + rule.sure_words - rule.long_words + 1)
            start = min(
                starts, key=lambda n: _hash(tuple(words[n : n + rule.long_words]))
            )
            spans.add((start, start + rule.long_words))
        duplicate_positions = set()
        for start, end in sorted(spans):
            duplicate_positions.update(
                range(start, end) if tuple(words[start:end]) in seen else ()
            )
            seen.add(tuple(words[start:end]))
        deduplicated.append(
            " ".join(
                word for n, word in enumerate(words) if n not in duplicate_positions
            )
        )
    return deduplicated


def test_sample_matches_brute_force(spark, sample, sample_documents):
    originals = [sample_documents[key]["text"] for key in sorted(sample_documents)]
    split_texts = [
        re.split(r"(?<=[.!?])\s+|\n\s*", text.lower().strip()) for text in originals
    ]
    split_texts = [
        [" ".join(sentence.split()) for sentence in sentences]
        for sentences in split_texts
    ]
    rows = repeated_passages(spark, sample).orderBy("doc_id").collect()
    assert [" ".join(row.text.lower().split()) for row in rows] == _brute_force_dedup(
        split_texts, SpanRule()
    )
    assert all(
        (row.text == text) == (row.removed_chars == 0)
        for row, text in zip(rows, originals)
    )
    assert 0.03 < sum(row.removed_chars > 0 for row in rows) / len(rows) < 0.5


def test_dense_duplicates_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "_is_small", lambda *_: False)
    rng, rule = random.Random(3), SpanRule(3, 7, 12)
    sentence_pool = [
        f"{random_text(n, word_count)}."
        for n, word_count in enumerate([1, 1, 2, 3, 4, 6, 7, 13])
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(1, 12)) for _ in range(80)]
    result = remove_repeated_spans(
        documents(spark, enumerate(map(" ".join, texts))), rule
    ).orderBy("doc_id")
    assert [row.text.strip() for row in result.collect()] == _brute_force_dedup(
        texts, rule
    )


def test_keeps_first_occurrence_of_passage_and_preserves_line_breaks(spark):
    passage = f"{_make_sentences(1, 4)} Yes."
    long_sentence = _make_sentences(2, 1, words=55)
    rows = [
        (1, f"{passage}\n{long_sentence}"),
        (2, f"Ünïque 😀 start. {passage.upper()}\nOwn end."),
        (3, f"Other start! {long_sentence} Other end."),
        (4, "Yes. No. Maybe. Yes. No. Maybe."),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_spans(documents(spark, rows)).collect()
    }
    assert [result[key].text for key in (1, 2, 3, 4)] == [
        rows[0][1],
        "Ünïque 😀 start.\nOwn end.",
        "Other start! Other end.",
        rows[3][1],
    ]
    assert (
        result[2].removed_spans == [(16, 17 + len(passage))]
        and result[2].removed_chars == len(passage) + 1
    )


def test_deduplicates_every_sample_document_repeating_over_fifty_words(
    spark, sample, sample_documents
):
    seen, duplicate_ids = set(), set()
    for key in sorted(sample_documents):
        words = sample_documents[key]["text"].split()
        ngram_hashes = {hash(tuple(words[n : n + 51])) for n in range(len(words) - 50)}
        duplicate_ids.update([key] if ngram_hashes & seen else ())
        seen |= ngram_hashes
    modified_ids = {
        row.doc_id
        for row in repeated_passages(spark, sample)
        .filter("removed_chars > 0")
        .collect()
    }
    assert duplicate_ids and duplicate_ids <= modified_ids


def test_texts_sharing_over_fifty_words_share_a_span_regardless_of_sentence_boundaries():
    rng = random.Random(5)

    def make_text(count, weight):
        separators = rng.choices([" ", ". ", "\n"], [1, weight, weight / 3], k=count)
        return "".join(
            word + sep
            for word, sep in zip(
                random_text(rng.getrandbits(32), count).split(), separators
            )
        )

    for weight in [0, 0.02, 0.05, 0.1, 0.5] * 200:
        passage = make_text(51, weight).rstrip()
        texts = [
            make_text(rng.randrange(60), weight)
            + passage
            + sep
            + make_text(rng.randrange(60), weight)
            for sep in " \n"
        ]
        first, second = (
            {span_hash for span_hash, _, _ in hash_spans(text, SpanRule())}
            for text in texts
        )
        assert first & second


def test_removes_only_repeated_passage_from_unpunctuated_text(spark):
    passage = random_text(1, 300)
    prefix = random_text(2, 70)
    suffix = random_text(3, 70)
    rows = [
        (1, f"{random_text(4, 33)} {passage}"),
        (2, f"{prefix} {passage} {suffix}"),
        (3, "la " * 5000),
    ]
    result = remove_repeated_spans(documents(spark, rows)).orderBy("doc_id")
    first, second, repetitive = (row.text for row in result.collect())
    assert first == rows[0][1] and repetitive == "la " * (1 + 11)
    assert (
        second.startswith(prefix)
        and second.endswith(suffix)
        and len(second.split()) <= 140 + 2 * 11
    )


def test_splits_cjk_sentences_without_whitespace():
    sentences = [f"{chr(0x4E00 + n) * 5}。" for n in range(21)]
    assert [
        span[1:] for span in hash_spans("\u3000" + "".join(sentences), SpanRule())
    ] == [(1, 121), (7, 127)]


def test_handles_edge_case_rows(spark):
    passage = _make_sentences(1, 3)
    long_text = _make_sentences(2, 8000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, passage),
        (4, passage),
        (None, passage),
        (5, f"{long_text} {passage}"),
    ]
    result = remove_repeated_spans(with_clashing_columns(documents(spark, rows)))
    assert row_multiset(result, "doc_id", "text") == Counter(
        [*rows[:5], (None, ""), (5, f"{long_text} ")]
    )
    assert_clashing_columns_preserved(result.collect())
    assert remove_repeated_spans(documents(spark, [])).count() == 0
