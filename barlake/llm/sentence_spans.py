"""Span extraction and hashing for detecting duplicate passages across texts."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import xxhash

from barlake.llm.texts import ALPHABET, code_points

# A sentence ends after its terminal punctuation and trailing whitespace, or at a line break.
_SENTENCE_END = re.compile(r"""[.!?…]["')\]”’»]*+\s+|[。！？\n]\s*""")
_IS_SPACE = np.strings.isspace(ALPHABET)

# CJK sentence terminators need no trailing space, so they also act as word boundaries.
_CJK_TERMINATORS = "。！？"

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)

Range = tuple[int, int]


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a run of sentences is unlikely to repeat by chance.

    A run qualifies if it has at least ``sentences`` sentences and ``min_words`` words. Any run of at least
    ``long_words`` words also qualifies, which covers passages made of a few long sentences.

    A passage may contain no qualifying run if it starts and ends inside long sentences or comes from an
    unpunctuated transcript. Each window of ``sure_words`` words without a run gets a fallback span of
    ``long_words`` words, so repeated passages of ``sure_words`` words are always detected. Up to
    ``sure_words - long_words`` words may remain at each end of such a passage.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    sure_words: int = 51

    def __post_init__(self):
        if not 0 < self.long_words <= self.sure_words:
            raise ValueError("long_words must be from 1 to sure_words")

    def runs(self, word_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of the shortest qualifying runs that start or end at each sentence boundary."""
        boundaries = np.arange(len(word_offsets))
        forward_ends = np.maximum(
            boundaries + self.sentences,
            word_offsets.searchsorted(word_offsets + self.min_words),
        )
        forward_ends = np.minimum(
            forward_ends, word_offsets.searchsorted(word_offsets + self.long_words)
        )
        backward_starts = np.minimum(
            boundaries - self.sentences,
            word_offsets.searchsorted(word_offsets - self.min_words, "right") - 1,
        )
        backward_starts = np.maximum(
            backward_starts,
            word_offsets.searchsorted(word_offsets - self.long_words, "right") - 1,
        )
        starts = np.concatenate([boundaries, backward_starts])
        ends = np.concatenate([forward_ends, boundaries])
        in_bounds = (starts >= 0) & (ends < len(word_offsets))
        return word_offsets[starts[in_bounds]], word_offsets[ends[in_bounds]]

    def stand_ins(
        self, words: "_HashedWords", run_starts: np.ndarray, run_ends: np.ndarray
    ) -> np.ndarray:
        """Return the start of a fallback span for each ``sure_words`` window with no run strictly inside it.

        Selects the ``long_words`` span with the minimum hash, as in winnowing (Schleimer et al., 2003).
        The selection depends only on the window, so all texts containing that window select the same span.
        """
        window_starts = np.arange(words.count - self.sure_words + 1)
        earliest_end = np.full(words.count + 1, words.count)
        np.minimum.at(earliest_end, run_starts, run_ends)
        earliest_end = np.minimum.accumulate(earliest_end[::-1])[::-1]
        uncovered_starts = window_starts[
            earliest_end[window_starts + 1] >= window_starts + self.sure_words
        ]
        if not len(uncovered_starts):
            return uncovered_starts
        starts = np.arange(words.count - self.long_words + 1)
        hashes = words.hashes(starts, starts + self.long_words)
        return uncovered_starts + hashes[
            uncovered_starts[:, None] + np.arange(self.sure_words - self.long_words + 1)
        ].argmin(axis=1)


class _HashedWords:
    """Prefix sums of a polynomial hash, used to hash any word range in constant time."""

    def __init__(self, words: list[str]):
        self.count = len(words)
        powers = np.full(
            (self.count + 1, 2), np.array([_HASH_BASE, _INVERSE_HASH_BASE], np.uint64)
        ).cumprod(axis=0)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, self.count
        )
        self._sums = np.zeros(self.count + 1, np.uint64)
        (word_hashes * powers[1:, 0]).cumsum(out=self._sums[1:])
        self._inverse_powers = powers[:, 1]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


def hash_spans(text: str, rule: SpanRule) -> list[tuple[int | None, int, int]]:
    """Return each span's hash and first code point range, then the merged ranges of repeats with a null hash."""
    normalised = text.lower()
    for terminator in _CJK_TERMINATORS:
        normalised = normalised.replace(terminator, f"{terminator} ")
    words, (char_offsets, word_offsets) = _HashedWords(
        normalised.split()
    ), _find_text_boundaries(text)
    starts, ends = rule.runs(word_offsets)
    fallback_starts = rule.stand_ins(words, starts, ends)
    stride = words.count + 1
    encoded_ranges = np.concatenate(
        [
            starts * stride + ends,
            fallback_starts * stride + fallback_starts + rule.long_words,
        ]
    )
    starts, ends = np.divmod(np.unique(encoded_ranges), stride)
    hashes = words.hashes(starts, ends).view(np.int64)
    first_occurrences = {}
    duplicate_ranges = []
    for span in zip(
        hashes.tolist(), char_offsets[starts].tolist(), char_offsets[ends].tolist()
    ):
        if first_occurrences.setdefault(span[0], span) is not span:
            duplicate_ranges.append(span[1:])
    return [
        *first_occurrences.values(),
        *((None, *bounds) for bounds in merge_overlapping_ranges(duplicate_ranges)),
    ]


def merge_overlapping_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Sort the ranges and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _find_text_boundaries(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the character offsets of each word and the text's end, and the word offset of each sentence boundary."""
    text_start = len(text) - len(text.lstrip())
    boundaries = sorted(
        {
            text_start,
            *(match.end() for match in _SENTENCE_END.finditer(text, text_start)),
            len(text),
        }
    )
    is_space = _IS_SPACE.take(code_points(f" {text} "), mode="clip")
    is_word_start = is_space[:-1] & ~is_space[1:]
    is_word_start[boundaries] = True
    char_offsets = np.flatnonzero(is_word_start)
    return char_offsets, char_offsets.searchsorted(boundaries)
