"""Language-agnostic quality signals that separate prose from menus, all-caps text, symbol noise and keyword stuffing."""

import itertools
import math

import numpy as np

from barlake.llm.texts import ALPHABET, code_points

SIGNALS = (
    "log_words",
    "upper_case_chars",
    "digit_chars",
    "punctuation_chars",
    "symbol_chars",
    "runs_of_marks",
    "words_with_marks",
    "short_words",
    "long_words",
    "stuttered_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_lines",
    "unfinished_lines",
)

_PLAIN, _UPPER_CASE, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
_CHAR_CLASS_LOOKUP = np.full(len(ALPHABET), _SYMBOL, np.uint8)
_CHAR_CLASS_LOOKUP[np.strings.isalpha(ALPHABET) | np.strings.isspace(ALPHABET)] = _PLAIN
_CHAR_CLASS_LOOKUP[np.strings.isupper(ALPHABET)] = _UPPER_CASE
_CHAR_CLASS_LOOKUP[np.strings.isdigit(ALPHABET)] = _DIGIT
_CHAR_CLASS_LOOKUP[code_points(".,;:!?'\"()-–—‘’“”«»¿¡…。、，！？")] = _PUNCTUATION

_TERMINAL_PUNCTUATION = tuple('.!?"”»…。！？')

# Smoothing terms added to the ratio denominators so that very short texts don't produce extreme values.
_SPARE_CHARS = 30
_SPARE_WORDS = 6
_SPARE_LINES = 2


def text_signals(text: str) -> list[float]:
    """Compute ``SIGNALS`` over the whole text. All but the first are ratios, and all are 0 for empty text."""
    words = text.lower().split()
    return [
        math.log1p(len(words)),
        *_character_ratios(text),
        *_word_ratios(words),
        *_line_ratios(text),
    ]


def _character_ratios(text: str) -> list[float]:
    char_classes = _CHAR_CLASS_LOOKUP.take(code_points(text), mode="clip")
    is_punct_or_symbol = char_classes >= _PUNCTUATION
    masks = [
        char_classes == char_class
        for char_class in (_UPPER_CASE, _DIGIT, _PUNCTUATION, _SYMBOL)
    ] + [is_punct_or_symbol[1:] & is_punct_or_symbol[:-1]]
    return [np.count_nonzero(mask) / (len(text) + _SPARE_CHARS) for mask in masks]


def _word_ratios(words: list[str]) -> list[float]:
    vocabulary = {}
    word_ids = np.fromiter(
        map(vocabulary.setdefault, words, itertools.count()), np.int64, len(words)
    )
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
    bigrams = np.sort(word_ids[:-1] * len(words) + word_ids[1:])
    counts = (
        np.count_nonzero(~is_alpha),
        np.count_nonzero(is_alpha & (lengths <= 3)),
        np.count_nonzero(lengths > 20),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        np.bincount(word_ids).max(initial=1) - 1,
        np.count_nonzero(bigrams[1:] == bigrams[:-1]),
    )
    return [count / (len(words) + _SPARE_WORDS) for count in counts]


def _line_ratios(text: str) -> list[float]:
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    counts = (
        len(lines) - len(set(lines)),
        sum(not line.endswith(_TERMINAL_PUNCTUATION) for line in lines),
    )
    return [count / (len(lines) + _SPARE_LINES) for count in counts]
