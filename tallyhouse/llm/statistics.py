"""Text statistics for quality filtering in any language with whitespace-delimited words."""

import numpy as np

from tallyhouse.llm.arrays import (
    coverage_counts,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
    span_hashes,
    window_hashes,
)
from tallyhouse.llm.texts import NEWLINE, Texts, Words

COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_stutters long"
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8

_WHITESPACE = b" \t\n\v\f\r"
# The UTF-8 leading bytes of all non-whitespace characters.
_WORD_CHARACTERS = [
    byte for byte in range(256) if byte >> 6 != 0b10 and byte not in _WHITESPACE
]


def byte_counts(texts: Texts) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values, with one row per text."""
    flat_idx = (
        np.repeat(256 * np.arange(len(texts)), np.diff(texts.bounds)) + texts.data
    )
    return np.bincount(flat_idx, minlength=256 * len(texts)).reshape(-1, 256)


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS_SCHEMA`` columns for each text. Words and lines are compared by their 64-bit hashes.

    ``word_chars`` counts the characters in words, ``n_symbols`` those in ``SYMBOLS`` and ``n_capitals`` A to Z.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in n-grams of length ``REPEAT_WIDTH`` that occur more than once in the text,
    and ``n_stutters`` the words that equal the previous word.
    """
    words = texts.words()
    byte_histogram = byte_counts(texts)
    word_hashes = span_hashes(texts.data, words.starts, words.ends)
    n_lines, n_distinct_lines = _line_counts(texts, words)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": byte_histogram[:, _WORD_CHARACTERS].sum(axis=1),
        "n_symbols": byte_histogram[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(word_hashes, words.bounds),
        "n_lines": n_lines,
        "n_capitals": byte_histogram[:, ord("A") : ord("Z") + 1].sum(axis=1),
        "n_stutters": list_sums(
            ~run_starts(word_hashes, parent_indices(words.bounds)), words.bounds
        ),
    }


def _line_counts(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    ends = np.flatnonzero(texts.data == NEWLINE)
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    _, first_idx = np.unique(
        span_hashes(texts.data, starts, ends) ^ mix64(text_idx), return_index=True
    )
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx[first_idx], minlength=len(texts)
    )


def _count_repeated_words(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngrams, ngram_offsets = window_hashes(word_hashes, offsets, REPEAT_WIDTH)
    _, ngram_ids, counts = np.unique(
        ngrams ^ mix64(parent_indices(ngram_offsets)),
        return_inverse=True,
        return_counts=True,
    )
    starts = concat_ranges(offsets[:-1], np.diff(ngram_offsets))[counts[ngram_ids] > 1]
    return list_sums(
        coverage_counts(starts, starts + REPEAT_WIDTH, len(word_hashes)) > 0, offsets
    )
