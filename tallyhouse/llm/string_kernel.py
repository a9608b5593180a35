"""Subsequence string kernel (Lodhi et al.) between words, and segmentation into the sentences it is summed over."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    from_binary,
    concat_ranges,
    run_starts,
    span_hashes,
    to_binary,
    true_runs,
)
from tallyhouse.llm.texts import Texts, fold_case, translate

# Longer words and sentences are split into chunks, which bounds the cost of each without dropping characters.
_WORD_LETTERS, _SENTENCE_WORDS = 24, 48
_OTHER, _BREAK, _STOP, _SPACE = range(4)
_OPENING, _CLOSING = ord("<"), ord(">")
_WORDS_AT_ONCE, _GATHERED_AT_ONCE = 2048, 8


@dataclass(frozen=True)
class Sentences:
    """The words of a block, with word offsets per sentence and sentence offsets per text."""

    words: pa.ChunkedArray
    word_bounds: np.ndarray
    bounds: np.ndarray


def _char_to_byte(character: str) -> int:
    """Encode a character as one byte, keeping the letters within any single alphabet distinct."""
    if character.isalnum():
        code_point = fold_case(character)
        return code_point if code_point < 128 else 128 + code_point % 128
    return (
        _BREAK
        if character == "\n"
        else _SPACE if character.isspace() else _STOP if character in ".!?" else _OTHER
    )


def _chunk_starts(starts: np.ndarray, ends: np.ndarray, chunk_size: int) -> np.ndarray:
    chunk_counts = -(-(ends - starts) // chunk_size)
    return np.repeat(starts, chunk_counts) + chunk_size * concat_ranges(0, chunk_counts)


def split_sentences(texts: Texts) -> Sentences:
    """Split a block into sentences at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace.

    Words are normalised to case-folded letters and digits. Three or more consecutive single letters are merged,
    so ``F.o.o.l`` and ``f o o l`` both become ``fool``. Consecutive duplicate words are collapsed into one.
    """
    word_chunks = []
    words_per_sentence = []
    sentences_per_text = []
    for block in texts.split():
        code_points, text_offsets = block.code_points()
        (codes,) = translate(code_points, (_char_to_byte, np.uint8))
        is_letter = codes > _SPACE
        is_space = (codes == _SPACE) | (codes == _BREAK)
        letters = codes[is_letter]
        letter_offsets = lengths_to_offsets(is_letter)

        boundaries = np.append(0, letter_offsets[np.flatnonzero(is_space)])
        boundaries = boundaries[run_starts(boundaries)]
        is_single_letter = np.diff(boundaries) == 1
        on_same_line = (
            find_sorted(
                letter_offsets[np.flatnonzero(codes == _BREAK)], boundaries[1:-1]
            )
            < 0
        )
        merge_starts, merge_ends = true_runs(
            is_single_letter[:-1] & is_single_letter[1:] & on_same_line
        )
        should_merge = merge_ends - merge_starts >= 2
        boundaries = np.delete(
            boundaries,
            concat_ranges(
                merge_starts[should_merge] + 1,
                (merge_ends - merge_starts)[should_merge],
            ),
        )
        word_starts = _chunk_starts(boundaries[:-1], boundaries[1:], _WORD_LETTERS)
        split_points = np.append(word_starts, len(letters))
        text_indices = np.searchsorted(letter_offsets[text_offsets], split_points[1:])
        is_run_start = run_starts(
            span_hashes(letters, word_starts, split_points[1:]), text_indices
        )
        word_starts = word_starts[is_run_start]

        terminators = np.flatnonzero(
            (codes == _BREAK) | (is_space & (np.roll(codes, 1) == _STOP))
        )
        sentence_breaks = np.append(
            0, np.searchsorted(word_starts, letter_offsets[terminators])
        )
        sentence_starts = _chunk_starts(
            sentence_breaks[:-1], sentence_breaks[1:], _SENTENCE_WORDS
        )
        word_chunks.append(to_binary(letters, split_points).filter(is_run_start))
        words_per_sentence.append(np.diff(sentence_starts, append=len(word_starts)))
        sentences_per_text.append(
            np.diff(
                np.searchsorted(
                    word_starts[sentence_starts], letter_offsets[text_offsets]
                )
            )
        )
    word_bounds, bounds = (
        lengths_to_offsets(np.concatenate(counts))
        for counts in (words_per_sentence, sentences_per_text)
    )
    return Sentences(pa.chunked_array(word_chunks), word_bounds, bounds)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Gap-weighted kernel over the length-3 subsequences of words, including start and end markers.

    Each occurrence is weighted by a factor of ``decay`` per skipped character and ignored beyond ``max_skipped``.
    The cosine similarity of two words is raised to ``power``, so unrelated words add almost nothing to a sum.
    """

    decay: float = 0.7
    max_skipped: int = 3
    power: int = 3

    def similarities(
        self, words: pa.Array, landmarks: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each batch of words and their kernel values against every landmark."""
        feature_index, weight_table = self._index(landmarks)
        for rows, subsequences, weights, norms in self._subsequences(words):
            feature_ids = feature_index[subsequences]
            scores = np.empty((len(rows), len(landmarks)), np.float32)
            for start in range(0, len(rows), _GATHERED_AT_ONCE):
                chunk = slice(start, start + _GATHERED_AT_ONCE)
                np.matmul(
                    weights,
                    weight_table.take(feature_ids[chunk], axis=0),
                    out=scores[chunk],
                )
            scores /= norms[:, None]
            yield rows, np.multiply.reduce([scores] * self.power)

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        kernel_matrix = np.empty((len(words), len(landmarks)), np.float32)
        for rows, scores in self.similarities(words, landmarks):
            kernel_matrix[rows] = scores
        return kernel_matrix

    def _index(self, landmarks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Build a subsequence-to-row index and a table of normalised landmark weights. Unseen subsequences map to row 0."""
        batches = list(self._subsequences(landmarks))
        vocabulary = np.unique(
            np.concatenate(
                [np.zeros(1, np.int32), *(batch[1].ravel() for batch in batches)]
            )
        )
        feature_index = np.zeros(2**24, np.int32)
        weight_table = np.zeros((len(vocabulary), len(landmarks)), np.float32)
        feature_index[vocabulary] = np.arange(len(vocabulary))
        for rows, subsequences, weights, norms in batches:
            np.add.at(
                weight_table,
                (feature_index[subsequences], rows[:, None]),
                weights / norms[:, None],
            )
        return feature_index, weight_table

    def _subsequences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, encoded subsequences, column weights and norms for each batch of equal-length words."""
        letters, offsets = from_binary(words)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            index_triples = np.array(list(combinations(range(length + 2), 3)))
            gaps = (index_triples[:, 2] - index_triples[:, 0] - 2).astype(np.int32)
            index_triples, gaps = (
                index_triples[gaps <= self.max_skipped],
                gaps[gaps <= self.max_skipped],
            )
            decay_powers = np.float32(self.decay) ** np.arange(
                _WORD_LETTERS, dtype=np.float32
            )
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.split(
                same_length_rows,
                range(_WORDS_AT_ONCE, len(same_length_rows), _WORDS_AT_ONCE),
            ):
                padded = np.empty((len(rows), length + 2), np.int32)
                padded[:, 0], padded[:, -1] = _OPENING, _CLOSING
                padded[:, 1:-1] = letters[offsets[rows, None] + np.arange(length)]
                first, second, third = (
                    padded.take(indices, axis=1) for indices in index_triples.T
                )
                subsequences = first << 16 | second << 8 | third

                # Sum the weights of duplicate subsequences within each word before computing its norm.
                sorted_keys = np.sort(subsequences << 5 | gaps, axis=1).ravel()
                is_first = run_starts(sorted_keys >> 5)
                is_first[:: len(index_triples)] = True
                weights = decay_powers.take(sorted_keys & 31)
                duplicates = np.flatnonzero(~is_first)
                np.add.at(
                    weights,
                    np.maximum.accumulate(
                        np.where(is_first[duplicates - 1], duplicates - 1, 0)
                    ),
                    weights[duplicates],
                )
                weights[duplicates] = 0
                yield rows, subsequences, decay_powers[gaps], np.linalg.norm(
                    weights.reshape(len(rows), -1), axis=1
                )
