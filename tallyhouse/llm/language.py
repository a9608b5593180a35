"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram vector binds its three letter vectors by rotating each
by its position and multiplying them. A profile bundles (sums) trigram vectors, each weighted by the square root
of its count so that a few repeated words cannot dominate. A text is assigned the language whose profile has the
highest cosine similarity to its own.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices
from tallyhouse.llm.steps import CELL_SCHEMA, as_cells, sum_cells
from tallyhouse.llm.texts import (
    Columns,
    Texts,
    fold_case,
    map_batches,
    map_texts,
    text_struct_column,
    translate,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_LETTER_BITS = 21
# Maximum number of trigrams, and of rows, in each tile of the profile computation.
_TILE_SIZE = 1024
_BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """The languages in alphabetical order, and a prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a row of +1 and -1. Signs are packed as bits, so multiplication becomes XOR."""
    lanes = np.arange(dimensions // 64, dtype=np.uint64) * GOLDEN_GAMMA
    sign_bits = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letters = (trigrams >> (_LETTER_BITS * position)) % 2**_LETTER_BITS
        sign_bits ^= np.roll(mix64(mix64(letters)[:, None] + lanes), position, axis=1)
    return (
        1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)
    ).astype(np.float32)


def _extract_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct trigrams, plus the text index and trigram index of each occurrence.

    Letters are case-folded, and text boundaries and runs of non-letters are treated as a single space.
    """
    code_points, bounds = texts.code_points()
    (letters,) = translate(
        code_points,
        (
            lambda character: fold_case(character) if character.isalpha() else _SPACE,
            np.int64,
        ),
    )
    is_letter = letters != _SPACE
    retained_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    letters = np.append(_SPACE, letters[retained_indices])
    text_indices = parent_indices(np.searchsorted(retained_indices, bounds))
    packed = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    is_same_text = text_indices[:-1] == text_indices[1:]
    encoded = pc.dictionary_encode(packed[is_same_text])
    return (
        encoded.dictionary.to_numpy(),
        text_indices[1:][is_same_text],
        encoded.indices.to_numpy().astype(np.int64),
    )


def _count_trigrams(
    rows: np.ndarray, trigram_indices: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, trigram index) pairs and their counts, sorted by trigram index."""
    pairs = trigram_indices * row_count + rows
    pairs, counts = np.unique(
        pairs.astype(np.min_scalar_type(pairs.max(initial=0))), return_counts=True
    )
    trigram_indices, rows = np.divmod(pairs.astype(np.int64), row_count)
    return rows, trigram_indices, counts


def _bundle_profiles(
    trigrams: np.ndarray,
    rows: np.ndarray,
    trigram_indices: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Build each row's profile from its counts of ``trigrams[trigram_indices]``. The indices must be sorted."""
    profiles = np.zeros(shape, np.float32)
    for tile_start in range(0, len(trigrams), _TILE_SIZE):
        vectors = trigram_vectors(
            trigrams[tile_start : tile_start + _TILE_SIZE], shape[1]
        )
        tile = slice(
            *np.searchsorted(trigram_indices, [tile_start, tile_start + _TILE_SIZE])
        )
        weights = np.zeros((shape[0], len(vectors)), np.float32)
        weights[rows[tile], trigram_indices[tile] - tile_start] = np.sqrt(counts[tile])
        active_rows = np.flatnonzero(np.bincount(rows[tile]))
        for row_start in range(0, len(active_rows), _TILE_SIZE):
            row_batch = active_rows[row_start : row_start + _TILE_SIZE]
            profiles[row_batch] += weights[row_batch] @ vectors
    return profiles


def train_language_profiles(
    docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageProfiles:
    """Train one prototype vector per ``lang`` from all trigrams in the labelled texts.

    Languages whose texts contain no letters are skipped. The prototypes are sent to every task, so more than
    ``max_languages`` distinct values raise an error.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("dimensions must be a multiple of 64, and 192 at least")
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} distinct values")
    shape = (len(languages), dimensions)

    def count_trigrams(texts: Texts, batch: pa.RecordBatch) -> Columns:
        trigrams, text_indices, trigram_indices = _extract_trigrams(texts)
        text_languages = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        language_indices, trigram_indices, counts = _count_trigrams(
            text_languages[text_indices], trigram_indices, len(languages)
        )
        return {
            "language": language_indices,
            "trigram": trigrams[trigram_indices],
            "count": counts,
        }

    def build_partial_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            language_indices, trigrams, counts = (
                column.to_numpy() for column in batch.columns
            )
            yield as_cells(
                _bundle_profiles(
                    trigrams, language_indices, np.arange(len(trigrams)), counts, shape
                )
            )

    partial_counts = map_texts(
        labelled_docs,
        count_trigrams,
        "language long, trigram long, count long",
        _BLOCK_BYTES,
    )
    total_counts = partial_counts.groupBy("language", "trigram").agg(F.sum("count"))
    prototypes = sum_cells(
        map_batches(total_counts, build_partial_profiles, CELL_SCHEMA), shape
    )
    nonzero_indices = np.flatnonzero(prototypes.any(axis=1))
    return LanguageProfiles(
        [languages[index] for index in nonzero_indices],
        _l2_normalize(prototypes[nonzero_indices]).astype(np.float32),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the cosine similarity to its prototype, floored at 0.

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` has no languages.
    Ties are broken alphabetically, and duplicate rows are preserved.
    Texts are never truncated, empty input gives an empty result, and extra columns are ignored.
    """
    labels = np.array([UNDETERMINED, *profiles.languages], object)

    def predict_language(texts: Texts) -> Columns:
        trigrams, text_indices, trigram_indices = _extract_trigrams(texts)
        text_profiles = _bundle_profiles(
            trigrams,
            *_count_trigrams(text_indices, trigram_indices, len(texts)),
            (len(texts), profiles.prototypes.shape[1]),
        )
        # Column 0 is the ``und`` fallback, selected only if the text's profile is all zeros or there are no languages.
        similarities = np.column_stack(
            [
                np.where(text_profiles.any(axis=1), -2, 0),
                _l2_normalize(text_profiles) @ profiles.prototypes.T,
            ]
        )
        return {
            "lang_pred": labels[similarities.argmax(axis=1)],
            "score": similarities.max(axis=1).clip(0, 1),
        }

    prediction = text_struct_column(
        F.col("text"), predict_language, "lang_pred string, score double", _BLOCK_BYTES
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")
