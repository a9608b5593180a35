"""Brute-force reference implementations of the operators, kept as simple as possible."""

import math
import re
import string
from collections import Counter
from itertools import combinations

from tests.llm.corpora import Document

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER_CASE))


def runs(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def spans(positions: set[int]) -> list[tuple[int, int]]:
    starts, inclusive_ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [(start, end + 1) for start, end in zip(starts, inclusive_ends)]


def _doc_id_sort_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def compute_base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(runs(tokens, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(runs(tokens, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary token count and log10 probability with add-one smoothing."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    token_frequencies = [
        [counts[token] for token in [*tokenize_lowercase(text), None]] for text in texts
    ]
    return [
        (
            len(row),
            sum(map(bool, row)),
            sum(math.log10((count + 1) / denominator) for count in row),
        )
        for row in token_frequencies
    ]


def without_repeats(
    docs: list[Document], min_length: int = 50
) -> list[tuple[int | None, list, bytes]]:
    """Remove substrings of at least ``min_length`` bytes that also occur in a document with a smaller ID.

    Return each document's ID, removed byte spans and remaining bytes.
    """
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_ngram = {}
    results = []
    for doc_id, data in sorted(encoded_docs, key=lambda doc: -_doc_id_sort_key(doc[0])):
        min_id_by_ngram |= dict.fromkeys(
            runs(data, min_length), _doc_id_sort_key(doc_id)
        )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start, ngram in enumerate(runs(data, min_length)):
            if min_id_by_ngram[ngram] < _doc_id_sort_key(doc_id):
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                spans(
                    {
                        pos
                        for pos, is_duplicate in enumerate(duplicate_mask)
                        if is_duplicate
                    }
                ),
                remaining_bytes,
            )
        )
    return results


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = tuple(tokenize_lowercase(text))
    return set(runs(tokens, min(width, len(tokens)))) if tokens else set()


def find_near_duplicate_groups(docs: list[Document], width: int) -> list[tuple]:
    """Group near-duplicate documents into connected components by comparing all pairs.

    Return each document's ID, its distinct shingle count, the smallest ID in its component, and whether
    the two IDs are equal.
    """
    shingle_sets = [shingle_set(text, width) for _, text in docs]
    groups = [{i} for i in range(len(docs))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and j not in groups[i]
            and 180 * len(left & right) >= 80 * (len(left) + len(right))
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    group_ids = [
        min((docs[member][0] for member in group), key=_doc_id_sort_key)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for (doc_id, _), shingles, group_id in zip(docs, shingle_sets, group_ids)
    ]


def find_near_duplicate_passage_words(docs: list[Document]) -> list[set[int]]:
    """Return the word positions covered by near-duplicate passages in each document.

    A 50-word passage is a near duplicate if its 5-word shingles have a Jaccard similarity of at least
    80% with those of a passage in a document with a smaller ID.
    """
    shingles = [runs(tuple(tokenize_lowercase(text)), 5) for _, text in docs]
    passages = [
        [frozenset(window) for window in runs(doc_shingles, 46)]
        for doc_shingles in shingles
    ]
    results = []
    for (doc_id, _), doc_shingles, doc_passages in zip(
        docs, map(set, shingles), passages
    ):
        source_indices = (
            i
            for i, doc in enumerate(docs)
            if _doc_id_sort_key(doc[0]) < _doc_id_sort_key(doc_id)
            and doc_shingles & set(shingles[i])
        )
        candidates = {
            passage
            for i in source_indices
            for passage in passages[i]
            if passage & doc_shingles
        }
        results.append(
            {
                start + offset
                for start, passage in enumerate(doc_passages)
                if any(
                    100 * len(passage & candidate) >= 80 * len(passage | candidate)
                    for candidate in candidates
                    if passage & candidate
                )
                for offset in range(50)
            }
        )
    return results


def best_fit_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    """Pack items one at a time with best-fit decreasing and return each sequence's remaining capacity, sorted."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return sorted(remaining_capacities)
