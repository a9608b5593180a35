"""Turning documents into pieces of token ids that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    blocks,
    lengths_to_offsets,
    from_binary,
    from_lists,
    parent_indices,
    concat_ranges,
    to_binary,
    to_lists,
)
from tallyhouse.llm.texts import BLOCK_BYTES, Columns, map_batches

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
ID_TYPE = np.dtype("<u4")

# The more text shares one list of distinct words, the fewer words are encoded again.
_SHARED_BYTES = 40 * 2**20


class _Encoder:
    """Gives the ids of a ``tokenizers`` definition, without added special tokens, truncation or padding."""

    def __init__(self, definition: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        self._tokenizer = Tokenizer.from_str(definition)
        if by_word:
            # Distinct words gain little from the model's cache, and a worker never gets its memory back.
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary writes each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For one block of the texts after another: its rows, their ids and the bounds of each row's ids."""
        parts = list(blocks(pc.binary_length(texts).to_numpy(), BLOCK_BYTES))
        if not self._by_word:
            for part in parts:
                yield part, *self._ids(texts[part].to_pylist())
            return

        chunks, text_bounds = zip(*(_split_words(texts[part]) for part in parts))
        words = pc.dictionary_encode(pa.chunked_array(chunks)).combine_chunks()
        ids_of_word = self._encode_words(words.dictionary)
        first = 0
        for part, bounds in zip(parts, text_bounds):
            ids, word_bounds = from_lists(
                ids_of_word.take(words.indices[first : first + bounds[-1]])
            )
            first += bounds[-1]
            yield part, ids.to_numpy(), word_bounds[bounds]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids, bounds = from_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )
        return ids.to_numpy(), bounds

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word. Words share a call where they would be cut apart again anyway."""
        data, bounds = from_binary(words)
        separate = ~np.isin(
            bounds, _word_boundaries(data, bounds[[0, -1]]), kind="table"
        )
        separate[::32] = separate[-1] = True
        phrases = to_binary(data, bounds[separate]).cast(pa.string())
        found = [
            self._ids(phrases[part].to_pylist())[0]
            for part in blocks(np.diff(bounds[separate]), 2**14)
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *found])
        return to_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of the texts, each with the space before it, and the bounds of each text's words."""
    data, bounds = from_binary(texts)
    cuts = _word_boundaries(data, bounds)
    return to_binary(data, cuts), np.searchsorted(cuts, bounds)


def _word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The given bounds, and each space beside a printable ASCII character. No token reaches across these."""
    printable = data - ord("!") <= ord("~") - ord("!")
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:] = printable
    # What follows a space counts only if it belongs to the same text.
    printable[bounds[bounds < len(data)]] = False
    is_cut[:-2] |= printable[1:]
    is_cut[:-1] &= data == ord(" ")
    is_cut[bounds] = True
    return np.flatnonzero(is_cut)


def _splits_at_spaces(definition: dict) -> bool:
    """Whether this is a byte-level tokenizer that encodes a word alike wherever it stands."""
    splitter = definition["pre_tokenizer"] or {}
    return (
        definition["model"].get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not definition["normalizer"]
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not token["lstrip"]
            and not token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Each document's ids followed by ``end_id``, as ``PIECES`` of at most ``max_length``.

    ``ids`` holds little-endian unsigned 32-bit numbers, and ``start`` counts the document's ids before them.
    Only a longer document is cut, and its first piece is the short one. A null or empty text is just
    ``end_id``, and a repeated row gives its pieces again. ``tokenizer_file`` is read here and sent along with
    the tasks, so executors need no copy of it.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    by_word = _splits_at_spaces(json.loads(definition))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(definition, by_word)
            for shared in blocks(
                pc.binary_length(batch["text"]).to_numpy(), _SHARED_BYTES
            ):
                for part, ids, bounds in encoder.encode(batch["text"][shared]):
                    ended = np.insert(ids, bounds[1:], end_id).astype(
                        ID_TYPE, copy=False
                    )
                    yield _split_into_pieces(
                        batch["doc_id"][shared][part],
                        ended,
                        np.diff(bounds) + 1,
                        max_length,
                    )

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), text.alias("text")),
        cut,
        PIECE_SCHEMA,
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> Columns:
    counts = -(-lengths // max_length)
    document = parent_indices(lengths_to_offsets(counts))
    piece = concat_ranges(0, counts)
    ends = lengths[document] - (counts[document] - 1 - piece) * max_length
    starts = np.maximum(ends - max_length, 0)
    return {
        "doc_id": doc_ids.take(document),
        "piece": piece,
        "start": starts,
        "length": ends - starts,
        "ids": to_binary(ids, lengths_to_offsets(ends - starts)),
    }
