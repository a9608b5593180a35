"""Round-trip tests for tokenization and sequence packing, using the tokenizer's own IDs as the reference."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.packing import assemble_sequences, pack_pieces
from tallyhouse.llm.queries import default_tokenizer_file
from tallyhouse.llm.tokens import ID_TYPE, token_pieces
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    generate_prose,
    sort_rows,
)

FRAGMENTS = [*"   \n\t\u00a0\u3000\x1céя'!😀", "the", "'s", "12", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_output_for_full_text(spark, name):
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = [(i, "".join(rng.choices(FRAGMENTS, k=i % 14))) for i in range(3000)]
    docs += [
        *make_edge_case_documents(),
        (5000, generate_prose(0, 50_000)),
        (5001, " " * 5000),
    ]
    encode = Tokenizer.from_file(path).encode

    pieces = token_pieces(
        make_df(spark, docs), path, end_id=2, max_length=10**6
    ).collect()

    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in docs
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in pieces
    ) == sort_rows(expected)


def test_sequences_match_best_fit_and_contain_each_piece_once(spark):
    docs = [(i, generate_prose(i, i)) for i in range(80)]
    docs += [(100, " a" * 63), (101, " a" * 64), *make_edge_case_documents()]
    packed_df = pack_pieces(
        token_pieces(make_df(spark, docs), default_tokenizer_file(), 2, 64), 64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    splits = sort_rows(row[:4] for row in pieces if row.doc_id in (100, 101, 9000))
    assert splits == [(100, 0, 0, 64), (101, 0, 0, 1), (101, 1, 1, 64), (9000, 0, 0, 1)]
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        doc_id for doc_id, _ in docs
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length] == row.ids
        for row in pieces
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    remaining_capacities = sorted(64 - sum(row.lengths) for row in sequences.values())
    assert remaining_capacities == brute_force.best_fit_remaining_capacities(
        [row.length for row in pieces], 64
    )


def test_packing_raises_on_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.range(6).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 4
        )
