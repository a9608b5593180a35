"""Tests for batched hash lookups."""

from collections import defaultdict

import numpy as np

from tallyhouse.llm.arrays import from_binary, mix64
from tallyhouse.llm.lots import Lots
from tallyhouse.llm.passages import repeated_passages
from tests.llm.corpora import make_df, generate_prose
from tests.shuffles import count_shuffled_rows


def test_hash_occurrences_are_aggregated_across_batches_and_buckets(spark):
    rng = np.random.default_rng(0)
    boundary_values = [0, -1, 2**63 - 1, -(2**63)]
    hash_arrays = [
        np.append(mix64(rng.integers(0, 400, i % 20)).view(np.int64), boundary_values)
        for i in range(60)
    ]
    rows = [(i // 2 - 5, hashes) for i, hashes in enumerate(hash_arrays)]
    ids_by_hash = defaultdict(list)
    for row_id, hashes in rows:
        for value in hashes.tolist():
            ids_by_hash[value].append(row_id)
    packed = [(99, b""), *((row_id, hashes.tobytes()) for row_id, hashes in rows)]
    batches = Lots.of(
        spark.createDataFrame(packed, "id long, keys binary"), "keys", size=50
    )

    result_df = batches.apply(
        batches.holders(),
        lambda batch, offsets, stats: {
            "key": from_binary(batch["keys"], np.int64)[0],
            **stats,
        },
        "key long, uses long, first long, last long",
    )

    shared_hash_stats = {
        value: (len(ids), min(ids), max(ids))
        for value, ids in ids_by_hash.items()
        if min(ids) < max(ids)
    }
    expected = [
        (value, *shared_hash_stats.get(value, (0, 0, 0)))
        for value, ids in ids_by_hash.items()
        for _ in ids
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert batches.rows.select("lot").distinct().count() > 10


def test_repeated_passages_avoids_shuffling_a_row_per_window_or_shingle(spark):
    # All of these synthetic texts end with the same passage.
    docs_df = make_df(
        spark,
        [
            (i, f"{generate_prose(i, 2000)} {generate_prose(99, 100)}")
            for i in range(10)
        ],
    )
    passages = []
    assert (
        count_shuffled_rows(
            "id", lambda: passages.extend(repeated_passages(docs_df).collect())
        )
        < 1000
    )
    assert sorted((row.id, min(row.source_ids)) for row in passages) == [
        (i, 0) for i in range(1, 10)
    ]
