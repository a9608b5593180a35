"""Test substring, document and passage deduplication against brute force on skewed corpora with edge cases."""

import numpy as np
import pytest

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.passage_join import similar_passages
from tallyhouse.llm.passages import PassageDedupConfig, remove_near_duplicate_passages
from tallyhouse.llm.spans import rebuild_documents
from tallyhouse.llm.suffixes import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    block,
    replace_random_words,
    make_df,
    make_edge_case_documents,
    generate_prose,
    run_concurrently,
    sort_rows,
)

PASSAGE = generate_prose(1, 60, "bb")
LONG = generate_prose(2, 50_000)
FIFTY_BYTES = "0123456789" * 4 + "abcdefghij"

DUPLICATE_SUBSTRING_DOCS = [
    *make_edge_case_documents(),
    *(
        (i, f"{generate_prose(i, i % 7)} {PASSAGE[i % 5 :]} {generate_prose(-i, 9)}")
        for i in range(100, 160)
    ),
    *enumerate(
        [
            FIFTY_BYTES,
            f"<{FIFTY_BYTES[:49]}",
            FIFTY_BYTES,
            LONG,
            LONG[262_100:262_190] + LONG[-60:],
        ]
    ),
    *enumerate(["x" * 49, "x" * 3000, "é" + "ü" * 30, "ɩ" + "ü" * 30 + "ý!"], 12),
]
# The edited copies fall on both sides of the similarity threshold, and only adjacent documents in the chain match.
NEAR_DUPLICATE_DOCS = [
    *make_edge_case_documents(),
    *(
        (100 + i, replace_random_words(generate_prose(3, 100), i, 1 + i % 4))
        for i in range(120)
    ),
    *(
        (400 - i, " ".join(generate_prose(4, 300).split()[9 * i :][:100]))
        for i in range(20)
    ),
    *(
        (500 + i, generate_prose(5, 40).upper() if i % 2 else generate_prose(5, 40))
        for i in range(90)
    ),
    *((600 + i, f"{PASSAGE} {generate_prose(i, i)}") for i in range(2, 30)),
    *enumerate(
        [
            "a b c d e f g",
            "a b c d e f g h",
            "one two",
            "one\ntwo ",
            "one two one",
            "É",
            "é",
            LONG,
            LONG[900:],
        ]
    ),
]
SHARED_PASSAGE_DOCS = [
    *make_edge_case_documents(),
    *(
        (i, f"{generate_prose(i, 3 * i)}\n{PASSAGE} {generate_prose(-i, 30)}")
        for i in range(12)
    ),
    *(
        (100 + i, f"{generate_prose(i, 20, 'cc')} {generate_prose(i + 50, 90, 'cc')}")
        for i in range(25)
    ),
    *(
        (200 + i, replace_random_words(generate_prose(i + 50, 90, "cc"), i, i % 4))
        for i in range(25)
    ),
    *enumerate(
        [
            "ab cd ef " * 60,
            "AB CD EF " * 40,
            generate_prose(6, 400),
            generate_prose(6, 400),
            " ".join(PASSAGE.split()[:49]),
        ],
        300,
    ),
]
# Every shingle of these passages first occurs in a document that overlaps the passage too little to match.
PARTIAL_OVERLAP_DOCS = [
    (10 * i + j, " ".join(part))
    for i, words in enumerate(generate_prose(seed, 50).split() for seed in range(20))
    for j, part in enumerate(
        [words[:30] + words[:25], words[20:] + words[25:], words, words]
    )
]


def chain(seed: int, num_words: int, edit_positions: list[int]) -> list[str]:
    """Return a text followed by variants that each differ from the previous one by one word."""
    words = generate_prose(seed, num_words).split()
    return [
        " ".join(
            f"new{seed}x{pos}" if pos in edit_positions[:num_edits] else word
            for pos, word in enumerate(words)
        )
        for num_edits in range(len(edit_positions) + 1)
    ]


# Each variant is a near duplicate of its predecessor, but not of the earlier ones that hold most of its MinHash values.
NEAR_DUPLICATE_CHAINS = {
    "short chains": list(
        enumerate(text for seed in range(100) for text in chain(seed, 50, [15, 35]))
    ),
    "long chains": list(
        enumerate(
            text
            for seed in range(12)
            for text in chain(seed, 90, [15, 35, 55, 75, 25, 45, 65])
        )
    ),
    "copied chains": list(
        enumerate(
            text for seed in range(30) for text in chain(seed, 50, [8, 19, 30, 41]) * 3
        )
    ),
}


@pytest.fixture(scope="module")
def results(spark):
    jobs = {
        "one bucket": lambda session: remove_duplicate_substrings(
            make_df(session, DUPLICATE_SUBSTRING_DOCS)
        ),
        "many buckets": lambda session: remove_duplicate_substrings(
            make_df(session, DUPLICATE_SUBSTRING_DOCS), bucket_size=200, waves=3
        ),
        "tiny buckets": lambda session: remove_duplicate_substrings(
            make_df(session, DUPLICATE_SUBSTRING_DOCS[:45]), length=21, bucket_size=16
        ),
        "rewritten": lambda session: rebuild_documents(
            remove_duplicate_substrings(
                make_df(
                    session,
                    DUPLICATE_SUBSTRING_DOCS[:5] + DUPLICATE_SUBSTRING_DOCS[-4:],
                )
            )
        ),
        "groups": lambda session: near_duplicate_groups(
            make_df(session, NEAR_DUPLICATE_DOCS), width=4
        ),
        "survivors": lambda session: drop_near_duplicates(
            make_df(session, NEAR_DUPLICATE_DOCS)
        ),
        "passages": lambda session: remove_near_duplicate_passages(
            make_df(session, SHARED_PASSAGE_DOCS)
        ),
        "patchworks": lambda session: remove_near_duplicate_passages(
            make_df(session, PARTIAL_OVERLAP_DOCS)
        ),
        "long passage": lambda session: remove_near_duplicate_passages(
            make_df(session, [(1, LONG), (2, f"{PASSAGE} {LONG}")])
        ),
        **{
            name: lambda session, name=name: remove_near_duplicate_passages(
                make_df(session, NEAR_DUPLICATE_CHAINS[name])
            )
            for name in NEAR_DUPLICATE_CHAINS
        },
    }
    return run_concurrently(
        spark,
        {
            name: lambda session, job=job: job(session).collect()
            for name, job in jobs.items()
        },
    )


@pytest.mark.parametrize(
    ("name", "docs", "length"),
    [
        ("one bucket", DUPLICATE_SUBSTRING_DOCS, 50),
        ("many buckets", DUPLICATE_SUBSTRING_DOCS, 50),
        ("tiny buckets", DUPLICATE_SUBSTRING_DOCS[:45], 21),
    ],
)
def test_substring_dedup_matches_brute_force_regardless_of_bucketing(
    results, name, docs, length
):
    actual = [
        (row.document.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in results[name].result()
    ]
    assert sort_rows(actual) == sort_rows(brute_force.without_repeats(docs, length))


def test_rebuild_documents_preserves_character_boundaries_and_other_columns(
    spark, results
):
    rows = {row.doc_id: row for row in results["rewritten"].result()}
    assert (rows[15].text, rows[15].n_chars, rows[15].kept) == ("!", 1, "extra")
    assert (rows[9000].text, rows[9002].text, rows[14].text, rows[14].n_chars) == (
        None,
        "",
        DUPLICATE_SUBSTRING_DOCS[-2][1],
        None,
    )
    assert list(rows[15].asDict()) == make_df(spark, []).columns


def test_near_duplicate_groups_match_brute_force(results):
    expected = brute_force.find_near_duplicate_groups(NEAR_DUPLICATE_DOCS, 4)
    assert sort_rows(results["groups"].result()) == sort_rows(expected)
    assert (
        20
        < sum(
            is_canonical
            for doc_id, _, _, is_canonical in expected
            if doc_id in range(100, 220)
        )
        < 100
    )
    assert {(0, 4, 0, True), (1, 5, 0, False), (400, 97, 381, False)} <= set(expected)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(results):
    expected = {
        doc
        for doc, group in zip(
            NEAR_DUPLICATE_DOCS,
            brute_force.find_near_duplicate_groups(NEAR_DUPLICATE_DOCS, 5),
        )
        if group[3]
    }
    deduplicated_rows = results["survivors"].result()
    assert sort_rows((row.doc_id, row.text) for row in deduplicated_rows) == sort_rows(
        expected
    )
    assert {(row.id, row.kept, row["odd.name"]) for row in deduplicated_rows} == {
        ("extra",) * 3
    }


def test_passage_dedup_has_no_false_positives_and_high_recall(results):
    rows = {
        (row.document.doc_id, row.document.text): row
        for row in results["passages"].result()
    }
    actual = [
        {pos for start, end in rows[doc].word_spans for pos in range(start, end)}
        for doc in SHARED_PASSAGE_DOCS
    ]
    expected = brute_force.find_near_duplicate_passage_words(SHARED_PASSAGE_DOCS)
    assert len(results["passages"].result()) == len(SHARED_PASSAGE_DOCS)
    assert all(
        removed_positions <= expected_positions
        and bool(removed_positions) == bool(expected_positions)
        for removed_positions, expected_positions in zip(actual, expected)
    )
    assert sum(map(len, actual)) >= 0.98 * sum(map(len, expected))
    for doc, removed_positions in zip(SHARED_PASSAGE_DOCS, actual):
        remaining_words = [
            word
            for pos, word in enumerate(brute_force.words(doc[1]))
            if pos not in removed_positions
        ]
        assert brute_force.words(rows[doc].kept.decode()) == remaining_words
    assert {
        tuple(row.source_ids)
        for (doc_id, _), row in rows.items()
        if doc_id in range(1, 12)
    } == {(0,)}


def test_removes_exact_duplicate_passage_despite_earlier_partial_overlaps(results):
    modified_docs = {
        row.document.doc_id: (row.source_ids, row.kept)
        for row in results["patchworks"].result()
        if row.spans
    }
    assert modified_docs == {10 * i + 3: ([10 * i + 2], b"") for i in range(20)}


def find_ids_below_minhash_threshold(
    docs: list[tuple[int, str]], config: PassageDedupConfig = PassageDedupConfig()
) -> set[int]:
    """Return the IDs of documents in which no passage shares enough MinHash values with earlier documents.

    ``docs`` must be sorted by ID.
    """
    seen, ids = set(), set()
    for doc_id, text in docs:
        shingle_hashes = config.shingles(block(text))[0][:, None] * (
            mix64(np.arange(config.hashes)) | 1
        )
        signatures = [
            set(enumerate(window.min(axis=0)))
            for window in brute_force.runs(shingle_hashes, config.width)
        ]
        if all(len(signature & seen) < config.votes for signature in signatures):
            ids.add(doc_id)
        seen.update(*signatures)
    return ids


@pytest.mark.parametrize("name", NEAR_DUPLICATE_CHAINS)
def test_removes_near_duplicate_passage_when_earlier_less_similar_doc_shares_minhashes(
    results, name
):
    rows = results[name].result()
    duplicate_positions = brute_force.find_near_duplicate_passage_words(
        NEAR_DUPLICATE_CHAINS[name]
    )
    actual = {
        (row.document.doc_id, pos)
        for row in rows
        for span in row.word_spans
        for pos in range(*span)
    }
    expected = {
        (doc_id, pos)
        for doc_id, positions in enumerate(duplicate_positions)
        for pos in positions
    }
    assert actual <= expected
    assert {
        doc_id for doc_id, _ in expected - actual
    } <= find_ids_below_minhash_threshold(NEAR_DUPLICATE_CHAINS[name])


def test_passage_similarity_join_matches_brute_force_regardless_of_set_size_and_order(
    spark,
):
    rng = np.random.default_rng(0)
    shingle_hashes = [
        mix64(rng.integers(0, 8 + variant % 14, 24)) for variant in range(80)
    ]
    rows = [
        (variant // 2, variant, 5, hashes.tobytes(), [(0, 7), (9, 11)])
        for variant, hashes in enumerate(shingle_hashes)
    ]
    schema = "id long, variant long, start long, shingles binary, settled array<struct<start: long, end: long>>"
    shingle_sets = {
        (variant, start): set(window)
        for variant in range(80)
        for start, window in enumerate(brute_force.runs(shingle_hashes[variant], 12), 5)
    }
    expected = {
        (variant, start, source_variant // 2)
        for (variant, start), passage in shingle_sets.items()
        for (source_variant, _), candidate in shingle_sets.items()
        if source_variant // 2 < variant // 2
        and start not in (5, 6, 9, 10)
        and 5 * len(passage & candidate) >= 4 * len(passage | candidate)
    }

    matches = similar_passages(
        spark.createDataFrame(rows, schema), width=12, percent=80
    )

    earliest_matches = {row[:2]: row for row in sorted(expected, reverse=True)}
    assert sort_rows(
        matches.select("variant", "start", "source_id").collect()
    ) == sort_rows(earliest_matches.values())
    assert 100 < len(earliest_matches) < 700


def test_removes_long_duplicate_passage_as_single_span(results):
    first, second = sorted(
        results["long passage"].result(), key=lambda row: row.document.doc_id
    )
    # The passage starting five words before the copy still shares 41 of 51 shingles with the original's first passage.
    prefix = LONG[:1000]
    assert (
        min(
            brute_force.find_near_duplicate_passage_words(
                [(1, prefix), (2, f"{PASSAGE} {prefix}")]
            )[1]
        )
        == 55
    )
    assert list(map(tuple, second.word_spans)) == [(55, 50_060)]
    assert (first.kept.decode(), second.kept.decode()) == (
        LONG,
        PASSAGE.removesuffix(PASSAGE.split(None, 55)[-1]),
    )
