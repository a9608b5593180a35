"""The array algorithms that run inside tasks, against plain Python."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import hyperminhash
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    merge_intervals,
    mix64,
    span_hashes,
)
from tallyhouse.llm.compact_windows import compact_windows, passage_overlaps
from tallyhouse.llm.covariance import chi_square_quantile
from tallyhouse.llm.hmm import Hmm
from tallyhouse.llm.language import trigram_vectors
from tallyhouse.llm.multikey import multikey_quicksort
from tallyhouse.llm.near_duplicates import shingle_sets
from tallyhouse.llm.packing import best_fit_decreasing
from tallyhouse.llm.statistics import text_counts
from tallyhouse.llm.string_kernel import SubsequenceKernel, split_sentences
from tallyhouse.llm.templates import tokenize_texts
from tallyhouse.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpora import block

examples = settings(deadline=None, derandomize=True, database=None)
fragment_strategy = st.sampled_from(
    [
        "a ",
        "a ",
        "A ",
        "b\n",
        "longer-than-eight ",
        "é#",
        "\t",
        "\r\n",
        " ",
        "\x00",
        "😀.",
    ]
)
texts_strategy = st.lists(
    st.none() | st.lists(fragment_strategy, max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


@examples
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"abcdefgh"]), max_size=4).map(b"".join),
        min_size=1,
    )
)
def test_spans_hash_alike_exactly_when_they_are_equal(strings):
    bounds = lengths_to_offsets(np.array([len(string) for string in strings]))
    hashes = span_hashes(
        np.frombuffer(b"".join(strings), np.uint8), bounds[:-1], bounds[1:]
    ).tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


@examples
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_intervals_are_united_within_their_groups(intervals):
    groups, starts, lengths = np.array(intervals, np.int64).reshape(-1, 3).T
    covered = [set(), set(), set()]
    for group, start, length in intervals:
        covered[group].update(range(start, start + length))
    expected = [
        (group, *span)
        for group, places in enumerate(covered)
        for span in brute_force.spans(places)
    ]
    assert list(zip(*merge_intervals(groups, starts, starts + lengths))) == expected


def test_bytes_that_are_not_utf8_stay_within_their_text():
    points, bounds = Texts.of(
        pa.array([b"a\xe6\x97", b"\x80\n\xc3\xa9", None])
    ).code_points()
    assert ["".join(map(chr, text)) for text in np.split(points, bounds[1:-1])] == [
        "a�\n",
        "�\né\n",
        "\n",
    ]


@examples
@given(texts_strategy)
def test_counts_and_shingle_sets_of_any_texts(texts):
    counts = text_counts(block(*texts))
    assert list(zip(*list(counts.values())[:5])) == [
        brute_force.compute_base_counts(text) for text in texts
    ]
    assert list(np.diff(shingle_sets(block(*texts), 4)[1])) == [
        len(brute_force.shingle_set(text, 4)) for text in texts
    ]


@examples
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**64 - 1])] * 3), max_size=60))
def test_multikey_quicksort_gives_ranks_and_common_prefixes(rows):
    ranks, common = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    ordered = sorted(rows)
    assert list(ranks) == [ordered.index(row) for row in rows]
    assert list(common[1:]) == [
        max(n for n in range(4) if a[:n] == b[:n]) for a, b in zip(ordered, ordered[1:])
    ]


@examples
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_compact_windows_hold_each_long_passage_once_under_its_min_hash(texts, width):
    values = np.array(sum(texts, []), np.int64)
    bounds = lengths_to_offsets(np.array([len(text) for text in texts]))
    for left, centre, right in compact_windows(mix64(values), bounds, width, hashes=2):
        passages, least = [], {}
        for low, middle, high in zip(left, centre, right):
            for start, end in product(
                range(low, middle + 1), range(middle + 1, high + 1)
            ):
                assert (
                    least.setdefault(frozenset(values[start:end]), values[middle])
                    == values[middle]
                )
                passages += [(start, end)] * bool(end - start >= width)
        within = (
            pair
            for low, high in zip(bounds, bounds[1:])
            for pair in combinations(range(low, high + 1), 2)
        )
        assert sorted(passages) == [
            (start, end) for start, end in within if end - start >= width
        ]


@examples
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 3, 2**32 - 1])] * 2),
        min_size=6,
        max_size=30,
    ),
    st.integers(1, 6),
)
def test_overlaps_of_all_aligned_passages_are_those_of_their_sets(pairs, width):
    ours, theirs = np.array(pairs, np.uint32).T
    sets = zip(
        map(set, brute_force.runs(ours, width)),
        map(set, brute_force.runs(theirs, width)),
    )
    expected = [(len(one & other), len(one | other)) for one, other in sets]
    assert (
        list(zip(*passage_overlaps(ours, theirs, width)))[: len(expected)] == expected
    )


def make_sketch_pairs(size: int, shift: int, trials: int) -> list[np.ndarray]:
    """Sketches of pairs of sets of one size, which have all but ``shift`` members in common."""
    members = np.arange(size) + 10**7 * np.arange(trials)[:, None]
    bounds = size * np.arange(trials + 1)
    return [
        hyperminhash.sketch(np.sort(mix64(side), axis=1).ravel(), bounds)
        for side in (members, members + shift)
    ]


@pytest.mark.parametrize("size", [9, 90, 900, 9000])
def test_sets_at_the_threshold_are_estimated_fairly_and_share_a_band(size):
    ours, theirs = make_sketch_pairs(size, size // 9, 300)
    estimates, _ = hyperminhash.estimate_jaccard(
        ours, theirs, np.full(300, size), np.full(300, size)
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.006) and estimates.std() < 0.03
    rows = hyperminhash.rows_per_band(0.8, 1e-5)
    agreeing = hyperminhash.band_keys(ours, rows) == hyperminhash.band_keys(
        theirs, rows
    )
    assert agreeing.any(axis=1).all() and agreeing.mean() == pytest.approx(
        0.8**rows, abs=0.02
    )


def test_the_collision_correction_removes_the_similarity_of_disjoint_sets():
    ours, theirs = make_sketch_pairs(1000, 1000, 3000)
    estimates, _ = hyperminhash.estimate_jaccard(
        ours, theirs, np.full(3000, 1000), np.full(3000, 1000)
    )
    assert abs(estimates.mean()) < ((ours == theirs) & (ours > 0)).mean() / 4


def test_the_recursions_equal_a_sum_over_all_state_paths():
    hmm = Hmm.from_counts(np.random.default_rng(1).random((3, 8)))
    sequences = [[2, 0], [1, 3, 3, 0, 2], [3]]
    start, transitions, emissions = hmm.parts()
    likelihoods = []
    expected = np.zeros(hmm.table.shape)
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        of_paths = start[paths[:, 0], 0] * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        chances = of_paths * emissions[paths, symbols].prod(axis=1)
        likelihoods.append(math.log10(chances.sum()))
        for cells in (
            (paths[:, :1], 0),
            (paths[:, :-1], 1 + paths[:, 1:]),
            (paths, 4 + np.array(symbols)),
        ):
            np.add.at(expected, cells, (chances / chances.sum())[:, None])
    packed = np.array(sum(sequences, [])), np.array([0, 2, 7]), np.array([2, 5, 1])
    assert hmm.log_likelihoods(*packed) == pytest.approx(likelihoods)
    assert hmm.expected_counts(*packed) == pytest.approx(expected)


@examples
@given(st.lists(st.integers(1, 16), max_size=60))
def test_packing_a_histogram_equals_packing_piece_by_piece(lengths):
    filled, rank = Counter(), 0
    for step in best_fit_decreasing(Counter(lengths), 16):
        assert step.first_rank == rank
        for number in range((rank := step.end_rank) - step.first_rank):
            sequence = step.first_sequence + number // step.each
            assert (
                filled[sequence] == step.first_offset + number % step.each * step.length
            )
            filled[sequence] += step.length
    assert sorted(
        16 - filled[number] for number in range(len(filled))
    ) == brute_force.best_fit_remaining_capacities(lengths, 16)


def test_the_plan_for_a_trillion_pieces_is_short():
    counts = np.random.default_rng(0).integers(1, 2 * 10**9, 1024).tolist()
    plan = list(best_fit_decreasing(dict(enumerate(counts, 1)), 1024))
    assert plan[-1].end_rank == sum(counts) and len(plan) < 5 * 1024


def test_the_string_kernel_equals_its_definition():
    def weights(word: bytes) -> Counter:
        marked, found = b"<" + word + b">", Counter()
        for picks in combinations(range(len(marked)), 3):
            if (skipped := picks[2] - picks[0] - 2) <= 3:
                found[bytes(marked[pick] for pick in picks)] += 0.7**skipped
        return Counter(
            {key: weight / math.hypot(*found.values()) for key, weight in found.items()}
        )

    words = [
        b"a",
        b"fool",
        b"fooool",
        b"banana",
        b"aaaaaaaa",
        b"abcdefghijklmnopqrstuvwx",
        b"\xe9t\xe9",
        b"ananas",
    ]
    expected = [
        [
            sum(weights(a)[key] * value for key, value in weights(b).items()) ** 3
            for b in words
        ]
        for a in words
    ]
    assert SubsequenceKernel().matrix(
        pa.array(words), pa.array(words)
    ) == pytest.approx(np.array(expected), abs=1e-5)


def extract_sentences(*texts: str | None) -> list[list[list[bytes]]]:
    found = split_sentences(block(*texts))
    sentences = [
        found.words[low:high].to_pylist()
        for low, high in zip(found.word_bounds, found.word_bounds[1:])
    ]
    return [sentences[low:high] for low, high in zip(found.bounds, found.bounds[1:])]


def test_sentences_see_through_spelling_tricks():
    text, marks = extract_sentences("You F.o.o.l! So so, a b\nf o o l", "?!")
    assert (text, marks) == ([[b"you", b"fool"], [b"so", b"a", b"b"], [b"fool"]], [])


@examples
@given(texts_strategy)
def test_a_text_is_read_alike_whatever_shares_its_block(texts):
    assert extract_sentences(*texts) == [extract_sentences(text)[0] for text in texts]
    together = tokenize_texts(block(*texts))
    alone = [tokenize_texts(block(text)) for text in texts]
    for name in ("values", "kinds", "starts", "ends"):
        assert list(getattr(together, name)) == [
            value for tokens in alone for value in getattr(tokens, name)
        ]


def test_tokens_are_typed():
    text = "If Zoë pays $1,250.50 for two metres, the second 5kg COSTS 漢字."
    tokens = tokenize_texts(block(text))
    typed = [
        text[start:end] + " #@~"[kind]
        for start, end, kind in zip(tokens.starts, tokens.ends, tokens.kinds)
    ]
    assert (
        "".join(typed)
        == "If Zoë@pays $~1,250.50#for two#metres~the second 5#kg~COSTS 漢 字 "
    )


def test_binding_multiplies_letter_vectors_and_tells_their_order():
    packed = [
        ord(a) << 42 | ord(b) << 21 | ord(c)
        for a, b, c in ("abc", "abd", "xyc", "xyd", "cba")
    ]
    abc, abd, xyc, xyd, cba = trigram_vectors(np.array(packed), 2048)
    assert (abc * abd == xyc * xyd).all() and set(abc) == {-1, 1}
    assert abs(abc @ cba) < 200 and abs(abc @ abd) < 200


@pytest.mark.parametrize(
    ("share", "degrees", "quantile"),
    [(0.975, 7, 16.013), (0.5, 2, 1.386), (0.999, 1, 10.828)],
)
def test_chi_square_quantiles_match_the_tables(share, degrees, quantile):
    assert chi_square_quantile(share, degrees) == pytest.approx(quantile, abs=1e-3)
