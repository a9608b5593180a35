"""Tests for quality rules, the quality ranker, toxicity and decontamination. Insults and questions are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.covariance import robust_estimates
from tallyhouse.llm.decontamination import drop_contaminated, flag_contaminated
from tallyhouse.llm.outliers import judge_by_peers
from tallyhouse.llm.ranking import (
    drop_low_quality,
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tests.llm import brute_force
from tests.llm.corpora import (
    make_df,
    generate_corrupted_text,
    make_labels_df,
    make_edge_case_documents,
    generate_prose,
    sort_rows,
)

INSULTS = ("nincompoop", "blockhead", "dimwit", "numskull")
QUESTION = (
    "Alice walks 12 km to the market and buys 5 baskets of plums for $3.50 each. Bob takes 2 baskets from Alice "
    "and carries them 4 km uphill. How many baskets does Alice keep, and how far does Bob carry the rest?"
)
BENCHMARK = [
    *enumerate([QUESTION, "Which river flows past Basel?", None, "", "2 + 2"], 1),
    *[(1, QUESTION), (None, generate_prose(7, 30))],
]


def test_robust_estimates_tolerate_20_percent_outliers_per_group(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    centres = np.repeat(
        [[0, 0], [150, -150], [1000, 50], [1150, -100]],
        [4000, 1000, 4000, 1000],
        axis=0,
    )
    x, y = (centres + rng.multivariate_normal([0, 0], covariance, 10_000)).T
    points_df = spark.createDataFrame(
        pa.table({"group": np.repeat([1, 2], 5000), "x": x, "y": y})
    )
    for row in robust_estimates(points_df, ["x", "y"]).collect():
        whitening = np.reshape(row.whitening, (2, 2))
        assert row.centre == pytest.approx(
            {1: [0, 0], 2: [1000, 50]}[row.group], abs=1.5
        )
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, rel=0.2
        )


def test_outliers_are_detected_per_language_and_source(spark):
    def make_text_with_dollar_signs(seed: int) -> str:
        return generate_prose(seed, 60 + seed % 50).replace(" ", " $")

    docs = [
        *((i, generate_prose(i, 30 + 5 * i), "aa", "blog") for i in range(100)),
        *((i, make_text_with_dollar_signs(i), "aa", "shop") for i in range(100, 160)),
        *((i, generate_corrupted_text(i), "aa", "blog") for i in range(200, 215)),
        *[
            (300, make_text_with_dollar_signs(0), "aa", "blog"),
            (301, generate_corrupted_text(1), "aa", "tiny"),
            (302, generate_prose(0, 90), "aa", "tiny"),
        ],
        *make_edge_case_documents(),
    ]
    rows = judge_by_peers(make_df(spark, docs)).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(
        (doc[0], *brute_force.compute_base_counts(doc[1])) for doc in docs
    )
    assert {row.doc_id for row in rows if row.kept} == {
        *range(160),
        302,
        9100,
        9101,
        None,
    }
    assert {row.doc_id for row in rows if row.base_failed} == {-7, *range(9000, 9009)}


def test_small_peer_groups_fall_back_to_base_rules(spark):
    filler = " ".join(f"w{i}" for i in range(70))
    repeated = " ".join("abcdefghijklmno")
    texts = [
        f"{repeated} {filler} {repeated}",
        f"{repeated} {filler[3:]} {repeated}",
        generate_prose(1, 19),
        generate_prose(1, 20),
    ]
    rows = (
        judge_by_peers(make_df(spark, list(enumerate(texts))))
        .select("doc_id", "kept", "distance")
        .collect()
    )
    assert sort_rows(rows) == [
        (0, True, None),
        (1, False, None),
        (2, False, None),
        (3, True, None),
    ]


@pytest.fixture(scope="module")
def ranked(spark):
    """Return documents (every fourth one corrupted), labels for the first half, and a ranker fitted on them."""
    docs_df = make_df(
        spark,
        [
            (n, generate_prose(n, 20 + n) if n % 4 else generate_corrupted_text(n))
            for n in range(200)
        ]
        + make_edge_case_documents(),
    )
    labels_df = make_labels_df(
        spark,
        [(n, int(n % 4 > 0)) for n in range(100)]
        + [(1, 1), (2, None), (None, 0), (777, 0)],
    )
    return (
        docs_df,
        labels_df,
        fit_ranker(docs_df, preferences_from_labels(docs_df, labels_df)),
    )


def test_ranker_separates_held_out_corrupted_text_from_prose(ranked):
    docs_df, labels_df, ranker = ranked
    scored = score_quality(docs_df, ranker, labels_df, pass_mark=0.7).collect()
    assert len(scored) == docs_df.count() and all(0 <= row.score <= 1 for row in scored)
    assert {
        row.doc_id for row in scored if row.score < 0.7 and row.doc_id in range(200)
    } == set(range(0, 200, 4))
    filtered_df = drop_low_quality(docs_df, ranker, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        [row.doc_id] for row in scored if row.score >= 0.7
    )


def test_quantile_filter_drops_requested_fraction_without_splitting_ties(ranked):
    docs_df, _, ranker = ranked
    assert (
        drop_low_quality(
            docs_df.filter("doc_id BETWEEN 0 AND 199"), ranker, reject=0.25
        ).count()
        == 150
    )
    assert (
        drop_low_quality(
            docs_df.withColumn("text", F.lit("same")), ranker, reject=0.5
        ).count()
        == docs_df.count()
    )


def test_ranker_learns_arbitrary_pairwise_preferences(spark):
    docs_df = make_df(spark, [(i, generate_prose(i, 2**i)) for i in range(10)])
    prefer_shorter_df = spark.range(11).selectExpr(
        "id AS winner_id", "id + 1 AS loser_id"
    )
    scored_df = score_quality(
        docs_df, fit_ranker(docs_df, prefer_shorter_df), reject=0.5
    ).orderBy(F.desc("strength"))
    assert [row.doc_id for row in scored_df.collect()] == list(range(10))


def test_single_class_labels_flag_nothing_as_low_quality_or_toxic(spark, ranked):
    docs_df = ranked[0]
    negative_labels_df = make_labels_df(spark, [(i, 0) for i in range(1, 4)])
    positive_labels_df = negative_labels_df.withColumn("label", F.lit(1))
    assert (
        drop_low_quality(
            docs_df,
            fit_ranker(docs_df, preferences_from_labels(docs_df, positive_labels_df)),
            positive_labels_df,
        ).count()
        == docs_df.count()
    )
    assert (
        score_toxicity(docs_df, train_toxicity(docs_df, negative_labels_df))
        .agg(F.max("score"))
        .first()[0]
        < 0.1
    )


def make_text_with_insults(seed: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, 20 + seed % 90).split(" ")
    for _ in range(1 + seed % 3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_detects_plain_and_obfuscated_insults_in_held_out_texts(spark):
    docs = [
        (i, generate_prose(i, 20 + i % 90) if i % 5 else make_text_with_insults(i))
        for i in range(500)
    ]
    obfuscated_insults = [
        "N.i.n.c.o.m.p.o.o.p",
        "b l o c k h e a d",
        "dim-w*it",
        "nincommpoop",
        "blockhxead",
        "numskulls",
    ]
    docs += [
        (1000 + i, make_text_with_insults(3 * i + 2, [word]))
        for i, word in enumerate(obfuscated_insults)
    ]
    docs += [
        (2000, generate_prose(0, 8000)),
        (2001, f"{generate_prose(0, 8000)} {'Be off, you dimwit and blockhead! ' * 3}"),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(350)] + [
        (7, 1),
        (351, None),
        (None, 1),
    ]
    corpus_df = make_df(spark, docs + make_edge_case_documents())

    scored = score_toxicity(
        corpus_df, train_toxicity(corpus_df, make_labels_df(spark, labels))
    ).collect()

    assert len(scored) == corpus_df.count() and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.score >= 0.3} == {
        *range(0, 500, 5),
        *range(1000, 1006),
        2001,
    }


def test_modified_benchmark_items_match_only_with_consistent_substitutions(spark):
    def make_question_variant(**replacements: str) -> str:
        text = (
            QUESTION.replace("12", "seven")
            .replace("$3.50", "€1,200")
            .replace(" 5 ", " 41 ")
        )
        for old, new in replacements.items():
            text = text.replace(old, new)
        return text

    contaminated_docs = {
        1: f"{generate_prose(1, 40)}\n{QUESTION} {generate_prose(2, 40)}",
        2: QUESTION.upper().replace(" ", "\n"),
        3: f"{generate_prose(3, 60_000)} {' '.join(QUESTION.split()[3:18])}",
        4: make_question_variant(Alice="Zoë", Bob="Ahmed", km="miles"),
        5: "Which river flows past Vienna?",
        6: generate_prose(7, 30),
        7: f"Homework: {QUESTION}",
    }
    clean_docs = {
        10: make_question_variant(Alice="Zoë", Bob="Zoë"),
        11: make_question_variant(Alice="Zoë", Bob="Ahmed").replace(
            "from Zoë", "from Carol"
        ),
        12: " ".join(QUESTION.split()[:11]),
        13: "Which river flows past the mill? 2 + 2 = 4",
    }
    docs_df = make_df(
        spark,
        [*contaminated_docs.items(), *clean_docs.items(), *make_edge_case_documents()],
    )
    benchmark_df = make_df(spark, BENCHMARK, "benchmark")

    flagged = flag_contaminated(docs_df, benchmark_df).collect()

    matches = {row.doc_id: match for row in flagged for match in row.matches}
    assert len(flagged) == docs_df.count() and sum(
        row.contaminated for row in flagged
    ) == len(contaminated_docs)
    assert {
        doc_id: (match.item_id, match.changed) for doc_id, match in matches.items()
    } == {
        **dict.fromkeys([1, 2, 3, 7], (1, False)),
        **{4: (1, True), 5: (2, True), 6: (None, False)},
    }
    assert {
        contaminated_docs[doc_id][matches[doc_id].start : matches[doc_id].end]
        for doc_id in (1, 7)
    } == {QUESTION[:-1]}
    assert matches[4].tokens == matches[4].item_tokens
    decontaminated = drop_contaminated(docs_df, benchmark_df).collect()
    assert sort_rows(decontaminated) == sort_rows(
        row for row in docs_df.collect() if row.doc_id not in contaminated_docs
    )


def test_detects_verbatim_copies_of_mostly_numeric_items(spark):
    # These questions are synthetic test data.
    items = {
        1: "What is the median of 3, 8, 12, 15, 21, 22, 30, 41, 57?",
        2: "What is 15% of 240?",
        3: "Miles run: Alice 12, Bob 7, Carol 31, Dave 4",
    }
    contaminated_docs = [
        (
            item_id,
            f"{generate_prose(item_id, 30)} 5. {item} {generate_prose(-item_id, 30)}",
        )
        for item_id, item in items.items()
    ]
    contaminated_docs += [
        (10 + item_id, item.upper()) for item_id, item in items.items()
    ]
    clean_docs = [
        (20, "What is 20% of 310?"),
        (21, " ".join(map(str, range(60)))),
        (22, "3, 8, 12, 15, 21, 22, 30, 41, 57"),
    ]
    docs_df = make_df(spark, contaminated_docs + clean_docs)
    benchmark_df = make_df(spark, list(items.items()), "benchmark")

    flagged = flag_contaminated(docs_df, benchmark_df).filter("contaminated").collect()

    full_matches = {
        1: [(1, 14, 14, False)],
        2: [(2, 6, 6, False)],
        3: [(3, 10, 10, False)],
    }
    assert {row.doc_id: [match[:4] for match in row.matches] for row in flagged} == {
        n: full_matches[n % 10] for n, _ in contaminated_docs
    }
    assert {
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    } == {20, 21, 22}


def test_periodic_items_and_texts_match_without_quadratic_blowup(spark):
    def repeat_template(count: int, sender: str, recipient: str) -> str:
        return " ".join(
            f"then {sender} hands {recipient} all {i} plums" for i in range(count)
        )

    repeated_text = "ho hum " * 30_000
    templated_text = repeat_template(10_000, "Zoë", "Ahmed")
    docs_df = make_df(
        spark,
        [
            (1, repeated_text),
            (2, templated_text),
            (3, repeat_template(10_000, "Zoë", "Zoë")),
            (4, "hum " * 1000),
        ],
    )
    benchmark_df = make_df(
        spark,
        [(1, "ho hum " * 3000), (2, repeat_template(1000, "Alice", "Bob"))],
        "benchmark",
    )

    flagged = flag_contaminated(docs_df, benchmark_df).collect()

    assert {row.doc_id: [tuple(match) for match in row.matches] for row in flagged} == {
        1: [(1, 6000, 6000, False, 0, len(repeated_text) - 1)],
        2: [(2, 7000, 7000, True, 0, len(templated_text))],
        3: [],
        4: [],
    }
