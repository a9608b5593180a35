"""Test language identification and the language model on held-out texts."""

import math
import random

import pytest

from tallyhouse.llm.language import identify_languages, train_language_profiles
from tallyhouse.llm.language_model import score_texts, train_language_model
from tests.llm import brute_force
from tests.llm.corpora import (
    SYLLABLES,
    make_df,
    make_edge_case_documents,
    generate_prose,
    sort_rows,
)

LANGUAGES = list(SYLLABLES)
TRAINING = [
    (i, generate_prose(i, 150, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(90)
]
HELD_OUT = [
    (i, generate_prose(i, 8 + i % 40, LANGUAGES[i % 3])) for i in range(300, 360)
]


def test_identifies_held_out_texts_and_marks_texts_without_letters_undetermined(spark):
    invalid_docs = [(100, "1234", "digits"), (101, None, "none"), (102, "unlabelled")]
    profiles = train_language_profiles(make_df(spark, TRAINING + invalid_docs))
    uppercase_doc = (400, generate_prose(0, 20, "cc").upper())
    mixed_language_doc = (
        401,
        f"{generate_prose(1, 2000)} {generate_prose(1, 150_000, 'bb')}",
    )
    docs = [*HELD_OUT, uppercase_doc, mixed_language_doc, *make_edge_case_documents()]

    rows = identify_languages(
        make_df(spark, docs).drop("lang", "source"), profiles
    ).collect()

    predictions = {row.doc_id: row.lang_pred for row in rows}
    assert (
        profiles.languages == LANGUAGES
        and len(rows) == len(docs)
        and all(0 <= row.score <= 1 for row in rows)
    )
    assert [
        predictions[doc_id] for doc_id in (*range(300, 360), 400, 401)
    ] == LANGUAGES * 20 + ["cc", "bb"]
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(doc_id, 0) for doc_id in (9000, 9001, 9002, 9003, 9006)}


def test_ties_resolve_to_first_language_and_empty_profiles_to_undetermined(spark):
    docs_df = make_df(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    tied = identify_languages(docs_df, train_language_profiles(docs_df)).collect()
    assert sort_rows(tied) == [
        (1, "xx", pytest.approx(1, abs=1e-5)),
        (2, "xx", pytest.approx(1, abs=1e-5)),
    ]
    untrained = identify_languages(
        docs_df, train_language_profiles(docs_df.limit(0))
    ).collect()
    assert sort_rows(untrained) == [(1, "und", 0), (2, "und", 0)]
    with pytest.raises(ValueError, match="more than 1 distinct"):
        train_language_profiles(docs_df, max_languages=1)


def test_counts_are_exact_and_scores_do_not_depend_on_which_tokens_are_joined(spark):
    training_docs = TRAINING + make_edge_case_documents()
    docs = [*HELD_OUT, (400, generate_prose(0, 30_000)), *make_edge_case_documents()]
    unigram_scores = brute_force.compute_unigram_scores(
        [doc[1] for doc in training_docs], [text for _, text in docs]
    )
    models = [
        train_language_model(
            make_df(spark, training_docs),
            iterations=1,
            own_symbols=10,
            max_frequent=limit,
        )
        for limit in (2**21, 500)
    ]
    all_frequent, mostly_joined = (
        sort_rows(score_texts(make_df(spark, docs), model).collect())
        for model in models
    )

    assert (
        len(models[1].lexicon.tokens)
        < 500
        < len(models[0].lexicon.tokens)
        == models[0].distinct
    )
    expected_rows = sort_rows(
        (doc_id, *row) for (doc_id, _), row in zip(docs, unigram_scores)
    )
    for (_, *actual), (_, *actual_joined), (_, *expected) in zip(
        all_frequent, mostly_joined, expected_rows, strict=True
    ):
        assert (
            actual[:3] == pytest.approx(expected, rel=1e-9)
            and actual == pytest.approx(actual_joined)
            and math.isfinite(actual[3])
        )


def test_baum_welch_learns_word_order_and_outperforms_unigram_model(spark):
    mixed_words = (
        f"{generate_prose(1, 100, 'aa')} {generate_prose(1, 100, 'cc')}".split()
    )
    docs_df = make_df(
        spark,
        [
            *HELD_OUT,
            (1, " ".join(mixed_words)),
            (2, " ".join(random.Random(0).sample(mixed_words, len(mixed_words)))),
        ],
    )
    models = (
        train_language_model(make_df(spark, TRAINING), iterations=iterations)
        for iterations in (0, 8)
    )
    untrained, trained = (
        score_texts(docs_df, model).orderBy("doc_id").collect() for model in models
    )
    in_order, shuffled, *held_out = trained
    assert sum(row.score for row in trained) > sum(row.score for row in untrained)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert (
        in_order.base_score == pytest.approx(shuffled.base_score)
        and in_order.score > shuffled.score + 20
    )
