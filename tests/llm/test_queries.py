"""End-to-end tests for each query and the full pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.tokens import ID_TYPE
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    generate_corrupted_text,
    make_edge_case_documents,
    generate_prose,
    run_concurrently,
    sort_rows,
    write_data_dir,
)

DIGEST_SCHEMA = (
    "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
)
PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    "language_id": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "substring_dedup": DIGEST_SCHEMA,
    "quality_rules": "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "language_model_scores": "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    "suffix_array_dedup": DIGEST_SCHEMA,
    "best_fit_packing": "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
    "offset:bigint",
    "toxicity": PREDICTION_SCHEMA,
    "quality_classifier": PREDICTION_SCHEMA,
    "benchmark_decontamination": "doc_id:bigint,contaminated:boolean",
    "minhash_near_dedup": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
}


@pytest.fixture(scope="module")
def results(spark, data_dirs, tmp_path_factory):
    """Run each query on each dataset and return futures for the output schema and rows."""
    edge_case_labels = [
        (9000, 0, 1),
        (9002, 1, 0),
        (9004, 0, 1),
        (9100, 1, 0),
        (9100, 1, 0),
        (9101,),
        (None, 1, 1),
    ]
    input_dirs = {
        "sample": data_dirs["sf0.01"],
        "odd": write_data_dir(
            tmp_path_factory.mktemp("odd"),
            documents=make_edge_case_documents(),
            labels=edge_case_labels,
        ),
        "null": write_data_dir(
            tmp_path_factory.mktemp("null"),
            documents=[(1,), ()],
            labels=[(1, 1, 1)],
            benchmark=[()],
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }

    def run_query(name: str, dataset: str, session) -> tuple[str, pd.DataFrame]:
        result_df = getattr(queries, name)(session, input_dirs[dataset])
        return result_df.schema.simpleString(), result_df.toArrow().to_pandas()

    return run_concurrently(
        spark,
        {
            (name, dataset): partial(run_query, name, dataset)
            for dataset in input_dirs
            for name in EXPECTED_SCHEMAS
        },
    )


@pytest.fixture(scope="module")
def sample(results, data_dirs):
    """Return a function that joins a query's output on the sample data with the documents and labels."""
    documents, labels = (
        pd.read_parquet(f"{data_dirs['sf0.01']}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return (
        lambda name: results[name, "sample"]
        .result()[1]
        .merge(documents)
        .merge(labels, how="left")
    )


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
@pytest.mark.parametrize(
    ("data", "size"),
    [
        ("sample", 1000),
        ("odd", len(make_edge_case_documents())),
        ("null", 2),
        ("empty", 0),
    ],
)
def test_query_returns_expected_schema_and_a_complete_row_per_document(
    results, name, data, size
):
    schema, pdf = results[name, data].result()
    assert schema.startswith(f"struct<{EXPECTED_SCHEMAS[name]}")
    assert len(pdf[pdf.piece == 0] if "piece" in pdf else pdf) == size
    assert (
        pdf.drop(columns=["doc_id", "component_id", "distance"], errors="ignore")
        .notna()
        .all(axis=None)
    )


@pytest.mark.parametrize(
    ("name", "folds", "fold"),
    [
        ("language_id", 3, 1),
        ("language_model_scores", 7, 2),
        ("toxicity", 4, 2),
        ("quality_classifier", 4, 2),
    ],
)
def test_holdout_split_uses_doc_id_hash(sample, name, folds, fold):
    pdf = sample(name)
    assert list(pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in pdf.doc_id
    ]


@pytest.mark.parametrize(
    ("name", "found", "truth", "accuracy"),
    [
        ("language_id", "lang_pred", "lang", 0.99),
        ("toxicity", "predicted", "toxic", 0.95),
        ("quality_classifier", "predicted", "quality", 0.98),
    ],
)
def test_held_out_accuracy(sample, name, found, truth, accuracy):
    pdf = sample(name).query("held_out").dropna(subset=truth)
    assert (pdf[found] == pdf[truth]).mean() >= accuracy


def test_quality_rules_agree_with_unseen_labels(sample):
    pdf = sample("quality_rules").query("not base_failed").dropna(subset="quality")
    assert (pdf.kept == pdf.quality).mean() >= 0.99


def test_unigram_baseline_matches_brute_force_and_model_outperforms_it(sample):
    pdf = sample("language_model_scores")
    expected = brute_force.compute_unigram_scores(
        list(pdf.text[~pdf.held_out]), list(pdf.text)
    )
    assert pdf[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        np.array(expected), rel=1e-9
    )
    assert set(pdf.train_tokens) == {pdf.n_tokens[~pdf.held_out].sum()}
    assert pdf.score[pdf.held_out].sum() > 0.95 * pdf.base_score[pdf.held_out].sum()


def test_suffix_array_dedup_digests_match_brute_force(sample):
    pdf = sample("suffix_array_dedup")
    expected = [
        (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for _, spans, deduplicated in brute_force.without_repeats(
            list(zip(pdf.doc_id, pdf.text))
        )
    ]
    assert list(zip(pdf.n_removed, pdf.n_spans, pdf.kept_sha256)) == expected


def test_near_duplicate_groups_match_brute_force(sample):
    pdf = sample("minhash_near_dedup")
    expected = brute_force.find_near_duplicate_groups(
        list(zip(pdf.doc_id, pdf.text)), 4
    )
    assert list(zip(pdf.doc_id, pdf.n_shingles, pdf.component_id, pdf.kept)) == expected


def test_documents_are_flagged_iff_they_contain_a_benchmark_item(sample, data_dirs):
    pdf = sample("benchmark_decontamination")
    items = pd.read_parquet(f"{data_dirs['sf0.01']}/benchmark.parquet").text
    assert list(pdf.contaminated) == [
        any(item.lower() in text.lower() for item in items) for text in pdf.text
    ]


def test_pipeline_applies_every_stage_and_cleans_up_intermediate_checkpoints(
    spark, tmp_path
):
    clean_docs = {i: generate_prose(i, 100 + i) for i in range(60)}
    shared_passage = generate_prose(1, 30, "bb")
    benchmark_item = generate_prose(2, 30, "bb")
    expected = clean_docs | {
        100: f"{generate_prose(100, 90)} {shared_passage}",
        101: f"{generate_prose(101, 90)}\n",
    }
    docs = [
        *(expected | {101: expected[101] + shared_passage}).items(),
        *((i, generate_corrupted_text(i)) for i in range(200, 230)),
        *[
            (3, clean_docs[3]),
            (300, clean_docs[4]),
            (301, replace_random_words(clean_docs[50], 0, 1)),
            (302, f"{generate_prose(302, 90)} {benchmark_item}"),
        ],
    ]
    labels = [(doc_id, int(doc_id not in range(200, 230))) for doc_id, _ in docs]
    input_dir = write_data_dir(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_item)]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))

    pieces = corpus_pipeline.run(session, input_dir).collect()

    decode = Tokenizer.from_file(queries.default_tokenizer_file()).decode
    texts = [
        (row.doc_id, decode(np.frombuffer(row.ids, ID_TYPE)[:-1].tolist()))
        for row in pieces
    ]
    assert sort_rows(texts) == sort_rows(expected.items())
    assert len(list(Path(tmp_path / "shared").iterdir())) == 1


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path_factory):
    def run_pipeline(docs: list[tuple], session) -> list[int | None]:
        packed_df = corpus_pipeline.run(
            session, write_data_dir(tmp_path_factory.mktemp("corpus"), documents=docs)
        )
        return [
            row.doc_id
            for row in packed_df.where("piece = 0").orderBy("doc_id").collect()
        ]

    futures = run_concurrently(
        spark,
        {
            "odd": partial(run_pipeline, make_edge_case_documents()),
            "empty": partial(run_pipeline, []),
        },
    )
    assert futures["odd"].result() == [
        None,
        -7,
        *range(9000, 9005),
        *range(9006, 9009),
        9100,
        9101,
        9101,
    ]
    assert futures["empty"].result() == []
