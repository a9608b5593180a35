"""Small test corpora. All text is synthetic, including the low-quality and toxic samples."""

import random
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.texts import Texts

Document = tuple[int | None, str | None]

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of or nt ea ti".split(),
    "bb": "ción que ll rr ñ os as mente ez ado ra ta mi co ga ja".split(),
    "cc": "ско при ни ва ло же ща ты мы дя чу ор ен ий".split(),
}
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id variant document spans kept score strength label node root size row count group window start end "
    "matches content length ids offset found counts shingles `odd.name`"
).split()


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Deterministically generate sentences and lines of synthetic words."""
    rng = random.Random(f"{seed} {language}")
    text = ""
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        text += word.capitalize() if text[-2:-1] in ("", ".") else word
        text += rng.choice([" "] * 20 + [", ", ". ", ".\n"])
    return text.strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words with new ones and return the text on a single line."""
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), num_replacements):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def generate_corrupted_text(seed: int) -> str:
    """Generate prose with one of three kinds of corruption, selected by the seed."""
    words = generate_prose(seed, 80).split()
    variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words],
        sorted(words[:20] * 6),
    )
    return " ".join(variants[seed % 3])


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty and short texts, unusual characters, duplicate rows and IDs, and null IDs."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\v\f",
        "word",
        "Word",
        "12 + 34!",
        "a b c \x00 d\x1fe",
        "日本語の文章😀é" * 30,
    ]
    duplicate_id_docs = [(9100, generate_prose(9100, 70))] * 2 + [
        (9101, generate_prose(9101, 70)),
        (9101, generate_prose(9102, 70)),
    ]
    return [
        *enumerate(texts, 9000),
        (-7, "x" * 700),
        *duplicate_id_docs,
        (None, generate_prose(9100, 70)),
        (None, generate_prose(9103, 70)),
    ]


def block(*texts: str | None) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema from tuples, which may omit trailing columns."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def make_df(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names conflict with the operators' own."""
    conflicting_exprs = (f"'extra' AS {column}" for column in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table(name, rows))
        .repartition(3)
        .selectExpr("*", *conflicting_exprs)
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table("labels", rows)).selectExpr(
        "doc_id", "quality AS label"
    )


def write_data_dir(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[object, Callable[[SparkSession], object]]
) -> dict[object, Future]:
    """Run jobs concurrently, each in its own session. Intended for jobs dominated by query planning time."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(job, spark.newSession()) for name, job in jobs.items()
        }
