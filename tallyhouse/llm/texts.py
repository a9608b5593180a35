"""Apply vectorised functions to a DataFrame's text column in small blocks of whole texts."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import blocks, from_binary, span_hashes, true_runs

Columns = Mapping[str, Any]

NEWLINE = ord("\n")
# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 2**18
# Per-row overhead added when sizing blocks, since even an empty text produces an output row.
_BYTES_PER_ROW = 256


@dataclass(frozen=True)
class Words:
    """Start and end positions of the words in a block, with word offsets per text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Each is newline-terminated so that no word or line spans two texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a block from an Arrow array, treating nulls as empty strings."""
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        filled = column.cast(pa.large_binary()).fill_null(empty)
        return cls(*from_binary(pc.binary_join_element_wise(filled, empty, newline)))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def split(self, block_bytes: int = BLOCK_BYTES) -> Iterator["Texts"]:
        """Split this block into smaller blocks of whole texts."""
        for rows in blocks(np.diff(self.bounds), block_bytes):
            offsets = self.bounds[rows.start : rows.stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - ord("A") < 26
        return Texts(self.data + is_upper.view(np.uint8) * 32, self.bounds)

    def words(self) -> Words:
        """Split into words on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        starts, ends = true_runs((self.data != ord(" ")) & (self.data - ord("\t") > 4))
        return Words(starts, ends, np.searchsorted(starts, self.bounds))

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each word and the word offsets per text."""
        words = self.words()
        return span_hashes(self.data, words.starts, words.ends), words.bounds

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and their offsets per text. Invalid UTF-8 is decoded as replacement characters."""
        code_points = np.frombuffer(
            self.data.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        terminator_indices = np.searchsorted(
            np.flatnonzero(self.data == NEWLINE), self.bounds[1:] - 1
        )
        return code_points, np.append(
            0, np.flatnonzero(code_points == NEWLINE)[terminator_indices] + 1
        )


def translate(
    code_points: np.ndarray, *mappings: tuple[Callable[[str], int], type]
) -> list[np.ndarray]:
    """Map code points through each ``(function, dtype)`` pair, calling the function once per distinct character."""
    code_points = code_points.astype(np.intp)
    counts = np.bincount(code_points)
    unique_code_points = np.flatnonzero(counts)
    results = []
    for func, dtype in mappings:
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[unique_code_points] = [
            func(chr(code_point)) for code_point in unique_code_points
        ]
        results.append(lookup_table[code_points])
    return results


def fold_case(character: str) -> int:
    """Return the first code point of the character's lowercase form."""
    return ord(character.lower()[0])


def text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split an array of texts into blocks, yielding the row slice and texts of each."""
    for rows in blocks(
        pc.binary_length(column).fill_null(0).to_numpy() + _BYTES_PER_ROW, block_bytes
    ):
        yield rows, Texts.of(column[rows])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields NumPy or Arrow arrays keyed by column name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if (
                batch := pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
            ).num_rows:
                yield batch
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[Texts, pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of the ``text`` column and its source rows. It may return any number of rows."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in text_blocks(batch["text"], block_bytes):
                yield func(texts, batch[rows])

    return map_batches(
        df.withColumn("text", F.col("text").cast("string")), process_partition, schema
    )


def text_struct_column(
    text: Column,
    func: Callable[[Texts], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Build a struct column from ``func``, which must return one value per text for each field."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    @F.arrow_udf(struct_type)
    def compute_struct(column: pa.Array) -> pa.Array:
        results = [dict(func(texts)) for _, texts in text_blocks(column, block_bytes)]
        table = pa.Table.from_batches(
            [pa.RecordBatch.from_pydict(result, arrow_schema) for result in results],
            arrow_schema,
        )
        pa.default_memory_pool().release_unused()
        return table.to_struct_array().combine_chunks()

    return compute_struct(text.cast("binary"))
