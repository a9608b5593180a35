"""Utilities for merging each document's spans and removing them from its text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_lists,
    merge_intervals,
    parent_indices,
    to_binary,
    to_lists,
)

# Sorted, half-open intervals that are neither overlapping nor adjacent.
SPANS_TYPE = "array<struct<start: long, end: long>>"

_MAX_CONTINUATION_BYTES = 3


def to_spans(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array of ``SPANS_TYPE`` from span starts, ends and row offsets."""
    return to_lists(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


def from_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack an Arrow array of ``SPANS_TYPE`` into span starts, ends and row offsets."""
    spans, offsets = from_lists(column)
    return spans.field("start").to_numpy(), spans.field("end").to_numpy(), offsets


def merge_spans_agg() -> Column:
    """Return an aggregate expression that merges a document's ``start`` and ``end`` rows into ``SPANS_TYPE``."""

    @F.arrow_udf(SPANS_TYPE)
    def merge_packed_spans(column: pa.Array) -> pa.Array:
        packed, offsets = from_lists(column)
        starts, lengths = np.divmod(packed.to_numpy(), 2**32)
        row_idx, starts, ends = merge_intervals(
            parent_indices(offsets), starts, starts + lengths
        )
        return to_spans(starts, ends, np.searchsorted(row_idx, np.arange(len(offsets))))

    # Pack the length instead of the end: collect_set hashes a long by XORing its halves, so start and end would cancel.
    return merge_packed_spans(
        F.collect_set(
            F.col("start").cast("long") * 2**32 + (F.col("end") - F.col("start"))
        )
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` with the byte ``spans`` removed. Texts without spans are not sent to Python.

    With ``whole_characters``, a multi-byte character that a span partially covers is removed entirely.
    """

    @F.arrow_udf("binary")
    def remove_byte_spans(texts: pa.Array, byte_spans: pa.Array) -> pa.Array:
        (data, offsets), (starts, ends, span_offsets) = from_binary(texts), from_spans(
            byte_spans
        )
        text_starts = offsets[parent_indices(span_offsets)]
        text_ends = offsets[parent_indices(span_offsets) + 1]
        starts = starts + text_starts
        ends = ends + text_starts
        for _ in range(_MAX_CONTINUATION_BYTES * whole_characters):
            starts -= (data[starts] >> 6 == 0b10) & (starts > text_starts)
            ends += (data.take(ends, mode="clip") >> 6 == 0b10) & (ends < text_ends)
        boundaries = np.maximum.accumulate(
            np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
        )
        retained_bytes, _ = from_binary(
            to_binary(data, boundaries).take(np.arange(0, len(boundaries), 2))
        )
        return to_binary(
            retained_bytes,
            offsets - lengths_to_offsets(np.diff(boundaries)[1::2])[span_offsets],
        )

    text_bytes = text.cast("binary")
    has_spans = F.size(spans) > 0
    return F.when(
        has_spans,
        remove_byte_spans(F.when(has_spans, text_bytes).otherwise(b""), spans),
    ).otherwise(text_bytes)


def rebuild_documents(deduplicated: DataFrame) -> DataFrame:
    """Rebuild rows in the input schema from the ``document`` and ``spans`` columns of a deduplication result.

    The spans, and any characters they partially cover, are removed from ``text``, and ``n_chars`` is updated if
    present. Documents left with no words are dropped. Rows without spans are returned unchanged.
    """
    has_spans = F.size("spans") > 0
    text = remove_spans(F.col("document.text"), F.col("spans"), whole_characters=True)
    updated_doc = F.col("document").withField("text", F.col("text"))
    for field in deduplicated.schema["document"].dataType:
        if field.name == "n_chars":
            updated_doc = updated_doc.withField(
                field.name, F.length("text").cast(field.dataType)
            )
    # Drop documents by exploding zero or one rows, because a filter would evaluate the span removal twice.
    rows = F.when(~has_spans, F.array("document")).when(
        F.col("text").rlike(r"\S"), F.array(updated_doc)
    )
    return deduplicated.withColumn("text", text.cast("string")).select(F.inline(rows))
