"""Exact substring deduplication using a sparse suffix array sorted in range-partitioned buckets.

1. **Select suffixes.** Each substring of ``length`` bytes selects its minimiser, the position within it whose
   following bytes have the lowest hash. Equal substrings select the same position and adjacent ones usually share
   it, so sorting about one suffix in fourteen finds every duplicate. Each suffix is shuffled with the context
   bytes that its substrings cover.
2. **Partition.** Sampled splitters range-partition the suffixes into buckets by prefix. The keys end in a salt
   to avoid skew, so a passage shared by much of the corpus is spread over as many buckets as it needs.
3. **Sort.** Each bucket is sorted with multikey quicksort. Adjacent suffixes with the same prefix form a run,
   and substrings can only be equal within a run.
4. **Compare across boundaries.** The first and last runs of a bucket may continue in other buckets. Substrings
   in those runs that cannot be resolved locally are compared with those from all other buckets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    concat_ranges,
    run_starts,
    to_binary,
    true_runs,
)
from tallyhouse.llm.corpus import KEY_COLUMNS, MAX_ID, to_keyed_documents
from tallyhouse.llm.multikey import as_symbols, multikey_quicksort
from tallyhouse.llm.spans import merge_spans_agg, remove_spans
from tallyhouse.llm.steps import keeps_only_result
from tallyhouse.llm.texts import BLOCK_BYTES, Columns, map_batches, text_blocks
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# Column arrays with one row per suffix. A suffix's substrings start at offsets ``first`` through ``last`` of its
# ``context``, which starts at ``position`` in the document.
Suffixes = dict[str, np.ndarray]
_FIELD_DTYPES = {
    "id": "<i8",
    "variant": "<i8",
    "position": "<i4",
    "first": "<u2",
    "last": "<u2",
    "context": "u1",
}
# A span to remove or, if ``string`` is not null, a candidate that must be checked against other buckets.
_MATCH_SCHEMA = "id long, variant long, start long, end long, string binary"

_SAMPLES_PER_BUCKET = 64
# Caps the number of splitters sent to every task. Past this limit, buckets grow instead.
_MAX_BUCKETS = 2**20
# Number of suffixes a task buffers before compressing them by bucket and emitting them.
_SUFFIXES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class _ContextLayout:
    """Context layout: ``reach`` bytes precede the suffix, whose first ``lead`` bytes lie within all its substrings."""

    length: int

    @property
    def lead(self) -> int:
        return 8 * max(1, self.length // 16)

    @property
    def reach(self) -> int:
        return self.length - self.lead


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, bucket_size: int = 2**18, waves: int = 2
) -> DataFrame:
    """Return each original ``document``, its ``spans`` from :func:`repeated_spans` and the remaining bytes as ``kept``."""
    spans_df = repeated_spans(docs, length, bucket_size, waves).hint("shuffle_hash")
    joined_df = (
        to_keyed_documents(docs).drop("text").join(spans_df, KEY_COLUMNS, "left")
    )
    annotated_df = joined_df.select(
        "document", F.coalesce("spans", F.array()).alias("spans")
    )
    return annotated_df.withColumn(
        "kept", remove_spans(F.coalesce("document.text", F.lit("")), F.col("spans"))
    )


@keeps_only_result
def repeated_spans(
    docs: DataFrame, length: int = 50, bucket_size: int = 2**18, waves: int = 2
) -> DataFrame:
    """Return ``KEY_COLUMNS`` and the UTF-8 byte ``spans`` of ``length``-byte substrings also found under a smaller ``doc_id``.

    Substrings never cross documents, so null, empty and shorter texts have no spans. Rows with the same id are
    not deduplicated against each other, and null ids sort last. Each task sorts about ``bucket_size`` suffixes
    at a time. Buckets are processed in ``waves`` passes, each of which rescans the texts but needs only its
    share of the shuffle space. Neither setting affects the result.
    """
    if not 8 <= length <= 4096:
        raise ValueError("length must be from 8 to 4096 bytes")
    texts_df = to_keyed_documents(docs).select(*KEY_COLUMNS, "text")
    layout = _ContextLayout(length)
    splitters = _sample_splitters(texts_df, layout, bucket_size)

    def find_bucket_matches(packed: pa.Table) -> pa.Table:
        return _search_bucket(_unpack(packed), layout)

    def run_wave(wave: int) -> DataFrame:
        packed_df = _bucket_suffixes(texts_df, layout, splitters, wave, waves)
        partitioned_df = packed_df.repartitionById(
            len(splitters) // waves + 1, "bucket"
        )
        return materialize(
            partitioned_df.groupBy("bucket").applyInArrow(
                find_bucket_matches, _MATCH_SCHEMA
            )
        )

    matches_df = reduce(
        DataFrame.union, map(run_wave, range(min(waves, len(splitters) + 1)))
    )
    boundary_df = matches_df.filter(F.col("string").isNotNull())
    min_ids_df = boundary_df.groupBy("string").agg(F.min("id").alias("earliest"))
    cross_bucket_df = (
        lookup_join(boundary_df, min_ids_df, "string")
        .filter(F.col("id") > F.col("earliest"))
        .drop("earliest")
    )
    return (
        matches_df.filter(F.col("string").isNull())
        .unionByName(cross_bucket_df)
        .groupBy(KEY_COLUMNS)
        .agg(merge_spans_agg().alias("spans"))
    )


def _minimiser_positions(data: np.ndarray, layout: _ContextLayout) -> np.ndarray:
    """Return each substring's minimiser: the leftmost position with the lowest hash, where its suffix starts."""
    num_positions = len(data) - layout.lead + 1
    min_keys = sliding_uint64(data)[:num_positions] * GOLDEN_GAMMA
    min_keys &= 0xFFFFFFFF << 32
    min_keys |= np.arange(num_positions, dtype=np.uint64)
    covered = 0
    while step := min(covered + 1, layout.reach - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return min_keys.astype(np.int32)


def _deduplicate_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per key. One copy is enough, and salting cannot spread the suffixes of a heavily duplicated row."""
    _, first_rows = np.unique(
        np.column_stack([batch[name].to_numpy() for name in KEY_COLUMNS]),
        axis=0,
        return_index=True,
    )
    return batch.take(first_rows) if len(first_rows) < batch.num_rows else batch


def _select_suffixes(
    batches: Iterable[pa.RecordBatch], layout: _ContextLayout
) -> Iterator[Suffixes]:
    """Yield the minimiser suffixes that cover all substrings, one bounded chunk of text at a time."""
    for batch in map(_deduplicate_rows, batches):
        ids, variants = (batch[name].to_numpy() for name in KEY_COLUMNS)
        for rows, texts in text_blocks(batch["text"]):
            for chunk_start in range(0, len(texts.data) - layout.length, BLOCK_BYTES):
                data = texts.data[
                    chunk_start : chunk_start + BLOCK_BYTES + layout.length - 1
                ]
                minimisers = _minimiser_positions(data, layout)
                offsets = texts.bounds - chunk_start
                invalid_starts = (offsets[1:] - layout.length).clip(0, len(minimisers))
                ends = offsets[1:].clip(0, len(minimisers))
                minimisers[concat_ranges(invalid_starts, ends - invalid_starts)] = -1

                first_starts = np.flatnonzero(run_starts(minimisers))
                last_starts = np.append(first_starts[1:], len(minimisers)) - 1
                is_valid = minimisers[first_starts] >= 0
                first_starts = first_starts[is_valid]
                last_starts = last_starts[is_valid]
                text_indices = np.searchsorted(offsets, first_starts, "right") - 1
                context_starts = minimisers[first_starts] - layout.reach
                contexts = sliding_window_view(
                    np.pad(data, layout.reach), layout.reach + layout.length
                )
                yield {
                    "id": ids[rows][text_indices],
                    "variant": variants[rows][text_indices],
                    "position": context_starts - offsets[text_indices],
                    "first": first_starts - context_starts,
                    "last": last_starts - context_starts,
                    "context": contexts[minimisers[first_starts]],
                }


def _range_keys(
    suffixes: Suffixes, layout: _ContextLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range partition keys (prefix plus salt) and the salts, which hash each suffix's document and position."""
    salts = mix64(
        mix64(suffixes["id"] ^ suffixes["variant"])
        + suffixes["position"].astype(np.uint64)
    )
    prefixes = suffixes["context"][:, layout.reach : layout.reach + layout.lead]
    return (
        np.hstack([prefixes, salts.view(np.uint8).reshape(-1, 8)])
        .view(f"S{layout.lead + 8}")
        .ravel(),
        salts,
    )


def _sample_splitters(
    texts_df: DataFrame, layout: _ContextLayout, bucket_size: int
) -> np.ndarray:
    """Select evenly spaced range keys from a sample sorted in Spark. Only the splitters are collected to the driver."""
    sample_interval = max(1, bucket_size // _SAMPLES_PER_BUCKET)

    def sample_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for suffixes in _select_suffixes(batches, layout):
            keys, salts = _range_keys(suffixes, layout)
            sampled_keys = keys[salts % sample_interval == 0]
            yield {"key": to_binary(sampled_keys, np.arange(len(sampled_keys) + 1))}

    sample_df, metrics = materialize_with_metrics(
        map_batches(texts_df, sample_keys, "key binary"), keys=F.count("*")
    )
    stride = max(bucket_size // sample_interval, -(-metrics["keys"] // _MAX_BUCKETS))
    splitters_df = with_running_totals(sample_df, ["key"], place=F.lit(1)).filter(
        F.col("place") % stride == 0
    )
    return np.unique(
        np.array(splitters_df.toArrow()["key"].to_pylist(), f"S{layout.lead + 8}")
    )


def _bucket_suffixes(
    texts_df: DataFrame,
    layout: _ContextLayout,
    splitters: np.ndarray,
    wave: int,
    waves: int,
) -> DataFrame:
    """Assign one wave's suffixes to buckets numbered from 0, packing many suffixes into each row."""

    def partition_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        columns = np.arange(layout.reach + layout.length)
        starts = np.arange(layout.reach + 1)[:, None]
        start_masks = (columns >= starts).view(np.uint8)
        end_masks = (columns < starts + layout.length).view(np.uint8)
        buffer, num_buffered = [], 0
        for suffixes in _select_suffixes(batches, layout):
            suffixes["bucket"], wave_ids = np.divmod(
                np.searchsorted(splitters, _range_keys(suffixes, layout)[0]), waves
            )
            selected = _take(suffixes, np.flatnonzero(wave_ids == wave))
            # Zero out bytes that no substring covers, so identical substrings always produce identical contexts.
            selected["context"] *= start_masks.take(
                selected["first"], axis=0
            ) & end_masks.take(selected["last"], axis=0)
            buffer.append(selected)
            if (
                num_buffered := num_buffered + len(selected["id"])
            ) >= _SUFFIXES_PER_CHUNK:
                yield _pack(buffer)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield _pack(buffer)

    return map_batches(
        texts_df,
        partition_suffixes,
        ", ".join(["bucket int", *(f"{name} binary" for name in _FIELD_DTYPES)]),
    )


def _take(suffixes: Suffixes, rows: np.ndarray) -> Suffixes:
    return {name: values.take(rows, axis=0) for name, values in suffixes.items()}


def _pack(chunks: list[Suffixes]) -> Columns:
    buckets = np.concatenate([chunk["bucket"] for chunk in chunks])
    unique_buckets, counts = np.unique(buckets, return_counts=True)
    sort_order = np.argsort(
        buckets.astype(np.min_scalar_type(unique_buckets[-1])), kind="stable"
    )
    rows_by_bucket = np.split(sort_order, lengths_to_offsets(counts)[1:-1])
    packed = {"bucket": unique_buckets}
    compressor = zstandard.ZstdCompressor(level=1)
    for name, dtype in _FIELD_DTYPES.items():
        values = np.concatenate([chunk.pop(name) for chunk in chunks]).astype(
            dtype, copy=False
        )
        packed[name] = [
            compressor.compress(values.take(rows, axis=0).tobytes())
            for rows in rows_by_bucket
        ]
    return packed


def _unpack(packed: pa.Table) -> Suffixes:
    decompress = zstandard.ZstdDecompressor().decompress
    suffixes = {
        name: np.frombuffer(
            b"".join(decompress(blob.as_buffer()) for blob in packed[name]), dtype
        )
        for name, dtype in _FIELD_DTYPES.items()
    }
    return suffixes | {"context": suffixes["context"].reshape(len(suffixes["id"]), -1)}


def _is_later_duplicate(ranks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that share their rank with a smaller id."""
    min_ids = np.full(len(ranks), MAX_ID)
    np.minimum.at(min_ids, ranks, ids)
    return ids > min_ids[ranks]


def _search_bucket(suffixes: Suffixes, layout: _ContextLayout) -> pa.Table:
    """Return one bucket's duplicate spans and cross-bucket candidates as ``_MATCH_SCHEMA`` rows."""
    left_context, suffix_bytes = np.hsplit(suffixes["context"], [layout.reach])
    extent = np.column_stack([suffixes["first"], suffixes["last"]]).view(np.uint8)
    ranks, common_prefix_lengths = multikey_quicksort(
        as_symbols(np.hstack([suffix_bytes, left_context, extent]))
    )

    # If an earlier document has the same context, all of its substrings are duplicates.
    is_duplicate = _is_later_duplicate(ranks, suffixes["id"])
    full_matches = _build_match_table(
        suffixes,
        np.flatnonzero(is_duplicate),
        suffixes["first"][is_duplicate],
        suffixes["last"][is_duplicate],
        layout,
    )

    run_by_rank = np.cumsum(common_prefix_lengths < layout.lead // 8)
    contexts_per_run = np.bincount(run_by_rank[np.unique(ranks)])
    run_ids = run_by_rank[ranks]
    at_boundary = (run_ids == run_by_rank[0]) | (run_ids == run_by_rank[-1])
    candidates = np.flatnonzero(
        ~is_duplicate & ((contexts_per_run[run_ids] > 1) | at_boundary)
    )
    return pa.concat_tables(
        [
            full_matches,
            *_compare_strings(
                _take(suffixes, candidates), at_boundary[candidates], layout
            ),
        ]
    )


def _compare_strings(
    suffixes: Suffixes, at_boundary: np.ndarray, layout: _ContextLayout
) -> Iterator[pa.Table]:
    """Yield match tables for contexts that may partially match. Equal substrings start at the same context offset."""
    duplicate_mask = np.zeros((len(at_boundary), layout.reach + 2), bool)
    for start in range(layout.reach + 1):
        rows = np.flatnonzero(
            (suffixes["first"] <= start) & (start <= suffixes["last"])
        )
        substrings = suffixes["context"][rows, start : start + layout.length]
        duplicate_mask[rows, start] = is_duplicate = _is_later_duplicate(
            multikey_quicksort(as_symbols(substrings))[0], suffixes["id"][rows]
        )
        is_unresolved = ~is_duplicate & at_boundary[rows]
        yield _build_match_table(
            suffixes,
            rows[is_unresolved],
            start,
            start,
            layout,
            substrings[is_unresolved],
        )
    starts, ends = true_runs(duplicate_mask.ravel())
    rows, first_starts = np.divmod(starts, duplicate_mask.shape[1])
    yield _build_match_table(
        suffixes, rows, first_starts, first_starts + ends - starts - 1, layout
    )


def _build_match_table(
    suffixes: Suffixes,
    rows: np.ndarray,
    first_start: np.ndarray | int,
    last_start: np.ndarray | int,
    layout: _ContextLayout,
    substrings: np.ndarray | None = None,
) -> pa.Table:
    """Build the document spans covered by each row's substrings, from ``first_start`` through ``last_start``."""
    positions = suffixes["position"][rows].astype(np.int64)
    offsets = layout.length * np.arange(len(rows) + 1)
    return pa.table(
        {
            **{name: suffixes[name][rows] for name in KEY_COLUMNS},
            "start": positions + first_start,
            "end": positions + last_start + layout.length,
            "string": (
                pa.nulls(len(rows), pa.binary())
                if substrings is None
                else to_binary(substrings.ravel(), offsets)
            ),
        }
    )
