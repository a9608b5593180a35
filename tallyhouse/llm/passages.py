"""Remove passages that are near duplicates of a passage in an earlier document, using compact windows.

1. For each of several hash functions, Cartesian trees group all passages of a text by min-hash.
2. Windows with the same min-hash are matched to the first occurrence, in the earliest document. A passage
   shared by a million documents therefore produces a million matches instead of one per pair.
3. An interval join over each document's matches finds the passages that match under enough hash functions.
4. These candidates are verified against every proposed source using the exact Jaccard similarity of their shingles.
5. The first window of a min-hash may not be representative, for example when a passage was edited repeatedly or
   assembled from parts of earlier texts. A passage that meets the vote threshold but fails verification is therefore
   compared with all earlier passages that share any of its min-hashes, using an exact similarity join.

As a result, every removal is verified and no exact duplicate is missed. A near duplicate is missed only if
too few of its min-hashes match those of its source.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    blocks,
    lengths_to_offsets,
    from_binary,
    merge_intervals,
    mix64,
    parent_indices,
    concat_ranges,
    to_binary,
    true_runs,
    window_hashes,
)
from tallyhouse.llm.compact_windows import compact_windows, passage_overlaps
from tallyhouse.llm.corpus import KEY_COLUMNS, to_keyed_documents
from tallyhouse.llm.lots import Lots, Values
from tallyhouse.llm.passage_join import similar_passages
from tallyhouse.llm.spans import (
    SPANS_TYPE,
    from_spans,
    to_spans,
    merge_spans_agg,
    remove_spans,
)
from tallyhouse.llm.steps import keeps_only_result
from tallyhouse.llm.texts import Columns, Texts, map_batches, map_texts, text_blocks
from tallyhouse.operators.keyed import join_materialised_lookup
from tallyhouse.storage.scratch import materialize

_SOURCE_KEY_COLUMNS = ["source_id", "source_variant"]
# The compact windows of a text. An extent packs a window's centre and the offsets back to its first and last passage.
_WINDOW_SCHEMA = "id long, variant long, signatures binary, extents binary"
# Passages starting in ``[start, end)`` are aligned with the source passages starting from ``source_start``.
_CANDIDATE_SCHEMA = "id long, variant long, start long, end long, source_id long, source_variant long, source_start long"
# Source excerpts are fetched in tiles of this many passages, so a frequently copied source is read only once.
_TILE_SIZE = 128
_VALUES_PER_BATCH = 2**16
# A signature modulo this value is the index of its hash function.
_MAX_HASHES = 256


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for near-duplicate passage detection.

    Passages of ``words`` words are near duplicates if their shingle sets have a Jaccard similarity of at least
    ``percent`` percent. A passage becomes a candidate if at least ``votes`` of its ``hashes`` min-hashes match.
    The defaults give 99% recall exactly at the threshold, and overlapping passages add further chances of a match.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 8
    votes: int = 4

    def __post_init__(self) -> None:
        if not (
            0 < self.votes <= self.hashes <= _MAX_HASHES and 1 < self.width < 2**16
        ):
            raise ValueError(
                f"{self} needs 1 <= votes <= hashes <= {_MAX_HASHES} and 2 to 65,535 shingles"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes of the ASCII-lowercased texts, in order, and the offsets of each text."""
        return window_hashes(*texts.lower().word_hashes(), self.shingle_words)


def remove_near_duplicate_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove the passages found by :func:`repeated_passages`, along with their trailing whitespace.

    Each row has the original ``document``, ``word_spans``, ``source_ids``, byte ``spans`` and the ``kept`` bytes.
    """

    @F.arrow_udf(SPANS_TYPE)
    def to_byte_spans(column: pa.Array, word_spans: pa.Array) -> pa.Array:
        chunks = []
        for row_slice, texts in text_blocks(column):
            words, (span_starts, span_ends, offsets) = texts.words(), from_spans(
                word_spans[row_slice]
            )
            text_idx = parent_indices(offsets)
            word_starts = np.append(words.starts, len(texts.data))
            byte_offsets = texts.bounds[text_idx]
            word_offsets = words.bounds[text_idx]
            byte_ends = np.minimum(
                word_starts[word_offsets + span_ends], texts.bounds[text_idx + 1] - 1
            )
            chunks.append(
                to_spans(
                    word_starts[word_offsets + span_starts] - byte_offsets,
                    byte_ends - byte_offsets,
                    offsets,
                )
            )
        return pa.concat_arrays(chunks)

    text = F.coalesce("document.text", F.lit(""))
    with_spans = (
        to_keyed_documents(docs)
        .drop("text")
        .join(repeated_passages(docs, rule).hint("shuffle_hash"), KEY_COLUMNS, "left")
    )
    return with_spans.select(
        "document",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("word_spans", "source_ids")
        ),
        to_byte_spans(
            F.when(F.col("word_spans").isNotNull(), text), "word_spans"
        ).alias("spans"),
    ).withColumn("kept", remove_spans(text, F.col("spans")))


@keeps_only_result
def repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Find passages that are near duplicates of a passage in a document with a smaller id.

    Returns ``KEY_COLUMNS``, the ``word_spans`` that those passages cover and their ``source_ids``.
    Null, empty and short texts have no passages. Rows with the same id are not deduplicated against each other,
    and rows with a null id sort last.
    Texts are never truncated, empty input gives an empty result, and other columns are ignored.
    """
    texts = to_keyed_documents(docs).select(*KEY_COLUMNS, "text")
    windows = _shared_windows(texts, rule)
    verified = _verify_candidates(_generate_candidates(windows, rule), texts, rule)
    duplicate_spans = verified.unionByName(
        _remaining_duplicate_spans(windows, verified, texts, rule)
    )
    return duplicate_spans.groupBy(KEY_COLUMNS).agg(
        merge_spans_agg().alias("word_spans"),
        F.array_sort(F.collect_set("source_id")).alias("source_ids"),
    )


def _extract_windows(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return one ``_WINDOW_SCHEMA`` row for each text that has at least one compact window."""

    def compute_windows(block: Texts, rows: pa.RecordBatch) -> Columns:
        shingles, offsets = rule.shingles(block)
        trees = list(compact_windows(shingles, offsets, rule.width, rule.hashes))
        left, centre, right = (np.concatenate(arrays) for arrays in zip(*trees))
        hash_idx = np.repeat(np.arange(rule.hashes), [len(tree[0]) for tree in trees])
        first_start = np.maximum(left, centre - rule.width + 1)
        last_start = np.minimum(centre, right - rule.width)
        text_idx = parent_indices(offsets)[centre]
        signatures = shingles[centre].view(np.int64) * _MAX_HASHES + hash_idx
        extents = (
            (centre - offsets[text_idx]) << 32
            | (centre - first_start) << 16
            | (centre - last_start)
        )
        order = np.argsort(centre)
        counts = np.bincount(text_idx)
        non_empty = np.flatnonzero(counts)
        return {
            **{name: rows[name].take(non_empty) for name in KEY_COLUMNS},
            "signatures": to_binary(
                signatures[order], lengths_to_offsets(counts[non_empty])
            ),
            "extents": to_binary(extents[order], lengths_to_offsets(counts[non_empty])),
        }

    return map_texts(texts, compute_windows, _WINDOW_SCHEMA)


def _decode_extents(extents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack extents into window centres and the ``[start, end)`` intervals of their passage start positions."""
    centres = extents >> 32
    return centres, centres - (extents >> 16 & 0xFFFF), centres - (extents & 0xFFFF) + 1


@keeps_only_result
def _shared_windows(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return the windows, by ``lot``, whose signature has multiple ids. ``repeats`` flags those seen in a smaller id."""

    def filter_shared(
        rows: pa.RecordBatch, offsets: np.ndarray, signature_stats: Values
    ) -> Columns:
        is_shared = signature_stats["uses"] > 0
        fields = {
            name: from_binary(rows[name], np.int64)[0]
            for name in ("signatures", "extents")
        }
        fields["repeats"] = (
            np.repeat(rows["id"].to_numpy(), np.diff(offsets))
            > signature_stats["first"]
        )
        counts = np.diff(lengths_to_offsets(is_shared)[offsets])
        non_empty = np.flatnonzero(counts)
        return {
            **{name: rows[name].take(non_empty) for name in (*KEY_COLUMNS, "lot")},
            **{
                name: to_binary(
                    values[is_shared], lengths_to_offsets(counts[non_empty])
                )
                for name, values in fields.items()
            },
        }

    lots = Lots.of(_extract_windows(texts, rule), "signatures")
    return lots.apply(
        lots.holders(), filter_shared, f"{_WINDOW_SCHEMA}, repeats binary, lot long"
    )


@keeps_only_result
def _generate_candidates(windows: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Align each window with its source's widest window and return the candidates that meet the vote threshold."""
    sort_columns = ["source_id", "narrowness", "source_variant", "extent"]

    def build_sort_keys(rows: pa.RecordBatch, offsets: np.ndarray) -> Values:
        ids, variants = (
            np.repeat(rows[name].to_numpy(), np.diff(offsets)) for name in KEY_COLUMNS
        )
        extents, _ = from_binary(rows["extents"], np.int64)
        _, starts, ends = _decode_extents(extents)
        return dict(zip(sort_columns, (ids, starts - ends, variants, extents)))

    def build_candidates(
        rows: pa.RecordBatch, offsets: np.ndarray, sources: Values
    ) -> Columns:
        repeat_idx = np.flatnonzero(from_binary(rows["repeats"], bool)[0])
        centres, starts, ends = _decode_extents(
            from_binary(rows["extents"], np.int64)[0][repeat_idx]
        )
        source_centres, source_starts, source_ends = _decode_extents(
            sources["extent"][repeat_idx]
        )
        text_idx, shifts = parent_indices(offsets)[repeat_idx], source_centres - centres
        overlap = np.maximum(starts, source_starts - shifts), np.minimum(
            ends, source_ends - shifts
        )
        is_candidate = _meets_vote_threshold(
            text_idx, starts, ends, np.ones_like(text_idx), rule.votes
        ) & (overlap[0] < overlap[1])
        matches = (
            text_idx,
            *overlap,
            *(sources[name][repeat_idx] for name in _SOURCE_KEY_COLUMNS),
            shifts,
        )
        text_idx, columns = _merge_aligned_intervals(
            *(column[is_candidate] for column in matches)
        )
        return {**{name: rows[name].take(text_idx) for name in KEY_COLUMNS}, **columns}

    lots = Lots(windows, "signatures")
    return lots.apply(
        lots.least([*KEY_COLUMNS, "extents"], build_sort_keys, sort_columns),
        build_candidates,
        _CANDIDATE_SCHEMA,
    )


def _meets_vote_threshold(
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    votes: np.ndarray,
    min_votes: int,
) -> np.ndarray:
    """Return whether each interval contains a point where the votes of its text's intervals reach ``min_votes``.

    This is the interval join, implemented as a sweep line. Windows of the same hash function never share a passage,
    so the windows covering a point all come from different functions.
    """
    points, point_idx = np.unique(
        np.tile(text_idx << 32, 2) + np.concatenate([starts, ends]), return_inverse=True
    )
    prefix_counts = lengths_to_offsets(
        np.cumsum(np.bincount(point_idx, np.concatenate([votes, -votes]))) >= min_votes
    )
    return (
        prefix_counts[point_idx[len(text_idx) :]]
        > prefix_counts[point_idx[: len(text_idx)]]
    )


def _merge_aligned_intervals(
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    source_ids: np.ndarray,
    source_variants: np.ndarray,
    shifts: np.ndarray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Merge intervals with the same text, source and shift, then split them at the source's tile boundaries."""
    alignment_keys = mix64(
        mix64(mix64(text_idx << 32 ^ shifts % 2**32) ^ source_ids.view(np.uint64))
        ^ source_variants.view(np.uint64)
    )
    _, first_idx, group_ids = np.unique(
        alignment_keys, return_index=True, return_inverse=True
    )
    group_ids, starts, ends = merge_intervals(group_ids, starts + shifts, ends + shifts)
    tile_counts = (ends - 1) // _TILE_SIZE - starts // _TILE_SIZE + 1
    interval_idx = parent_indices(lengths_to_offsets(tile_counts))
    tile_starts = concat_ranges(starts // _TILE_SIZE, tile_counts) * _TILE_SIZE
    starts = np.maximum(starts[interval_idx], tile_starts)
    ends = np.minimum(ends[interval_idx], tile_starts + _TILE_SIZE)
    match_idx = first_idx[group_ids[interval_idx]]
    return text_idx[match_idx], {
        "start": starts - shifts[match_idx],
        "end": ends - shifts[match_idx],
        "source_id": source_ids[match_idx],
        "source_variant": source_variants[match_idx],
        "source_start": starts,
    }


def _excerpt_range(start: Column, end: Column, rule: PassageDedupConfig) -> Column:
    """Return the range of shingles covered by the passages starting in ``[start, end)``."""
    return F.struct(start.alias("start"), (end + rule.width - 1).alias("end"))


def _fetch_excerpts(
    texts: DataFrame,
    requests: DataFrame,
    rule: PassageDedupConfig,
    dtype: type = np.uint32,
) -> DataFrame:
    """Return the ``shingles`` of each requested ``excerpt`` as ``dtype`` values, clipped to the end of the text."""

    def slice_shingles(block: Texts, rows: pa.RecordBatch) -> Columns:
        (shingles, offsets), (starts, ends, excerpt_offsets) = rule.shingles(
            block
        ), from_spans(rows["excerpts"])
        text_idx = parent_indices(excerpt_offsets)
        lengths = np.minimum(ends, np.diff(offsets)[text_idx]) - starts
        excerpt_shingles = shingles[
            concat_ranges(offsets[text_idx] + starts, lengths)
        ].astype(dtype)
        return {
            **{name: rows[name].take(text_idx) for name in KEY_COLUMNS},
            "excerpt": rows["excerpts"].flatten(),
            "shingles": to_binary(excerpt_shingles, lengths_to_offsets(lengths)),
        }

    requests_by_doc = requests.groupBy(KEY_COLUMNS).agg(
        F.collect_set("excerpt").alias("excerpts")
    )
    schema = (
        "id long, variant long, excerpt struct<start: long, end: long>, shingles binary"
    )
    return map_texts(
        texts.dropDuplicates(KEY_COLUMNS).join(requests_by_doc, KEY_COLUMNS),
        slice_shingles,
        schema,
    )


@keeps_only_result
def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the word spans of candidate passages that meet the similarity threshold against their aligned source."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in blocks(
                np.diff(from_binary(batch["shingles"], np.uint32)[1]), _VALUES_PER_BATCH
            ):
                rows = batch[row_slice]
                (candidate_hashes, offsets), (source_hashes, _) = (
                    from_binary(rows[name], np.uint32)
                    for name in ("shingles", "theirs")
                )
                intersection, union = passage_overlaps(
                    candidate_hashes, source_hashes, rule.width
                )
                is_similar = 100 * intersection >= rule.percent * union
                is_similar[offsets[1:, None] - np.arange(1, rule.width)] = False
                starts, ends = true_runs(is_similar)
                pair_idx = np.searchsorted(offsets, starts, "right") - 1
                shifts = rows["start"].to_numpy()[pair_idx] - offsets[pair_idx]
                keys = {
                    name: rows[name].take(pair_idx)
                    for name in (*KEY_COLUMNS, "source_id")
                }
                yield keys | {
                    "start": starts + shifts,
                    "end": ends - 1 + shifts + rule.words,
                }

    tile_start = F.col("source_start") - F.col("source_start") % _TILE_SIZE
    candidate_range = _excerpt_range(F.col("start"), F.col("end"), rule)
    tile_range = _excerpt_range(tile_start, tile_start + _TILE_SIZE, rule)
    with_ranges = candidates.withColumns(
        {"excerpt": candidate_range, "tile": tile_range}
    )
    requests = with_ranges.select(*KEY_COLUMNS, "excerpt").union(
        with_ranges.select(*_SOURCE_KEY_COLUMNS, "tile")
    )
    excerpts = materialize(_fetch_excerpts(texts, requests, rule))
    with_shingles = join_materialised_lookup(
        with_ranges, excerpts, [*KEY_COLUMNS, "excerpt"]
    )
    with_tiles = join_materialised_lookup(
        with_shingles,
        excerpts.toDF(*_SOURCE_KEY_COLUMNS, "tile", "tile_shingles"),
        [*_SOURCE_KEY_COLUMNS, "tile"],
    )
    source_shingles = F.substring(
        "tile_shingles",
        (F.col("source_start") % _TILE_SIZE * 4 + 1).cast("int"),
        F.length("shingles"),
    )
    pairs = with_tiles.select(
        *KEY_COLUMNS, "source_id", "start", "shingles", source_shingles.alias("theirs")
    )
    return map_batches(
        pairs,
        verify_batches,
        "id long, variant long, source_id long, start long, end long",
    )


@keeps_only_result
def _unresolved_excerpts(
    windows: DataFrame, settled: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Return the ``excerpt`` ranges of windows sharing a min-hash with an unconfirmed passage that has enough votes."""

    def find_unresolved_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in blocks(
                np.diff(from_binary(batch["repeats"], bool)[1]), _VALUES_PER_BATCH
            ):
                rows = batch[row_slice]
                (is_repeat, offsets), (*settled_spans, settled_offsets) = from_binary(
                    rows["repeats"], bool
                ), from_spans(rows["settled"])
                signatures, extents = (
                    from_binary(rows[name], np.int64)[0]
                    for name in ("signatures", "extents")
                )
                _, starts, ends = _decode_extents(extents[is_repeat])
                window_votes = (
                    parent_indices(offsets)[is_repeat],
                    starts,
                    ends,
                    np.ones_like(starts),
                )
                exclusions = (
                    parent_indices(settled_offsets),
                    *settled_spans,
                    np.full(settled_offsets[-1], -rule.hashes),
                )
                is_unresolved = _meets_vote_threshold(
                    *map(np.concatenate, zip(window_votes, exclusions)), rule.votes
                )
                yield {"signature": signatures[is_repeat][is_unresolved[: len(starts)]]}

    def build_excerpts(
        rows: pa.RecordBatch, offsets: np.ndarray, lookup_values: Values
    ) -> Columns:
        matched_idx = np.flatnonzero(lookup_values["wanted"])
        _, starts, ends = _decode_extents(
            from_binary(rows["extents"], np.int64)[0][matched_idx]
        )
        text_idx, *endpoints = merge_intervals(
            parent_indices(offsets)[matched_idx], starts, ends + rule.width - 1
        )
        excerpts = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        return {
            **{name: rows[name].take(text_idx) for name in KEY_COLUMNS},
            "excerpt": excerpts,
        }

    signatures = map_batches(
        windows.drop("lot").join(settled, KEY_COLUMNS, "left"),
        find_unresolved_signatures,
        "signature long",
    ).distinct()
    lots = Lots(windows, "signatures")
    schema = "id long, variant long, excerpt struct<start: long, end: long>"
    return lots.apply(
        lots.look_up(signatures.withColumn("wanted", F.lit(1))), build_excerpts, schema
    )


def _remaining_duplicate_spans(
    windows: DataFrame, verified: DataFrame, texts: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Find near-duplicate spans missing from ``verified``, using an exact similarity join against earlier passages."""
    start_ranges = F.transform(
        "cut", lambda span: span.withField("end", span["end"] - rule.words + 1)
    )
    settled = materialize(
        verified.groupBy(KEY_COLUMNS)
        .agg(merge_spans_agg().alias("cut"))
        .select(*KEY_COLUMNS, start_ranges.alias("settled"))
    )
    excerpts = _fetch_excerpts(
        texts, _unresolved_excerpts(windows, settled, rule), rule, np.uint64
    )
    segments = excerpts.join(settled, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS, "excerpt.start", "shingles", "settled"
    )
    return similar_passages(segments, rule.width, rule.percent).withColumn(
        "end", F.col("start") + rule.words
    )
