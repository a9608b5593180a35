"""Exact set-similarity join over the passages in text segments, using prefix filtering.

Only shingles that also occur under another id can contribute to an overlap, so each passage is reduced to a signature
(the ``form`` column): those shingles (``members``) and the size of its full set. Copies, and variants whose edits
occur in no other text, share a signature and are compared once. With shingles ordered from rare to frequent, the
first one that two similar signatures share must start a long enough suffix in both. Signatures are therefore joined
only on their prefix shingles (``probes``).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    blocks,
    lengths_to_offsets,
    coverage_counts,
    from_binary,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
    to_binary,
    to_lists,
)
from tallyhouse.llm.corpus import KEY_COLUMNS
from tallyhouse.llm.lots import Lots, Values
from tallyhouse.llm.spans import SPANS_TYPE, from_spans
from tallyhouse.llm.steps import keeps_only_result
from tallyhouse.llm.texts import Columns, map_batches
from tallyhouse.operators.keyed import lookup_join, join_materialised_lookup
from tallyhouse.storage.scratch import materialize

# ``bits`` is an XOR bitmap of the members. A probe's ``rest`` is its suffix length, including the probe itself.
_SHINGLE_SET_SCHEMA = (
    "id long, variant long, start long, form long, size long, bits long, "
    "members binary, probes array<struct<shingle: long, rest: long>>"
)
# Per shingle: its frequency (``uses``) if shared by multiple ids, and whether an ``earlier`` or ``later`` id has it.
_SEGMENT_SCHEMA = (
    f"id long, variant long, start long, shingles binary, settled {SPANS_TYPE}, lot long, "
    "uses binary, earlier binary, later binary"
)
_SHINGLES_AT_ONCE = 2**16
_PASSAGES_AT_ONCE = 2**11

# Maps a block of segments and their offsets to four values per position: whether a passage may start there, whether
# the shingle is a member, the maximum set size for which it may be a probe, and the minimum set size on the other side.
JoinSideFn = Callable[[pa.RecordBatch, np.ndarray], tuple[np.ndarray, ...]]


@keeps_only_result
def similar_passages(stretches: DataFrame, width: int, percent: int) -> DataFrame:
    """Find passages with at least ``percent`` Jaccard similarity to a passage with a smaller id.

    Each input segment has ``KEY_COLUMNS``, its ``start`` in the text, its 64-bit ``shingles`` and the text's ``settled``
    spans. Passages that start in those spans are used only as sources. A passage is any ``width`` consecutive shingles.
    Returns ``KEY_COLUMNS``, ``start`` and the smallest matching ``source_id`` for each matched passage.
    """

    def query_side(rows: pa.RecordBatch, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        *endpoints, span_offsets = from_spans(rows["settled"])
        segment_idx = parent_indices(span_offsets)
        num_shingles = bounds[-1]
        shifts = bounds[segment_idx] - rows["start"].to_numpy()[segment_idx]
        coverage = coverage_counts(
            *(
                (pos + shifts).clip(bounds[segment_idx], bounds[segment_idx + 1])
                for pos in endpoints
            ),
            num_shingles,
        )
        return (
            coverage == 0,
            from_binary(rows["earlier"], bool)[0],
            np.full(num_shingles, width),
            np.zeros(num_shingles),
        )

    def source_side(rows: pa.RecordBatch, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        sizes = (
            from_binary(rows[name], np.int32)[0] for name in ("largest", "smallest")
        )
        return np.ones(bounds[-1], bool), from_binary(rows["later"], bool)[0], *sizes

    lots = Lots(_with_shared_shingles(stretches), "shingles")
    queries = materialize(_passage_shingle_sets(lots.rows, query_side, width, percent))
    max_size = F.expr(
        f"max(nvl(rest * {100 + percent} DIV nullif({percent}, 0) - size, {width})) AS largest"
    )
    size_limits = (
        queries.select("size", F.inline("probes"))
        .groupBy("shingle")
        .agg(max_size, F.min("size").alias("smallest"))
    )
    source_segments = lots.apply(
        lots.look_up(size_limits),
        _with_size_bounds,
        f"{_SEGMENT_SCHEMA}, largest binary, smallest binary",
    )
    source_passages = _passage_shingle_sets(
        source_segments, source_side, width, percent
    )
    signature_aggs = (
        F.first(name).alias(name) for name in ("size", "bits", "members", "probes")
    )
    sources = materialize(
        source_passages.groupBy("form").agg(F.min("id").alias("id"), *signature_aggs)
    )
    matched = lookup_join(
        queries, _find_earliest_match(queries, sources, percent), "form"
    )
    return matched.filter("id > source_id").select(*KEY_COLUMNS, "source_id", "start")


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check whether two sets reach ``percent`` Jaccard similarity, given their overlap and the sum of their sizes."""
    return overlap * (100 + percent) >= size_sum * percent


def _iter_segment_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of segments along with their decoded shingles and offsets."""
    for batch in batches:
        for block in blocks(
            np.diff(from_binary(batch["shingles"], np.int64)[1]), _SHINGLES_AT_ONCE
        ):
            yield batch[block], *from_binary(batch["shingles"][block], np.int64)


@keeps_only_result
def _with_shared_shingles(stretches: DataFrame) -> DataFrame:
    """Group segments into lots and flag shingles shared with other ids, returning ``_SEGMENT_SCHEMA`` rows."""

    def flag_shared(rows: pa.RecordBatch, bounds: np.ndarray, stats: Values) -> Columns:
        ids = np.repeat(rows["id"].to_numpy(), np.diff(bounds))
        is_shared = stats["uses"] > 0
        return dict(zip(rows.column_names, rows.columns)) | {
            # float32 is enough: frequencies only order the shingles, and any order works if all passages use it.
            "uses": to_binary(stats["uses"].astype(np.float32), bounds),
            "earlier": to_binary(is_shared & (stats["first"] < ids), bounds),
            "later": to_binary(is_shared & (stats["last"] > ids), bounds),
        }

    lots = Lots.of(stretches, "shingles")
    return lots.apply(lots.holders(), flag_shared, _SEGMENT_SCHEMA)


def _with_size_bounds(
    rows: pa.RecordBatch, bounds: np.ndarray, wanted: Values
) -> Columns:
    """Keep the segments that contain a query probe, adding per-position ``largest`` and ``smallest`` size bounds."""
    sizes = {
        name: to_binary(values.astype(np.int32), bounds)
        for name, values in wanted.items()
    }
    matched = np.flatnonzero(list_sums(wanted["smallest"], bounds))
    return {
        name: column.take(matched)
        for name, column in (dict(zip(rows.column_names, rows.columns)) | sizes).items()
    }


def _passage_shingle_sets(
    stretches: DataFrame, side_fn: JoinSideFn, width: int, percent: int
) -> DataFrame:
    """Return a ``_SHINGLE_SET_SCHEMA`` row for each passage on one side of the join that has at least one probe."""

    def build_signatures(
        rows: pa.RecordBatch, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[Columns]:
        is_valid_start, is_member, max_size, min_size = side_fn(rows, bounds)
        num_shingles = len(shingles)
        segment_idx = parent_indices(bounds)
        order = np.lexsort((shingles, from_binary(rows["uses"], np.float32)[0]))
        ranks = np.argsort(order)
        ends = np.arange(1, num_shingles + 1)
        # Deduplicate shingles within each passage by counting only their first occurrence.
        previous = np.where(run_starts(shingles[order]), -1, np.roll(order, 1))[ranks]
        min_starts = np.maximum(previous + 1, ends - width)
        sizes = coverage_counts(min_starts, ends, num_shingles)
        counts = coverage_counts(min_starts[is_member], ends[is_member], num_shingles)
        candidates = concat_ranges(
            bounds[:-1], (np.diff(bounds) - width + 1).clip(min=0)
        )
        candidates = candidates[
            (is_valid_start & (100 * counts >= percent * sizes))[candidates]
        ]

        for starts in np.split(
            candidates, range(_PASSAGES_AT_ONCE, len(candidates), _PASSAGES_AT_ONCE)
        ):
            starts = starts[
                max_size[starts[:, None] + np.arange(width)].max(axis=1)
                >= sizes[starts]
            ]
            positions = starts[:, None] + np.arange(width)
            is_counted = is_member[positions] & (
                min_starts[positions] <= starts[:, None]
            )
            sorted_ranks = np.sort(
                np.where(is_counted, ranks[positions], num_shingles), axis=1
            )
            positions = order[sorted_ranks[sorted_ranks < num_shingles]]
            member_offsets = lengths_to_offsets(counts[starts])
            passage_idx = parent_indices(member_offsets)
            members = shingles[positions]
            suffix_length = member_offsets[passage_idx + 1] - np.arange(len(positions))
            size = sizes[starts][passage_idx]
            within_limits = (size <= max_size[positions]) & _meets_jaccard_threshold(
                suffix_length, size + min_size[positions], percent
            )
            is_probe = within_limits & (100 * suffix_length >= percent * size)
            probe_offsets = lengths_to_offsets(is_probe)[member_offsets]
            probes = pa.StructArray.from_arrays(
                [members[is_probe], suffix_length[is_probe]], ["shingle", "rest"]
            )
            prefix_xor = np.bitwise_xor.accumulate(np.append(0, 1 << (members & 63)))[
                member_offsets
            ]
            columns = {
                **{name: rows[name].take(segment_idx[starts]) for name in KEY_COLUMNS},
                "start": starts
                + (rows["start"].to_numpy() - bounds[:-1])[segment_idx[starts]],
                "form": list_sums(members, member_offsets)
                + mix64(sizes[starts]).view(np.int64),
                "size": sizes[starts],
                "bits": prefix_xor[1:] ^ prefix_xor[:-1],
                "members": to_binary(members, member_offsets),
                "probes": to_lists(probes, probe_offsets),
            }
            yield {
                name: column.take(np.flatnonzero(np.diff(probe_offsets)))
                for name, column in columns.items()
            }

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_segment_blocks(batches):
            yield from build_signatures(*block)

    return map_batches(stretches, process_batches, _SHINGLE_SET_SCHEMA)


def _intersection_size(left_col: str, right_col: str) -> Column:
    """Count the shingles shared by two binary-encoded set columns."""

    @F.arrow_udf("long")
    def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        overlap = np.zeros(len(left), np.int64)
        for block in blocks(np.diff(from_binary(left, np.int64)[1]), _SHINGLES_AT_ONCE):
            side_values, side_offsets = zip(
                *(from_binary(side[block], np.int64) for side in (left, right))
            )
            shingles = np.concatenate(side_values)
            pair_idx = np.concatenate(
                [parent_indices(offsets) for offsets in side_offsets]
            )
            keys = np.sort(pair_idx << 32 | np.unique(shingles, return_inverse=True)[1])
            overlap[block] = np.bincount(
                keys[~run_starts(keys)] >> 32, minlength=block.stop - block.start
            )
        return pa.array(overlap)

    return count_overlap(left_col, right_col)


def _find_earliest_match(
    queries: DataFrame, sources: DataFrame, percent: int
) -> DataFrame:
    """Return the smallest ``source_id`` that meets the similarity threshold for each query ``form``."""

    def explode_probes(signatures: DataFrame) -> DataFrame:
        return signatures.select(
            "id",
            "form",
            "size",
            "bits",
            F.expr("length(members) DIV 8 AS count"),
            F.inline("probes"),
        )

    def add_source_prefix(rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed(
            {name: f"source_{name}" for name in rows.columns if name != "shingle"}
        )

    source_probes = add_source_prefix(explode_probes(sources))
    size_sum = F.col("size") + F.col("source_size")
    min_source_sizes = source_probes.groupBy("shingle").agg(
        F.min("source_size").alias("source_size")
    )
    query_probes = lookup_join(
        explode_probes(queries), min_source_sizes, "shingle"
    ).filter(_meets_jaccard_threshold(F.col("rest"), size_sum, percent))
    query_probes = materialize(
        query_probes.groupBy("shingle", "rest", "form", "size", "bits", "count").agg(
            F.max("id").alias("id")
        )
    )
    # Bitmap filter: each differing bit implies a member that is in only one of the two sets.
    max_overlap = F.expr(
        "least(rest, source_rest, (count + source_count - bit_count(bits ^ source_bits)) DIV 2)"
    )
    candidates = join_materialised_lookup(
        query_probes, source_probes, "shingle"
    ).filter(
        F.expr("id > source_id")
        & _meets_jaccard_threshold(max_overlap, size_sum, percent)
    )
    pairs = materialize(candidates.select("form", "source_form").distinct())

    paired_queries = lookup_join(queries, pairs.select("form").distinct(), "form")
    with_query_members = lookup_join(
        pairs,
        paired_queries.select("form", "size", "members").dropDuplicates(["form"]),
        "form",
    )
    return (
        join_materialised_lookup(
            with_query_members, add_source_prefix(sources), "source_form"
        )
        .filter(
            _meets_jaccard_threshold(
                _intersection_size("members", "source_members"), size_sum, percent
            )
        )
        .groupBy("form")
        .agg(F.min("source_id").alias("source_id"))
    )
