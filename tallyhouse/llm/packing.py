"""Sequence packing of document pieces using best-fit decreasing bin packing.

Pieces are processed longest first, and each is assigned to the open sequence with the smallest remaining capacity
that fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity. The global packing plan
is therefore computed from the length histogram, in a number of steps that does not grow with the corpus. Each piece's
placement is then derived from its rank, regardless of partition, so sharding does not reduce packing efficiency.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.steps import keeps_only_result
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.storage.scratch import materialize


class OpenSequences:
    """Ranges of consecutive sequence ids, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        # Segment tree: each node holds the maximum remaining capacity of any sequence in its subtree.
        self._greatest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequence_ids: range) -> None:
        """Index sequences by their remaining capacity, skipping full ones."""
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as ``(free_space, sequence_ids)``, or return ``None`` if nothing fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequence_ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


class Placement(NamedTuple):
    """Assignment of the pieces ranked in ``[first_rank, end_rank)`` to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    first_offset: int


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield the placements for a histogram of piece lengths. Ranks start at 0 with the longest piece.

    Each length adds at most three sequence ranges, so there are at most ``3 * capacity**2`` placements,
    and in practice only a few per length.
    """
    open_sequences = OpenSequences(capacity)
    next_id = 0
    rank = 0
    for length, pending in sorted(histogram.items(), reverse=True):
        while pending:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequence_ids = best_fit
            else:
                free_space = capacity
                sequence_ids = range(
                    next_id, next_id - (-pending // (capacity // length))
                )
                next_id = sequence_ids.stop
            # Once a sequence receives a piece, it remains the best fit until no more pieces of this length fit.
            per_sequence = min(free_space // length, pending)
            num_used = min(len(sequence_ids), pending // per_sequence)
            yield Placement(
                length,
                rank,
                rank + num_used * per_sequence,
                sequence_ids.start,
                per_sequence,
                capacity - free_space,
            )
            open_sequences.add(free_space, sequence_ids[num_used:])
            open_sequences.add(
                free_space - per_sequence * length, sequence_ids[:num_used]
            )
            rank = rank + num_used * per_sequence
            pending = pending - num_used * per_sequence


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Ties in length are broken by ``doc_id`` and ``piece``,
    and every row gets its own position, including duplicates. Existing ``sequence_id`` and ``offset`` columns are
    replaced, and all other columns are passed through. Empty input returns an empty result.
    """
    content = F.struct(
        *(pieces[name] for name in pieces.drop("sequence_id", "offset").columns)
    )
    with_row_ids = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("row"), content.alias("content")
        )
    )
    placements = _assign_placements(
        with_row_ids.select("row", "content.length", "content.doc_id", "content.piece"),
        capacity,
    )
    return with_row_ids.join(placements.hint("shuffle_hash"), "row").select(
        "content.*", "sequence_id", "offset"
    )


@keeps_only_result
def _assign_placements(lengths: DataFrame, capacity: int) -> DataFrame:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in best_fit_decreasing(histogram, capacity)],
        schema,
    )

    ranked = with_running_totals(
        lengths, [F.desc("length"), "doc_id", "piece", "row"], taken=F.lit(1)
    )
    return (
        ranked.join(F.broadcast(lengths.sparkSession.createDataFrame(plan)), "length")
        .filter("taken > first_rank AND taken <= end_rank")
        .selectExpr(
            "row",
            "first_sequence + (taken - 1 - first_rank) DIV each AS sequence_id",
            "first_offset + (taken - 1 - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
