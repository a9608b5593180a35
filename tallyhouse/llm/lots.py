"""Batched hash lookups for rows that hold hundreds of hashes each, without shuffling one row per hash.

Adjacent rows are grouped into a *lot* of bounded size, and hashes are range-partitioned into buckets of bounded size.
A lot sends each bucket one request *packet* (a row of packed distinct hashes) and receives one response packet. This
avoids skew: a hash shared by a million rows is requested once per lot rather than once per row.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    from_binary,
    run_starts,
    to_binary,
)
from tallyhouse.llm.steps import keeps_only_result
from tallyhouse.llm.texts import Columns, map_batches
from tallyhouse.storage.scratch import materialize

# Named int64 arrays, each with one element per hash.
Values = Mapping[str, np.ndarray]
# Computes the per-hash values from a batch of rows and the offsets of their hashes.
ValuesFn = Callable[[pa.RecordBatch, np.ndarray], Values]
# Aggregates values by hash. Returns the aggregates sorted by hash, and each input hash's index into them.
CombineFn = Callable[[np.ndarray, Values], tuple[Values, np.ndarray]]

_HASHES_PER_BATCH = 2**18
# Use one bucket per lot up to this limit. Beyond it, buckets grow to the size of several lots to avoid tiny packets.
_SMALL_BUCKETS, _LOTS_PER_BUCKET = 256, 4
_INT64 = np.iinfo(np.int64)


class Lots:
    """Materialized ``rows`` with an ``id``, a ``lot`` and 64-bit hashes packed into the binary ``hash_column``."""

    def __init__(self, rows: DataFrame, hash_column: str):
        num_lots = rows.select("lot").distinct().count()
        self.rows = rows
        self._column = hash_column
        self._buckets = max(min(num_lots, _SMALL_BUCKETS), num_lots // _LOTS_PER_BUCKET)

    @classmethod
    def of(
        cls, rows: DataFrame, hash_column: str, size: int = _HASHES_PER_BATCH
    ) -> "Lots":
        """Group the rows into lots of about ``size`` hashes and materialize them."""

        def assign_lot_ids(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            base_id = TaskContext.get().partitionId() << 32
            hashes_seen = 0
            for batch in batches:
                offsets = hashes_seen + lengths_to_offsets(
                    pc.binary_length(batch[hash_column]).to_numpy() // 8
                )
                hashes_seen = offsets[-1]
                yield batch.append_column(
                    "lot", pa.array(base_id + offsets[:-1] // size)
                )
            pa.default_memory_pool().release_unused()

        return cls(
            materialize(
                rows.mapInArrow(
                    assign_lot_ids, StructType(list(rows.schema)).add("lot", "long")
                )
            ),
            hash_column,
        )

    def holders(self) -> DataFrame:
        """Return responses for hashes shared by multiple ids: count (``uses``), min id (``first``), max id (``last``)."""

        def initial_stats(rows: pa.RecordBatch, offsets: np.ndarray) -> Values:
            ids = np.repeat(rows["id"].to_numpy(), np.diff(offsets))
            return {"uses": np.ones_like(ids), "first": ids, "last": ids}

        def count_shared(
            hashes: np.ndarray, values: Values
        ) -> tuple[Values, np.ndarray]:
            stats, indices = _count_by_hash(hashes, values)
            return stats, np.where(
                (stats["first"] < stats["last"])[indices], indices, -1
            )

        return _combine_packets(
            self._packets(
                ["id"], initial_stats, _count_by_hash, ["uses", "first", "last"]
            ),
            count_shared,
        )

    def least(
        self, columns: Sequence[str], values_fn: ValuesFn, fields: Sequence[str]
    ) -> DataFrame:
        """Return responses with each hash's minimum values, computed from ``columns`` and ordered by ``fields``."""
        return _combine_packets(
            self._packets(columns, values_fn, _min_by_hash, fields), _min_by_hash
        )

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return responses from a lookup table with distinct hashes in its first column and integers in the rest."""
        key, *fields = lookup_df.columns
        bucket = F.shiftright((F.shiftright(key, 32) + 2**31) * self._buckets, 32)
        entries = materialize(
            lookup_df.select(
                bucket.alias("bucket"), F.col(key).alias("hashes"), *fields
            )
        )
        return _lookup_packets(
            self._packets([], lambda rows, offsets: {}, _min_by_hash, []), entries
        )

    def apply(
        self,
        responses: DataFrame,
        func: Callable[[pa.RecordBatch, np.ndarray, Values], Columns],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each lot's rows, hash offsets and per-hash response values (zero where missing)."""
        hash_column = self._column
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        fields = responses.drop("lot", "hashes").columns

        def process_lot(lot: pa.Table, packets: pa.Table) -> pa.Table:
            (rows,) = lot.combine_chunks().to_batches()
            hashes, offsets = from_binary(rows[hash_column], np.int64)
            indices = (
                pc.index_in(
                    pa.array(hashes), pa.array(_unpack_column(packets, "hashes")[0])
                )
                .fill_null(-1)
                .to_numpy()
            )
            values = {
                name: np.append(_unpack_column(packets, name)[0], 0)[indices]
                for name in fields
            }
            return pa.Table.from_pydict(dict(func(rows, offsets, values)), arrow_schema)

        return (
            self.rows.groupBy("lot")
            .cogroup(responses.groupBy("lot"))
            .applyInArrow(process_lot, schema)
        )

    def _packets(
        self,
        columns: Sequence[str],
        values_fn: ValuesFn,
        combine: CombineFn,
        fields: Sequence[str],
    ) -> DataFrame:
        """Build request packets: each lot's distinct ``hashes`` and pre-aggregated values, split by ``bucket``."""
        hash_column = self._column
        num_buckets = self._buckets

        def build_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                lot_ids = batch["lot"].to_numpy()
                lot_starts = np.flatnonzero(run_starts(lot_ids))
                for start, end in zip(lot_starts, [*lot_starts[1:], len(lot_ids)]):
                    hashes, offsets = from_binary(
                        batch[hash_column][start:end], np.int64
                    )
                    raw_values = values_fn(batch[start:end], offsets)
                    values, _ = combine(
                        hashes, {name: raw_values[name] for name in fields}
                    )
                    bucket_ids = ((values["hashes"] >> 32) + 2**31) * num_buckets >> 32
                    splits = np.flatnonzero(run_starts(bucket_ids))
                    packed = {
                        name: to_binary(array, np.append(splits, len(bucket_ids)))
                        for name, array in values.items()
                    }
                    yield {
                        "bucket": bucket_ids[splits],
                        "lot": np.full(len(splits), lot_ids[start]),
                        **packed,
                    }

        return map_batches(
            self.rows.select("lot", hash_column, *columns),
            build_packets,
            f"bucket long, {_packet_schema(fields)}",
        )


@keeps_only_result
def _combine_packets(packets: DataFrame, combine: CombineFn) -> DataFrame:
    """Aggregate each bucket's request packets with ``combine`` and return the responses."""
    fields = packets.drop("bucket", "lot", "hashes").columns

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        hashes, offsets = _unpack_column(bucket, "hashes")
        return _build_responses(
            bucket,
            offsets,
            *combine(
                hashes, {name: _unpack_column(bucket, name)[0] for name in fields}
            ),
        )

    return packets.groupBy("bucket").applyInArrow(
        aggregate_bucket, _packet_schema(fields)
    )


@keeps_only_result
def _lookup_packets(packets: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up each bucket's requested hashes in ``entries`` and return the responses."""
    fields = entries.drop("bucket", "hashes").columns

    def look_up_bucket(bucket: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        (hashes, offsets), bucket_entries = _unpack_column(
            bucket, "hashes"
        ), bucket_entries.sort_by("hashes")
        lookup = {
            name: bucket_entries[name].to_numpy().astype(np.int64)
            for name in ("hashes", *fields)
        }
        return _build_responses(
            bucket, offsets, lookup, find_sorted(lookup["hashes"], hashes)
        )

    return (
        packets.groupBy("bucket")
        .cogroup(entries.groupBy("bucket"))
        .applyInArrow(look_up_bucket, _packet_schema(fields))
    )


def _packet_schema(fields: Sequence[str]) -> str:
    return ", ".join(["lot long", *(f"{name} binary" for name in ("hashes", *fields))])


def _unpack_column(packets: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    if not packets.num_rows:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    return from_binary(packets[name].combine_chunks(), np.int64)


def _count_by_hash(hashes: np.ndarray, values: Values) -> tuple[Values, np.ndarray]:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    full_array = partial(np.full_like, unique_hashes)
    stats = {
        "hashes": unique_hashes,
        "uses": full_array(0),
        "first": full_array(_INT64.max),
        "last": full_array(_INT64.min),
    }
    for name, ufunc in (("uses", np.add), ("first", np.minimum), ("last", np.maximum)):
        ufunc.at(stats[name], inverse, values[name])
    return stats, inverse


def _min_by_hash(hashes: np.ndarray, values: Values) -> tuple[Values, np.ndarray]:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    minimums = {"hashes": unique_hashes}
    tied = np.arange(len(hashes))
    for name, array in values.items():
        minimums[name] = np.full_like(unique_hashes, _INT64.max)
        np.minimum.at(minimums[name], inverse[tied], array[tied])
        tied = tied[array[tied] == minimums[name][inverse[tied]]]
    return minimums, inverse


def _build_responses(
    packets: pa.Table, offsets: np.ndarray, lookup: Values, indices: np.ndarray
) -> pa.Table:
    """Build each packet's response from the ``lookup`` values at ``indices``, omitting hashes with index -1."""
    matched, offsets = indices[indices >= 0], lengths_to_offsets(indices >= 0)[offsets]
    packed = {
        name: to_binary(values[matched], offsets) for name, values in lookup.items()
    }
    return pa.table({"lot": packets["lot"], **packed}).filter(np.diff(offsets) > 0)
