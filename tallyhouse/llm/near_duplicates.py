"""Near-duplicate document clustering with HyperMinHash LSH, verified against the full shingle sets.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes with a matching band of registers share an LSH bucket. Each is paired only with its bucket's leader.
3. A pair becomes an edge if its collision-corrected Jaccard estimate is not far below the threshold and its exact
   similarity meets it.
4. If a bucket's non-leader members are still in different components, an edge between them may be missing. Those
   nodes go through an exact prefix filter, and the resulting candidate pairs are verified as in step 3.

As a result, no bucket is capped, collected in a single task, or expanded into all of its pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import hyperminhash
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    list_sums,
    mix64,
    parent_indices,
    run_starts,
    to_binary,
    to_lists,
    window_hashes,
)
from tallyhouse.llm.corpus import KEY_COLUMNS, to_keyed_documents
from tallyhouse.llm.steps import keeps_only_result
from tallyhouse.llm.texts import Columns, Texts, map_batches, text_struct_column
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.keyed import lookup_join, join_materialised_lookup
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# False-negative rate for a pair exactly at the threshold. It drops steeply at higher similarities.
_MISS_RATE = 1e-5
# Pairs estimated up to this many standard deviations below the threshold are still verified.
_ESTIMATE_TOLERANCE = 5
_SKETCH_BATCH_SIZE = 1024


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, and per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    hashes, offsets = texts.lower().word_hashes()
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
    shingles, offsets = window_hashes(
        padded, lengths_to_offsets(word_counts + padding), width
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_starts(shingles, parent_indices(offsets))
    return shingles[is_first], lengths_to_offsets(list_sums(is_first, offsets))


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are connected if the Jaccard similarity of their :func:`shingle_sets` is at least ``percent``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for rows with that id. Null
    texts and texts without words match nothing. Rows that share an id are each evaluated on their own text. A row
    with a null id is kept only if every id in its component is null.
    Texts are never truncated, empty input returns an empty result, and other columns are ignored.
    """
    return _assign_components(docs, width, percent).drop(*KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, unchanged. Repeated rows are deduplicated."""
    kept_keys = (
        _assign_components(docs, width, percent)
        .filter("kept")
        .select(KEY_COLUMNS)
        .distinct()
    )
    return (
        to_keyed_documents(docs)
        .drop("text")
        .dropDuplicates(KEY_COLUMNS)
        .join(kept_keys, KEY_COLUMNS, "semi")
        .select("document.*")
    )


@keeps_only_result
def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def compute_sketches(texts: Texts) -> Columns:
        shingles, offsets = shingle_sets(texts, width)
        fingerprints = np.column_stack(
            [list_sums(shingles, offsets), list_sums(mix64(shingles), offsets)]
        )
        row_offsets = np.arange(len(offsets))
        return {
            "size": np.diff(offsets),
            "fingerprint": to_binary(fingerprints.ravel(), 2 * row_offsets),
            "registers": to_binary(
                hyperminhash.sketch(shingles, offsets).ravel(),
                hyperminhash.NUM_BUCKETS * row_offsets,
            ),
        }

    texts = to_keyed_documents(docs).select(*KEY_COLUMNS, "document.doc_id", "text")
    sketch_col = text_struct_column(
        F.col("text"),
        compute_sketches,
        "size long, fingerprint binary, registers binary",
    )
    sketches = materialize(
        texts.select(*KEY_COLUMNS, "doc_id", sketch_col.alias("sketch")).select(
            *KEY_COLUMNS,
            "doc_id",
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    nodes = materialize(
        sketches.filter(F.col("size") > 0)
        .groupBy("fingerprint")
        .agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    )
    roots = _cluster_nodes(sketches, nodes, texts, width, percent)
    labeled_nodes = materialize(_with_root(nodes, roots))
    min_ids = labeled_nodes.groupBy("root").agg(F.min("first_id").alias("smallest"))
    min_id_by_fingerprint = lookup_join(labeled_nodes, min_ids, "root").select(
        "fingerprint", "smallest"
    )
    component_id = F.coalesce("smallest", "doc_id")
    return lookup_join(sketches, min_id_by_fingerprint, "fingerprint", "left").select(
        *KEY_COLUMNS,
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each ``node``. An isolated node is its own root."""
    return join_materialised_lookup(df, roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _component_roots(edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(edges.toDF("name", "other")).toDF("node", "root")
    )


def _cluster_nodes(
    sketches: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``(node, root)`` rows, where nodes share a root if and only if they are connected."""
    members = _bucket_members(sketches.join(nodes, "node", "semi"), percent)

    def compute_shingles(batch: Texts) -> Columns:
        shingles, offsets = shingle_sets(batch, width)
        return {"shingles": to_lists(shingles.view(np.int64), offsets)}

    candidate_nodes = members.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    shingles = text_struct_column(
        F.col("text"), compute_shingles, "shingles array<long>"
    )["shingles"]
    candidates = materialize(
        texts.drop("doc_id")
        .dropDuplicates(KEY_COLUMNS)
        .join(sketches.join(candidate_nodes, "node", "semi"), KEY_COLUMNS)
        .select("node", "size", "registers", shingles.alias("shingles"))
    )
    edges = materialize(
        _verify_pairs(
            members.select("node", F.col("leader").alias("other")), candidates, percent
        )
    )
    roots = _component_roots(edges)

    labeled_members = materialize(_with_root(members, roots))
    split_buckets = (
        labeled_members.groupBy("band")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        lookup_join(labeled_members, split_buckets, "band")
        .select("node", "root")
        .distinct()
    )
    candidate_pairs = _cross_component_candidates(
        candidates.drop("registers").join(unresolved_nodes, "node"), percent
    )
    new_edges, metrics = materialize_with_metrics(
        _verify_pairs(candidate_pairs, candidates, percent), links=F.count("*")
    )
    return _component_roots(roots.union(new_edges)) if metrics["links"] else roots


@keeps_only_result
def _bucket_members(sketches: DataFrame, percent: int) -> DataFrame:
    """Return ``(band, node, leader)`` for every non-leader member of each LSH bucket.

    The leader is the member with the largest total bucket size. Among edited copies of a text, this is the least
    edited copy, which most of the others match.
    """
    rows_per_band = hyperminhash.rows_per_band(percent / 100, _MISS_RATE)

    def explode_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SKETCH_BATCH_SIZE):
                chunk = batch.slice(start, _SKETCH_BATCH_SIZE)
                keys = hyperminhash.band_keys(
                    _decode_registers(chunk["registers"]), rows_per_band
                )
                yield {
                    "band": keys.ravel().view(np.int64),
                    "node": np.repeat(chunk["node"], keys.shape[1]),
                }

    bands = materialize(
        map_batches(
            sketches.select("node", "registers"), explode_bands, "band long, node long"
        )
    )
    members = materialize(
        lookup_join(bands, bands.groupBy("band").count().filter("count > 1"), "band")
    )
    leader_scores = members.groupBy("node").agg(F.sum("count").alias("pull"))
    leader = F.max_by("node", F.struct("pull", "node")).alias("leader")
    leaders = members.join(leader_scores, "node").groupBy("band").agg(leader)
    return (
        lookup_join(members, leaders, "band")
        .filter("node != leader")
        .select("band", "node", "leader")
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return from_binary(column, np.uint16)[0].reshape(-1, hyperminhash.NUM_BUCKETS)


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` on both ``node`` and ``other``, prefixing the latter's columns with ``other_``."""
    other_details = details.toDF(
        "other", *(f"other_{name}" for name in details.columns[1:])
    )
    return join_materialised_lookup(
        join_materialised_lookup(pairs, details, "node"), other_details, "other"
    )


def _verify_pairs(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Return the ``(node, other)`` pairs that meet the threshold, filtering on sketches before joining full sets."""
    threshold = percent / 100

    @F.arrow_udf("boolean")
    def passes_sketch_filter(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        estimate, num_buckets = hyperminhash.estimate_jaccard(
            _decode_registers(left),
            _decode_registers(right),
            left_size.to_numpy(),
            right_size.to_numpy(),
        )
        return pa.array(
            estimate
            >= threshold
            - _ESTIMATE_TOLERANCE * np.sqrt(threshold * (1 - threshold) / num_buckets)
        )

    with_sketches = _join_pair_details(
        pairs.distinct(), candidates.select("node", "size", "registers")
    )
    prefiltered = with_sketches.filter(
        passes_sketch_filter("registers", "other_registers", "size", "other_size")
    )
    with_shingles = _join_pair_details(
        prefiltered.select("node", "other", "size", "other_size"),
        candidates.select("node", "shingles"),
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    return with_shingles.filter(
        (100 + percent) * overlap >= percent * F.expr("size + other_size")
    ).select("node", "other")


def _cross_component_candidates(node_sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``(node, other)`` pairs from different components that pass an exact prefix filter.

    Only shingles that occur in multiple components can contribute to such a pair's overlap. If a set has ``rest`` of
    them from the pair's rarest common shingle onward, the overlap is at most ``rest``, which bounds the other set's size.
    """
    postings = materialize(node_sets).select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), (F.min("root") < F.max("root")).alias("shared")
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("sets"), "shingle"))
        .cast("long")
    )
    prefixes = materialize(
        lookup_join(postings, shingle_stats.filter("shared"), "shingle")
        .withColumn("rest", suffix_length)
        .filter(100 * F.col("rest") >= percent * F.col("size"))
        .selectExpr(
            "shingle",
            "node",
            "root",
            "size",
            f"{100 + percent} * rest DIV {percent} - size AS largest",
        )
    )
    # The smaller set of a pair must allow a match of its own size. Sets with the same component and size are first
    # joined as a single cohort, so a large component is only expanded if an edge to it is possible.
    smaller_side = prefixes.filter("largest >= size").toDF(
        "shingle", "other", "other_root", "other_size", "other_largest"
    )
    cohort_keys = ["shingle", "other_root", "other_size"]
    cohorts = smaller_side.groupBy(cohort_keys).agg(
        F.max("other_largest").alias("cohort_largest")
    )
    cohort_matches = lookup_join(prefixes, cohorts, "shingle").filter(
        "root != other_root AND other_size <= least(size, largest) AND size <= cohort_largest"
    )
    return (
        join_materialised_lookup(cohort_matches, smaller_side, cohort_keys)
        .filter("size <= other_largest")
        .select("node", "other")
    )
