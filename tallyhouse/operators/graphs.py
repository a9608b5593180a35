"""Graph algorithms based on pointer jumping, with an iteration count logarithmic in path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import explode_records
from tallyhouse.storage.scratch import materialize_with_metrics

# Each pass multiplies the traversed path length by _JUMPS_PER_PASS + 1.
_JUMPS_PER_PASS = 3


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow ``(name, target)`` edges to find each node's ``root``. Expects one row per name.

    A path that enters a cycle resolves to the minimum name in that cycle.
    """
    paths = edges.select(
        "name", "target", F.col("name").alias("least"), F.lit(False).alias("ended")
    )
    while True:
        paths, metrics = materialize_with_metrics(
            paths, walking=F.count_if(~F.col("ended"))
        )
        if not metrics["walking"]:
            return paths.select("name", F.col("target").alias("root"))
        active_paths = paths.filter(~F.col("ended"))
        for _ in range(_JUMPS_PER_PASS):
            active_paths = _jump_pointers(active_paths, paths)
        paths = paths.filter("ended").unionByName(active_paths)


def _jump_pointers(active_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each active path with the path that starts at its target.

    For cycle detection, each path tracks the minimum name visited before its target. If both paths have the same
    minimum, that node is visited twice with nothing smaller in between, so it is the minimum of a cycle.
    """
    next_paths = paths.select(
        F.col("name").alias("target"),
        F.struct("target", "least", "ended").alias("onward"),
    )
    at_root = F.col("ended") | F.col("onward").isNull()
    is_cycle = F.col("least") == F.col("onward.least")
    return active_paths.join(next_paths, "target", "left").select(
        "name",
        F.when(at_root, F.col("target"))
        .when(is_cycle, F.col("least"))
        .otherwise(F.col("onward.target"))
        .alias("target"),
        F.least("least", "onward.least").alias("least"),
        (at_root | is_cycle | F.col("onward.ended")).alias("ended"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``(name, other)`` edges with a ``root`` identifying its component.

    Links each node to its minimum neighbour, contracts each resulting group into a single node, and recurses
    on the edges between groups. Each level at least halves the number of nodes.
    """
    src, dst = F.col("name"), F.col("other")
    edges, metrics = materialize_with_metrics(
        edges.filter(src != dst), edges=F.count("*")
    )
    if not metrics["edges"]:
        return edges.select("name", dst.alias("root"))

    symmetric_edges = edges.select(
        explode_records([{"name": src, "other": dst}, {"name": dst, "other": src}])
    )
    roots = resolve_roots(
        symmetric_edges.groupBy("name").agg(F.min("other").alias("target"))
    )
    contracted_edges = (
        edges.join(roots, "name")
        .join(roots.toDF("other", "other_root"), "other")
        .select(
            F.least("root", "other_root").alias("name"),
            F.greatest("root", "other_root").alias("other"),
        )
        .distinct()
    )
    merged_roots = connected_components(contracted_edges).toDF("root", "merged_root")
    return roots.join(merged_roots, "root", "left").select(
        "name", F.coalesce("merged_root", "root").alias("root")
    )
