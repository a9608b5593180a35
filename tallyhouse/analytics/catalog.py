"""Entity resolution for products that are ranked separately because of name variants, renames or typos.

Sales are aggregated by exact name first, so the cost of name matching depends only on catalogue size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.names import normal_name
from tallyhouse.operators.gold import product_totals, with_product_rank
from tallyhouse.operators.graphs import connected_components, resolve_roots
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.storage.scratch import materialize


def name_variants(silver: DataFrame) -> DataFrame:
    """Return product names that differ from another only in case, whitespace or Unicode form.

    ``preferred_name`` is the variant with the most sales, and ``merged_revenue`` is the total across all variants.
    """
    variant_totals = materialize(
        silver.groupBy("product")
        .agg(F.count("*").alias("sales"), total("revenue").alias("total_revenue"))
        .withColumn("normal_name", normal_name(F.col("product")))
    )
    variant_groups = (
        variant_totals.groupBy("normal_name")
        .agg(
            F.count("*").alias("spellings"),
            _top_product_by("sales").alias("preferred_name"),
            total("total_revenue").alias("merged_revenue"),
        )
        .filter(F.col("spellings") > 1)
    )
    return lookup_join(variant_totals, variant_groups, "normal_name").select(
        "product", "normal_name", "preferred_name", "total_revenue", "merged_revenue"
    )


def current_names(renames: DataFrame) -> DataFrame:
    """Resolve each renamed ``name`` to its current name, ``root``, following the latest rename at each step."""
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("renamed_at")
    return resolve_roots(
        renames.filter(F.col("old_name") != F.col("new_name"))
        .groupBy(F.col("old_name").alias("name"))
        .agg(F.min_by("new_name", F.struct(age, "new_name")).alias("target"))
    )


def product_totals_by_current_name(silver: DataFrame, renames: DataFrame) -> DataFrame:
    """Rank products under their current names, counting the distinct names in silver that map to each."""
    return with_product_rank(
        product_totals(silver)
        .join(current_names(renames), F.col("product") == F.col("name"), "left")
        .groupBy(F.coalesce("root", "product").alias("product"))
        .agg(
            F.count("*").alias("name_count"),
            total("total_revenue").alias("total_revenue"),
            F.sum("total_units").alias("total_units"),
        )
    )


def typo_groups(silver: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster product names linked by typos, labelling each cluster with its highest-revenue name.

    Names shorter than ``min_length`` are excluded because they can be one edit apart by chance.
    """
    products = materialize(
        product_totals(silver)
        .drop("total_units")
        .filter(F.length("product") >= min_length)
    )
    components = connected_components(
        typo_edges(products.select(F.col("product").alias("name")))
    )
    members = materialize(
        products.join(components.withColumnRenamed("name", "product"), "product")
    )
    group_totals = members.groupBy("root").agg(
        _top_product_by("total_revenue").alias("group_name"),
        F.count("*").alias("group_size"),
        total("total_revenue").alias("group_revenue"),
    )
    return lookup_join(members, group_totals, "root").drop("root")


def typo_edges(names: DataFrame) -> DataFrame:
    """Return ``(name, other)`` edges that connect exactly the distinct names within edit distance 1.

    Two names are one edit apart when they share the prefix and suffix around one position of the longer name.
    All names with the same prefix and suffix are therefore connected, so each gets a single edge to the
    smallest name instead of an edge to every other. To avoid checking every position of every name, a blocking
    pass masks whole segments, hashes the remainder, and keeps only segments whose hash matches another name's.
    """
    name = F.col("name")
    size = F.col("size")
    start = F.col("start")
    width = F.col("width")
    # Emit each name at its own length and at length + 1, so it can also match names one character longer.
    segments = materialize(
        names.withColumn("size", F.explode(F.array(F.length(name), F.length(name) + 1)))
        .filter(size > 0)
        .withColumn("width", F.ceil(F.sqrt(size)).cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), size - 1, width)))
        .withColumn("end", F.least(start + width, size))
        .withColumn(
            "outside", F.xxhash64(size, *_prefix_and_suffix(start, F.col("end")))
        )
    )
    shared_hashes = segments.groupBy("outside").count().filter(F.col("count") > 1)
    position = F.col("position")
    # Names with the same prefix and suffix differ in one character, so the alphabet bounds the partition size.
    prefix_suffix_window = Window.partitionBy(
        *_prefix_and_suffix(position, position + 1)
    )
    return (
        lookup_join(segments, shared_hashes, "outside", "left_semi")
        .withColumn("position", F.explode(F.sequence(start, F.col("end") - 1)))
        .select(name, F.min(name).over(prefix_suffix_window).alias("other"))
        .filter(name != F.col("other"))
    )


def _prefix_and_suffix(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the prefix of ``name`` before ``start`` and its suffix from ``end``, treating its length as ``size``."""
    return F.left("name", start), F.right("name", F.col("size") - end)


def _top_product_by(measure: str) -> Column:
    """Return the product with the highest ``measure``, breaking ties by ascending code point order."""
    return F.min_by("product", F.struct(-F.col(measure), "product"))
