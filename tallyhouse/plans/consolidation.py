"""Consolidate the extract, raw deliveries, reseller sales and live feed, whose ids may collide, into one warehouse."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import (
    BRONZE,
    LAYERS,
    SALE_COLUMNS,
    SALE_TYPES,
    SALE_VALUES,
)
from tallyhouse.functions.logic import any_null, first_label
from tallyhouse.functions.money import total
from tallyhouse.operators import intake
from tallyhouse.operators.keyed import (
    lookup_join,
    find_candidate_duplicate_ids,
    split_by_key_filter,
)
from tallyhouse.plans.layers import BUILT_FROM, overwrite_layer, rebuild_layers
from tallyhouse.sources.star_schema import with_surrogate_key
from tallyhouse.storage.history import Run
from tallyhouse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tallyhouse.storage.warehouse import Warehouse

SOURCES = ("source_sales", "raw_sales", "reseller_sales", "sale_feed")
DROPPED_ROWS = "dropped_source_rows"
CONFLICTING_COPIES = "conflicting_copies"

# A key modulo this step is its source's 1-based position in SOURCES, or zero for a sequentially assigned key.
_KEY_STEP = len(SOURCES) + 1
# Snapshot note recording the bronze and silver versions in which every key is unique and follows that scheme.
_KEYED_VERSIONS = "keyed_versions"


@scratch_scope()
def consolidate_sources(
    warehouse: Warehouse,
    source_sales: DataFrame,
    raw_sales: DataFrame,
    reseller_sales: DataFrame,
    sale_feed: DataFrame,
) -> None:
    """Overwrite all layers. Bronze stores a surrogate key with each sale's ``source``, ``reseller`` and ``source_id``.

    Rows are written to ``dropped_source_rows`` as strings if they are malformed, are superseded by a later raw
    delivery, or are conflicting duplicates within one of the other sources. Surrogate keys are deterministic.
    """
    feed_df = sale_feed.withColumn("sale_date", F.col("sold_at").cast("date"))
    typed_dfs = [
        _cast_to_bronze_schema(source_sales),
        intake.parse_sales(raw_sales),
        _cast_to_bronze_schema(reseller_sales, "reseller"),
        _cast_to_bronze_schema(feed_df),
    ]
    # Parsing strings is the expensive part of each pass over the sources, so materialize the result once.
    raw_index = SOURCES.index("raw_sales")
    typed_dfs[raw_index] = materialize(
        typed_dfs[raw_index].select(*SALE_COLUMNS, "row_id", "delivered", "fault")
    )
    tagged_dfs = (
        df.withColumn("source", F.lit(name)) for name, df in zip(SOURCES, typed_dfs)
    )
    unique_df, candidates_df = _split_unique_rows(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
    )
    is_accepted, run = F.col("reason").isNull(), Run()
    # An accepted row represents all versions of its sale. Double counting means tied row ids and a duplicate key.
    has_ties = F.sum(F.when(is_accepted, F.col("versions"))) > F.count("versions")
    classified_df, metrics = materialize_with_metrics(
        _with_drop_reasons(materialize(candidates_df)), ties=has_ties
    )

    dropped_df = classified_df.filter(~is_accepted).select(
        "source", "reseller", "row_id", "delivered.*", "reason"
    )
    warehouse.table(DROPPED_ROWS).replace(dropped_df)
    columns = *SALE_VALUES, "source", "reseller", F.col("sale_id").alias("source_id")
    sales_df = unique_df.select(*columns).unionByName(
        classified_df.filter(is_accepted).select(*columns).distinct()
    )
    next_versions = [
        table.snapshot().version + 1 for table in (warehouse.bronze, warehouse.silver)
    ]
    overwrite_layer(
        warehouse,
        BRONZE,
        _with_surrogate_keys(sales_df),
        run,
        {_KEYED_VERSIONS: None if metrics["ties"] else next_versions},
    )
    rebuild_layers(warehouse, list(LAYERS)[1:], run)


def _cast_to_bronze_schema(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast typed rows to the bronze schema, adding the same ``fault`` and ``delivered`` columns as raw deliveries."""
    raw_values = F.struct(
        *(F.col(name).cast("string").alias(name) for name in SALE_COLUMNS)
    ).alias("delivered")
    typed_values = (
        F.col(name).try_cast(data_type).alias(name)
        for name, data_type in SALE_TYPES.items()
    )
    typed_df = df.select(
        *typed_values, *extra_cols, raw_values, any_null(SALE_COLUMNS).alias("has_null")
    )
    fault = first_label(
        {intake.NULL_FIELD: F.col("has_null"), intake.BAD_VALUE: any_null(SALE_COLUMNS)}
    )
    return typed_df.withColumn("fault", fault).drop("has_null")


def _split_unique_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid ones with a definitely unique ``sale`` key, and malformed or possibly duplicate ones.

    A source without duplicate ids bypasses the Bloom filter, and only its malformed rows need further checks.
    Every malformed row contains a null, so the scan for them skips files that have no nulls.
    """
    sale_key = F.struct("source", "reseller", "sale_id").alias("sale")
    is_malformed = any_null(SALE_COLUMNS)
    candidate_ids_df, counts_by_source = materialize_with_metrics(
        find_candidate_duplicate_ids(
            df.filter(~is_malformed), "sale_id", ["source", "reseller"]
        ),
        **{name: F.count_if(F.col("source") == name) for name in SOURCES},
    )
    df = df.select("*", sale_key)
    source_has_duplicates = F.col("source").isin(
        [name for name in SOURCES if counts_by_source[name]]
    )
    unique_df, candidates_df = split_by_key_filter(
        df.filter(source_has_duplicates),
        candidate_ids_df.select(sale_key),
        "sale",
        doubted=is_malformed,
    )
    duplicate_free_df = df.filter(~source_has_duplicates)
    return duplicate_free_df.filter(~is_malformed).unionByName(
        unique_df
    ), duplicate_free_df.filter(is_malformed).unionByName(candidates_df)


def _is_interleaved() -> Column:
    """Return a predicate for sales whose surrogate key is derived from ``source_id``."""
    return F.col("reseller").isNull() & F.col("source_id").between(
        0, 2**63 // _KEY_STEP - 1
    )


def _with_surrogate_keys(sales_df: DataFrame) -> DataFrame:
    """Prepend a unique, positive ``sale_id`` to deduplicated sales.

    Source ids are interleaved, which needs no shuffle. Multiples of ``_KEY_STEP`` are reserved for sequentially
    assigned keys: reseller sales, since the number of resellers is unbounded, and ids that are negative or too large.
    """
    can_interleave = _is_interleaved()
    interleaved_key = F.col("source_id") * _KEY_STEP + F.array_position(
        F.lit(list(SOURCES)), F.col("source")
    )
    sequential_df = with_surrogate_key(sales_df.filter(~can_interleave)).withColumn(
        "sale_id", F.col("sale_id") * _KEY_STEP
    )
    return (
        sales_df.filter(can_interleave)
        .select(interleaved_key.alias("sale_id"), "*")
        .unionByName(sequential_df)
    )


def _with_drop_reasons(df: DataFrame) -> DataFrame:
    """Add each row's drop ``reason``, or null if it is accepted. Values are compared only for duplicate sale keys.

    For a sale that was delivered more than once, ``versions`` holds its row count.
    """
    valid_df = df.filter(F.col("fault").isNull())
    values = F.struct(*SALE_VALUES)
    duplicates_df = lookup_join(
        valid_df, valid_df.groupBy("sale").count().filter("count > 1"), "sale"
    )
    has_conflict = F.min(values) < F.max(values)
    version_count = F.when(F.max("row_id").isNotNull(), F.count("*")).alias("versions")
    duplicate_stats_df = duplicates_df.groupBy("sale").agg(
        F.max("row_id").alias("last"), has_conflict.alias("differ"), version_count
    )
    reasons = {
        intake.REPEATED_KEY: F.expr("row_id < last"),
        CONFLICTING_COPIES: F.expr("differ AND last IS NULL"),
    }
    return (
        lookup_join(df, duplicate_stats_df, "sale", "left")
        .withColumn("reason", F.coalesce("fault", first_label(reasons)))
        .withColumn(
            "delivered", F.when(F.col("reason").isNotNull(), F.col("delivered"))
        )
        .select(
            *SALE_COLUMNS,
            "source",
            "reseller",
            "row_id",
            "delivered",
            "reason",
            "versions",
        )
    )


def revenue_by_source(warehouse: Warehouse) -> DataFrame:
    """Aggregate a consolidated warehouse's stored silver sales by source and date.

    An interleaved key encodes its source, so only sequentially assigned keys are looked up in bronze. If another
    job has modified either layer, the encoding is no longer reliable and every sale is looked up.
    """
    bronze_snapshot = warehouse.bronze.snapshot()
    silver_snapshot = warehouse.silver.snapshot()
    bronze_df = warehouse.bronze.read(bronze_snapshot)
    silver_df = warehouse.silver.read(silver_snapshot)
    aggregates = (
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        total("revenue").alias("revenue"),
    )
    is_unchanged = bronze_snapshot.notes.get(_KEYED_VERSIONS) == [
        bronze_snapshot.version,
        silver_snapshot.version,
    ]
    if not (
        is_unchanged
        and silver_snapshot.notes.get(BUILT_FROM) == bronze_snapshot.version
    ):
        return (
            silver_df.join(bronze_df.select("sale_id", "source"), "sale_id")
            .groupBy("source", "sale_date")
            .agg(*aggregates)
        )

    source_position = (F.col("sale_id") % _KEY_STEP).cast("int")
    sequential_key = F.when(source_position == 0, F.col("sale_id"))
    source = F.coalesce("source", F.get(F.lit(list(SOURCES)), F.col("place") - 1))
    return (
        silver_df.groupBy(
            "sale_date", source_position.alias("place"), sequential_key.alias("sale_id")
        )
        .agg(*aggregates)
        .join(
            bronze_df.filter(~_is_interleaved()).select("sale_id", "source"),
            "sale_id",
            "left",
        )
        .groupBy(source.alias("source"), "sale_date")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
        )
    )
