"""Validation and exactly-once processing of the live sales feed.

A sale can be redelivered at any time and late data is always accepted, so no watermark could ever
evict its ID from Spark's state store. Processed IDs are tracked in a date-partitioned Parquet table
instead. Each batch scans only the partitions it touches, so its cost does not grow with the history.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import any_null, joined_labels
from tallyhouse.functions.money import sale_revenue
from tallyhouse.operators.silver import QUALITY_RULES, passes_quality
from tallyhouse.sources.inputs import INPUTS
from tallyhouse.storage.table import DAILY_PARTITIONING, Table
from tallyhouse.storage.updates import stage_new_rows
from tallyhouse.streaming.runner import MicroBatch

FEED_COLUMNS = tuple(INPUTS["sale_feed"])


def is_valid_sale() -> Column:
    """Return a predicate for feed rows that have no nulls and pass the silver quality rules."""
    return ~any_null(FEED_COLUMNS) & passes_quality()


def filter_complete_sales(feed: DataFrame) -> DataFrame:
    """Return the rows with no nulls, adding the UTC ``sale_date``. Duplicates are kept."""
    return feed.filter(~any_null(FEED_COLUMNS)).withColumn(
        "sale_date", F.col("sold_at").cast("date")
    )


def filter_valid_sales(feed: DataFrame) -> DataFrame:
    """Return the complete rows that pass the silver quality rules, adding ``revenue``."""
    return (
        filter_complete_sales(feed)
        .filter(passes_quality())
        .withColumn("revenue", sale_revenue())
    )


def filter_invalid_sales(feed: DataFrame) -> DataFrame:
    """Return the invalid rows, listing their null columns and failed quality rules in ``reasons``."""
    null_checks = {f"{name} is null": F.col(name).isNull() for name in FEED_COLUMNS}
    rule_violations = {rule: ~F.expr(rule) for rule in QUALITY_RULES}
    return feed.filter(~is_valid_sale()).withColumn(
        "reasons", joined_labels(null_checks | rule_violations, "; ")
    )


def process_sales_exactly_once(
    batch: MicroBatch,
    target: Table,
    write_sales: Callable[[DataFrame], object],
    partitioning: str = DAILY_PARTITIONING,
) -> None:
    """Deduplicate the batch and call ``write_sales`` with the sales this job has not yet processed.

    ``write_sales`` must publish ``target`` with ``batch.receipt``. Sales are marked as processed only
    afterwards, so a batch retried after a failure between the two steps finds the same sales again,
    skips the write and only marks them as processed.
    """
    state_table = Table(
        target.spark, f"{target.path}/seen/{batch.job}", partitioning=partitioning
    )
    base = state_table.snapshot()
    staged = stage_new_rows(state_table, base, batch.rows, "sale_id")
    if not batch.is_in(target):
        write_sales(state_table.read(staged))
    state_table.extend(base, staged)
