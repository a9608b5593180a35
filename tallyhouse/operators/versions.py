"""Sale version history (SCD Type 2) and point-in-time revenue reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import SALE_COLUMNS
from tallyhouse.functions.logic import explode_records
from tallyhouse.functions.money import TOTAL_TYPE, sale_revenue, total
from tallyhouse.functions.temporal import TIMESTAMP_TYPE, sale_month
from tallyhouse.operators.changes import CHANGE_ORDER, filter_valid_changes
from tallyhouse.operators.keyed import (
    latest_by,
    lookup_join,
    split_by_key_filter,
    join_materialised_lookup,
)
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.silver import quality_filter
from tallyhouse.storage.scratch import materialize


def sale_history(sales_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return one row per version of each sale, numbered from 1, with its validity interval.

    The original row in ``sales_df`` has a null ``valid_from`` and the current version has a null ``valid_to``.
    A delete closes a version without opening a new one. Changes are numbered across tasks and then joined on
    that number, so a frequently updated sale never ends up in a single task. Unchanged sales bypass the joins.
    """
    events_df = with_running_totals(
        filter_valid_changes(changes_df).distinct(),
        CHANGE_ORDER,
        groups=["sale_id"],
        event_no=F.lit(1),
        revision=(~F.col("is_delete")).cast("int"),
    )
    end_times_df = events_df.select(
        "sale_id",
        (F.col("event_no") - 1).alias("event_no"),
        F.col("changed_at").alias("valid_to"),
    )

    first_end_times_df = materialize(
        end_times_df.filter(F.col("event_no") == 0).drop("event_no")
    )
    unchanged_df, candidates_df = split_by_key_filter(
        sales_df.select(*SALE_COLUMNS), first_end_times_df, "sale_id"
    )
    joined_df = join_materialised_lookup(
        candidates_df, first_end_times_df, "sale_id", "left"
    )
    originals_df = joined_df.unionByName(unchanged_df, allowMissingColumns=True).select(
        *SALE_COLUMNS,
        F.lit(1).alias("version"),
        F.lit(None).cast(TIMESTAMP_TYPE).alias("valid_from"),
        "valid_to",
    )
    superseded_df = originals_df.filter(F.col("valid_to").isNotNull()).select(
        "sale_id", "version"
    )
    revisions_df = (
        lookup_join(
            events_df.filter(~F.col("is_delete")), superseded_df, "sale_id", "left"
        )
        .join(end_times_df, ["sale_id", "event_no"], "left")
        .select(
            *SALE_COLUMNS,
            (F.zeroifnull("version") + F.col("revision")).cast("int").alias("version"),
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )
    return originals_df.unionByName(revisions_df)


def revenue_restatements(sales_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return monthly silver sales totals as of the end of each day that had a change.

    ``restated_by`` is the revenue difference from ``sales_df`` alone. No daily snapshots are built:
    each sale version is added when it takes effect and subtracted when it is superseded, and running
    sums over those deltas produce every day's totals in a single pass over the sales.
    """
    dated_changes_df = (
        filter_valid_changes(changes_df)
        .drop("product", "region")
        .withColumn("since", F.col("changed_at").cast("date"))
    )
    # Reports reflect only the last change of each day, so keep at most one row per sale and day.
    sale_window = Window.partitionBy("sale_id").orderBy("since")
    revisions_df = materialize(
        latest_by(dated_changes_df, ["sale_id", "since"], CHANGE_ORDER).withColumns(
            {
                "until": F.lead("since").over(sale_window),
                "is_first": F.row_number().over(sale_window) == 1,
            }
        )
    )
    first_changes_df = revisions_df.filter("is_first").select(
        "sale_id", F.col("since").alias("until")
    )
    versions_df = sales_df.join(first_changes_df, "sale_id", "left").unionByName(
        revisions_df.filter(~F.col("is_delete")), allowMissingColumns=True
    )
    report_dates_df = revisions_df.select(
        F.col("since").alias("report_date")
    ).distinct()
    return _accumulate_deltas(
        _monthly_deltas(quality_filter(versions_df)), report_dates_df
    )


def _monthly_deltas(versions_df: DataFrame) -> DataFrame:
    """Return each month's net change on each report date. The opening balance has a null date."""
    interval_totals_df = versions_df.groupBy(sale_month(), "since", "until").agg(
        F.count("*").alias("sales"), total(sale_revenue()).alias("amount")
    )
    addition = {"report_date": F.col("since"), "sign": 1}
    retraction = {
        "report_date": F.col("until"),
        "sign": F.when(F.col("until").isNull(), 0).otherwise(-1),
    }
    return (
        interval_totals_df.select(
            "sale_month", "sales", "amount", explode_records([addition, retraction])
        )
        .groupBy("sale_month", "report_date")
        .agg(
            F.sum(F.col("sign") * F.col("sales")).alias("sales"),
            total(F.col("sign") * F.col("amount")).alias("amount"),
        )
    )


def _accumulate_deltas(deltas_df: DataFrame, report_dates_df: DataFrame) -> DataFrame:
    """Compute running totals of each month's deltas, forward-filling the report dates that have none."""
    numbered_dates_df = report_dates_df.withColumn(
        "step", F.row_number().over(Window.orderBy("report_date"))
    )
    last_step = report_dates_df.agg(F.count("*").cast("int")).scalar()
    month_window = Window.partitionBy("sale_month").orderBy("step")
    running_totals_df = (
        deltas_df.join(numbered_dates_df, "report_date", "left")
        .fillna({"step": 0})
        .select(
            "sale_month",
            F.sum("sales").over(month_window).alias("sale_count"),
            F.sum("amount").over(month_window).alias("revenue"),
            F.sum(F.when(F.col("step") > 0, F.col("amount")).otherwise(0))
            .over(month_window)
            .alias("restated_by"),
            F.col("step").alias("first_step"),
            F.lead("step").over(month_window).alias("next_step"),
        )
        .filter(F.col("sale_count") > 0)
    )
    steps_to_fill = F.sequence(
        "first_step", F.coalesce(F.col("next_step") - 1, F.col("last_step"))
    )
    return (
        running_totals_df.select("*", last_step.alias("last_step"))
        .withColumn("step", F.explode(steps_to_fill))
        .join(numbered_dates_df, "step")
        .select(
            "report_date",
            "sale_month",
            "sale_count",
            "revenue",
            F.col("restated_by").cast(TOTAL_TYPE),
        )
    )
