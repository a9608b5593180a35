"""Time series operators: sale recency, filling in missing dates, and detecting gaps between events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.functions.temporal import floor_time, minutes
from tallyhouse.operators.gold import daily_revenue
from tallyhouse.storage.scratch import materialize_with_metrics


def last_sale_date(silver_df: DataFrame) -> Column:
    """Return the latest ``sale_date`` as a literal, or null if there are no sales. Eagerly scans that column."""
    (epoch_day,) = silver_df.agg(F.max(F.unix_date("sale_date"))).first()
    return F.date_from_unix_date(F.lit(epoch_day).cast("int"))


def days_before_last_sale(silver_df: DataFrame) -> Column:
    """Return each sale's age in days, where the latest sale date is 0."""
    return F.datediff(last_sale_date(silver_df), "sale_date")


def regional_calendar(silver_df: DataFrame) -> DataFrame:
    """Return ``daily_revenue`` per region for every date in silver's date range, filling missing dates with zero.

    Every row includes the bounds of the range as ``first_date`` and ``last_date``.
    """
    sale_day = F.unix_date("sale_date")
    daily_df, date_range = materialize_with_metrics(
        daily_revenue(silver_df, ["region"]),
        first_date=F.min(sale_day),
        last_date=F.max(sale_day),
    )
    bounds = {
        name: F.date_from_unix_date(F.lit(epoch_day).cast("int"))
        for name, epoch_day in date_range.items()
    }
    return (
        daily_df.select("region")
        .distinct()
        .withColumns(bounds)
        .withColumn("sale_date", F.explode(F.sequence("first_date", "last_date")))
        .join(daily_df, ["region", "sale_date"], "left")
        .withColumn("daily_revenue", F.zeroifnull("daily_revenue").cast(TOTAL_TYPE))
    )


def activity_slots(
    events_df: DataFrame, group_col: str, time_col: str, width_minutes: int
) -> DataFrame:
    """Return the first and last event time per group and time slot. Also supports streaming input.

    A gap longer than the slot width cannot fall within one slot, so this is all that
    :func:`find_activity_gaps` needs, regardless of event volume.
    """
    slot = floor_time(F.col(time_col), width_minutes).alias("slot")
    return events_df.groupBy(group_col, slot).agg(
        F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")
    )


def find_activity_gaps(
    slots_df: DataFrame, group_col: str, threshold_minutes: Column | int
) -> DataFrame:
    """Return each group's pairs of consecutive event times that are strictly more than ``threshold_minutes`` apart."""
    previous_event_time = F.lag("last_at").over(
        Window.partitionBy(group_col).orderBy("slot")
    )
    gaps_df = slots_df.select(
        group_col,
        previous_event_time.alias("silent_from"),
        F.col("first_at").alias("silent_until"),
    )
    return gaps_df.filter(
        F.col("silent_until") - F.col("silent_from") > minutes(threshold_minutes)
    )
