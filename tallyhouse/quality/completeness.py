"""Measure how long revenue keeps arriving after a day ends, to determine when the day can be published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import DAILY_SUMMARY, LAYERS
from tallyhouse.functions.money import total, sum_or_zero
from tallyhouse.functions.temporal import TIMESTAMP_TYPE, seconds_between
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.storage.scratch import materialize

_PER_MILLE_THRESHOLDS = {
    "seconds_to_99": 990,
    "seconds_to_99_9": 999,
    "seconds_to_final": 1000,
}


def feed_completeness(
    sales: DataFrame, target_minutes: int = LAYERS[DAILY_SUMMARY].freshness_minutes
) -> DataFrame:
    """Return each date's revenue from valid live sales sent by midnight, by ``target_minutes`` later and in total.

    Additional columns give the seconds after midnight, rounded up, by which 99%, 99.9% and 100% of the revenue
    had been sent. Duplicate sales are counted once.
    """
    midnight = F.date_add("sale_date", 1).cast(TIMESTAMP_TYPE)
    round_up_offset = F.expr("INTERVAL '0.999999' SECOND")
    delay = F.greatest(
        seconds_between(midnight, F.col("sent_at") + round_up_offset), F.lit(0)
    ).alias("wait")
    totals_by_delay = materialize(
        sales.select("sale_id", "sale_date", delay, "revenue")
        .distinct()
        .groupBy("sale_date", "wait")
        .agg(F.count("*").alias("sales"), total("revenue").alias("revenue"))
    )
    deadlines = {"revenue_at_close": 0, "revenue_at_target": 60 * target_minutes}
    daily_totals = totals_by_delay.groupBy("sale_date").agg(
        F.sum("sales").alias("sale_count"),
        total("revenue").alias("final_revenue"),
        *(
            sum_or_zero(F.when(F.col("wait") <= secs, F.col("revenue"))).alias(name)
            for name, secs in deadlines.items()
        ),
    )
    threshold_delays = (
        F.min(
            F.when(
                F.col("so_far") * 1000 >= F.col("final_revenue") * per_mille,
                F.col("wait"),
            )
        ).alias(name)
        for name, per_mille in _PER_MILLE_THRESHOLDS.items()
    )
    running_totals = with_running_totals(
        totals_by_delay, ["wait"], ["sale_date"], so_far=F.col("revenue")
    )
    return (
        lookup_join(running_totals, daily_totals, "sale_date")
        .groupBy(daily_totals.columns)
        .agg(*threshold_delays)
    )
