"""Freshness and build order checks on a scheduler's run log or the warehouse's own history."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contracts.sales import LAYERS
from tallyhouse.functions.logic import explode_records, first_label
from tallyhouse.functions.temporal import minutes, seconds_between, time_literal
from tallyhouse.operators.timeline import activity_slots, find_activity_gaps

FRESHNESS_TARGETS = {name: layer.freshness_minutes for name, layer in LAYERS.items()}
UPSTREAMS = {name: layer.upstream for name, layer in LAYERS.items() if layer.upstream}


def freshness(
    run_log: DataFrame, as_of: datetime, targets: Mapping[str, int] = FRESHNESS_TARGETS
) -> DataFrame:
    """Check that each layer meets its freshness SLA at ``as_of``. A layer with no successful load by then fails."""
    now = time_literal(as_of)
    loaded_at = F.col("last_loaded_at")
    last_loads = (
        {
            "layer": layer,
            "sla_minutes": sla_minutes,
            "last_loaded_at": F.max(
                F.when(F.col("layer") == layer, F.col("finished_at"))
            ),
        }
        for layer, sla_minutes in targets.items()
    )
    return (
        run_log.filter(_succeeded() & (F.col("finished_at") <= now))
        .agg(explode_records(last_loads))
        .withColumn("age_seconds", seconds_between(loaded_at, now))
        .withColumn(
            "passed",
            (now - loaded_at <= minutes(F.col("sla_minutes"))).eqNullSafe(True),
        )
    )


def freshness_breaches(
    run_log: DataFrame, targets: Mapping[str, int] = FRESHNESS_TARGETS
) -> DataFrame:
    """Return every period between consecutive loads in which a layer breached its freshness SLA."""
    loads = run_log.filter(
        _succeeded() & F.col("finished_at").isNotNull() & F.col("layer").isin(*targets)
    )
    slots = activity_slots(loads, "layer", "finished_at", min(targets.values()))
    sla_minutes = _lookup_by_layer(targets)
    return (
        find_activity_gaps(slots, "layer", sla_minutes)
        .select(
            "layer",
            (F.col("silent_from") + minutes(sla_minutes)).alias("stale_from"),
            F.col("silent_until").alias("stale_until"),
        )
        .withColumn(
            "stale_seconds", seconds_between(F.col("stale_from"), F.col("stale_until"))
        )
    )


def order_violations(
    run_log: DataFrame, upstreams: Mapping[str, str] = UPSTREAMS
) -> DataFrame:
    """Return successful builds that started before their upstream had succeeded in the same run.

    Rebuilding a layer in a run that does not include its upstream is not a violation.
    """
    builds = run_log.filter(_succeeded()).select(
        "run_id", "layer", "started_at", _lookup_by_layer(upstreams).alias("upstream")
    )
    upstream_completions = run_log.groupBy(
        "run_id", F.col("layer").alias("upstream")
    ).agg(F.min(F.when(_succeeded(), F.col("finished_at"))).alias("upstream_ready_at"))
    ready_at = F.col("upstream_ready_at")
    violation_type = first_label(
        {
            "upstream_unfinished": ready_at.isNull(),
            "started_early": ready_at > F.col("started_at"),
        }
    )
    return (
        builds.distinct()
        .join(upstream_completions, ["run_id", "upstream"])
        .select(
            "run_id", "layer", "started_at", ready_at, violation_type.alias("problem")
        )
        .filter(F.col("problem").isNotNull())
    )


def _succeeded() -> Column:
    return F.col("status") == "success"


def _lookup_by_layer(values: Mapping[str, object]) -> Column:
    return F.coalesce(
        *(F.when(F.col("layer") == layer, value) for layer, value in values.items())
    )
