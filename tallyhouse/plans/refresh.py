"""Full refresh: load bronze, then rebuild silver and both gold tables from their stored upstream layers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.contracts.sales import BRONZE, LAYERS
from tallyhouse.plans.layers import BUILT_FROM, LoadRefused, load_bronze, rebuild_layers
from tallyhouse.sources.inputs import fingerprint, read_with_schema
from tallyhouse.storage.history import Run
from tallyhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Result of a refresh attempt: the layers built, or the violation counts if the load was rejected."""

    run: Run
    built: Sequence[str] = ()
    bad_rows: int = 0
    repeated_keys: int = 0

    @property
    def success(self) -> bool:
        """Whether the load was accepted."""
        return not (self.bad_rows or self.repeated_keys)

    def require_success(self) -> "RefreshReport":
        """Raise :class:`LoadRefused` unless the load was accepted."""
        if not self.success:
            raise LoadRefused(self.bad_rows, self.repeated_keys)
        return self


def refresh(
    warehouse: Warehouse,
    sales: DataFrame,
    stop_after: str | None = None,
    source_id: str | None = None,
) -> RefreshReport:
    """Rebuild all layers from typed ``sales``, or only those up to and including ``stop_after``.

    If there are null values or duplicate sale ids, the load is rejected and all layers are left unchanged.
    """
    run, layers = Run(), list(LAYERS)
    if stop_after:
        layers = layers[: layers.index(stop_after) + 1]
    try:
        load_bronze(warehouse, sales, run, {BUILT_FROM: source_id})
    except LoadRefused as error:
        return RefreshReport(
            run, bad_rows=error.bad_rows, repeated_keys=error.repeated_keys
        )
    rebuild_layers(warehouse, layers[1:], run)
    return RefreshReport(run, layers)


def refresh_from(
    warehouse: Warehouse, source: str, stop_after: str | None = None
) -> RefreshReport:
    """Run a resumable :func:`refresh` from the Parquet extract at ``source``."""
    spark = warehouse.spark
    return refresh(
        warehouse,
        read_with_schema(spark, source, "source_sales"),
        stop_after,
        fingerprint(spark, source),
    )


def resume_refresh(warehouse: Warehouse, source: str) -> RefreshReport:
    """Resume an interrupted :func:`refresh_from`, skipping completed layers.

    Each layer records its source fingerprint or upstream version when published. It is complete if that still
    matches the source or a completed upstream layer. If the source has changed, a new refresh is started.
    """
    snapshots = {layer: warehouse.layer(layer).snapshot() for layer in LAYERS}
    if snapshots[BRONZE].notes.get(BUILT_FROM) != fingerprint(warehouse.spark, source):
        return refresh_from(warehouse, source)

    completed = [BRONZE]
    for layer, contract in LAYERS.items():
        upstream = contract.upstream
        if (
            upstream in completed
            and snapshots[layer].notes.get(BUILT_FROM) == snapshots[upstream].version
        ):
            completed.append(layer)
    last_attempt = max(snapshots[layer].notes.get("attempt", 1) for layer in completed)
    run = Run(snapshots[BRONZE].notes["run_id"], last_attempt + 1)
    remaining = [layer for layer in LAYERS if layer not in completed]
    rebuild_layers(warehouse, remaining, run)
    return RefreshReport(run, remaining)
