"""Track the changes applied to each layer, so that none is applied twice or out of order.

Change batches are stored as plain Parquet directories, and each layer lists its applied batches in its snapshot
metadata. A layer built from its upstream inherits that list, while a full load of bronze resets it.
"""

import dataclasses
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.changes import CHANGE_ORDER, get_latest_changes
from tallyhouse.operators.keyed import split_by_key_filter
from tallyhouse.sources.inputs import INPUTS
from tallyhouse.storage.files import ManagedDirectory
from tallyhouse.storage.layer import JOURNAL, Layer


@dataclasses.dataclass(frozen=True)
class PendingChanges:
    """Changes that have not yet been applied to a layer.

    ``latest`` holds one pending change per sale, and ``absorbed`` holds all previously applied changes.
    Pending changes count as applied only once the layer is published with ``notes``.
    """

    latest: DataFrame
    absorbed: DataFrame
    id_range: tuple[int, int]
    notes: Mapping[str, Any]

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows whose sale has a pending change. The id range filter enables file skipping."""
        _, candidates = split_by_key_filter(
            df.filter(F.col("sale_id").between(*self.id_range)), self.latest, "sale_id"
        )
        return candidates.join(self.latest, "sale_id", "left_semi")


def get_applied_batches(layer: Layer) -> list[str]:
    """Return the journal batches already applied to the layer."""
    return layer.snapshot().notes.get(JOURNAL, [])


def write_batch(layer: Layer, changes: DataFrame) -> tuple[str, tuple[int, int]] | None:
    """Write changes to the journal. Return the batch name and sale id range, or ``None`` if there are no changes."""
    batch_dir = ManagedDirectory(layer.spark, layer.journal_path, "batch")
    id_stats = Observation()
    typed = changes.select(
        *(
            F.col(name).cast(data_type)
            for name, data_type in INPUTS["sale_changes"].items()
        )
    )
    observed = typed.observe(
        id_stats, F.min("sale_id").alias("first"), F.max("sale_id").alias("last")
    )
    observed.write.parquet(batch_dir.path, "append")
    if id_stats.get["first"] is None:
        batch_dir.remove()
        return None
    return batch_dir.path.rpartition("/")[2], (
        id_stats.get["first"],
        id_stats.get["last"],
    )


def pending_changes(layer: Layer, changes: DataFrame) -> PendingChanges | None:
    """Journal and return the changes newer than each sale's last applied change, or ``None`` if there are none.

    Deletes are journalled as tombstones, so a late-arriving older change cannot restore a deleted sale.
    """
    applied_batches = get_applied_batches(layer)
    newer = get_latest_changes(changes)
    applied_changes = layer.changes(applied_batches)
    sort_key = F.struct(*CHANGE_ORDER)
    if applied_batches:
        watermarks = applied_changes.join(
            changes.select("sale_id").distinct(), "sale_id", "left_semi"
        )
        watermarks = watermarks.groupBy("sale_id").agg(F.max(sort_key).alias("mark"))
        newer = newer.join(watermarks, "sale_id", "left").filter(
            F.col("mark").isNull() | (sort_key > F.col("mark"))
        )
    if not (batch_info := write_batch(layer, newer)):
        return None
    batch, id_range = batch_info
    return PendingChanges(
        layer.changes([batch]),
        applied_changes,
        id_range,
        {JOURNAL: [*applied_batches, batch]},
    )
