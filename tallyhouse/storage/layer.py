"""Warehouse layers: merge-on-read tables whose streamed revisions are visible immediately and compacted later.

Rewriting the partitions that a micro-batch touches would scale with the size of the table. Instead, a stream writes
each batch to an unpartitioned directory and lists it in the snapshot's ``notes``. Reads merge these pending batches
with the base data, and :func:`tallyhouse.plans.corrections.fold_revisions` later compacts many in one rewrite.
"""

import dataclasses
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.changes import get_latest_changes, get_upsert_rows
from tallyhouse.operators.keyed import latest_by
from tallyhouse.operators.silver import to_silver
from tallyhouse.sources.inputs import INPUTS
from tallyhouse.storage.table import Snapshot, Table, read_parquet_dirs

# Both the warehouse's directory of change batches and the notes key that lists the batches applied to a layer.
JOURNAL = "journal"
# Notes keys that list the change batches and delivery batches pending compaction.
LOOSE_CHANGES = "loose_changes"
LOOSE_DELIVERIES = "loose_deliveries"


def has_revisions(snapshot: Snapshot) -> bool:
    """Return whether any batch is pending compaction."""
    return bool(
        snapshot.notes.get(LOOSE_CHANGES) or snapshot.notes.get(LOOSE_DELIVERIES)
    )


def without_revisions(snapshot: Snapshot) -> Snapshot:
    """Return a copy of the snapshot without its pending revisions."""
    return dataclasses.replace(
        snapshot, notes={**snapshot.notes, LOOSE_CHANGES: [], LOOSE_DELIVERIES: []}
    )


class Layer(Table):
    """One of the four warehouse layers. Bronze can have pending deliveries, and silver pending changes."""

    @property
    def journal_path(self) -> str:
        """The path of the change journal shared by all layers of the warehouse."""
        return f"{self.path.rpartition('/')[0]}/{JOURNAL}"

    def changes(self, batches: Sequence[str]) -> DataFrame:
        """Read the change records in the given journal batches."""
        return read_parquet_dirs(
            self.spark,
            [f"{self.journal_path}/{batch}" for batch in batches],
            INPUTS["sale_changes"],
        )

    def revisions(
        self, snapshot: Snapshot, base_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``sale_id`` values with pending revisions and the current rows for those sales."""
        if pending_batches := snapshot.notes.get(LOOSE_CHANGES):
            revised_ids_df = self.changes(pending_batches).select("sale_id")
            # A pending change may be superseded by a newer one that has already been compacted.
            changes_df = self.changes(snapshot.notes[JOURNAL]).join(
                revised_ids_df, "sale_id", "left_semi"
            )
            return revised_ids_df, to_silver(
                get_upsert_rows(get_latest_changes(changes_df))
            )
        pending_df = read_parquet_dirs(
            self.spark,
            list(map(self.path_of, snapshot.notes[LOOSE_DELIVERIES])),
            snapshot.types,
        )
        versions_df = base_df.join(pending_df, "sale_id", "left_semi").unionByName(
            pending_df
        )
        return pending_df.select("sale_id"), latest_by(
            versions_df, ["sale_id"], ["row_id"]
        )

    def read(
        self, snapshot: Snapshot | None = None, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read the layer with all revisions applied. Filtering by ``periods`` requires compacting them first."""
        snapshot = snapshot or self.snapshot()
        base_df = super().read(snapshot, periods)
        if not has_revisions(snapshot):
            return base_df
        if periods is not None:
            raise ValueError(f"{self.path} has revisions that must be folded in first")
        revised_ids_df, upserts_df = self.revisions(snapshot, base_df)
        return base_df.join(revised_ids_df, "sale_id", "left_anti").unionByName(
            upserts_df, allowMissingColumns=True
        )
