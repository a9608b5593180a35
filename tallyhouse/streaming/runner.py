"""Run streaming queries that write their micro-batches to warehouse tables."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.storage import files
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import Warehouse


class CheckpointMismatch(ValueError):
    """Raised when a stream's checkpoint differs from the one used to write its target table."""


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. After a failure, Spark replays the last batch with the same rows."""

    rows: DataFrame
    job: str
    query_id: str
    number: int

    @property
    def receipt(self) -> dict[str, str | int]:
        """Commit metadata that identifies this batch for idempotent writes. Batch IDs are scoped to a checkpoint."""
        return {f"{self.job}_query": self.query_id, f"{self.job}_batch": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether the table's commit metadata shows that this batch is already committed."""
        return self.receipt.items() <= table.snapshot().notes.items()


def start_job(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    output_mode: str = "append",
    receipts_in: Table | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch of ``stream``.

    ``write_batch`` must be idempotent because the last batch may be replayed. Jobs that detect replays
    through commit metadata pass the table that stores it as ``receipts_in``. If that metadata was written
    under another checkpoint, :class:`CheckpointMismatch` is raised, since there is no way to tell which
    input has already been processed.
    """
    checkpoint_dir = f"{warehouse.root}/checkpoints/{job_name}"

    def read_query_id() -> str | None:
        path = f"{checkpoint_dir}/metadata"
        return (
            json.loads(files.read_text(warehouse.spark, path))["id"]
            if files.exists(warehouse.spark, path)
            else None
        )

    if receipts_in and receipts_in.snapshot().notes.get(f"{job_name}_query") not in (
        None,
        read_query_id(),
    ):
        raise CheckpointMismatch(
            f"{receipts_in.path} was written under a checkpoint that is no longer at {checkpoint_dir}; "
            "restore that checkpoint, or move the table away to count all input anew"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(MicroBatch(batch_df, job_name, read_query_id(), batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
