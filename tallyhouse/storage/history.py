"""The run history: one record for every attempt at building a layer."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.temporal import utc_now
from tallyhouse.storage import files

# The leading columns match a scheduler's run log, so the same run checks work on both.
HISTORY_SCHEMA = """
    run_id bigint, layer string, status string, started_at timestamp_ntz, finished_at timestamp_ntz,
    attempt int, row_count bigint, date_range string, total_revenue decimal(38,2),
    avg_unit_price decimal(10,2),
    recent_sample array<struct<sale_date date, daily_revenue decimal(38,2), rolling_7d_rev decimal(38,2)>>,
    ranking_folder string, error string
"""


@dataclass(frozen=True)
class Run:
    """A single run attempt. ``run_id`` defaults to the start time in epoch microseconds."""

    run_id: int = field(default_factory=lambda: time.time_ns() // 1000)
    attempt: int = 1


class RunHistory:
    """An append-only run log, stored as a directory of single-line JSON files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def recording(self, run: Run, layer: str) -> Iterator[dict[str, Any]]:
        """Record the block's success or failure, along with any metrics it adds to the yielded dictionary."""
        record = {
            **asdict(run),
            "layer": layer,
            "status": "failure",
            "started_at": utc_now().isoformat(),
        }
        try:
            yield record
            record["status"] = "success"
        except Exception as error:
            record["error"] = str(error)
            raise
        finally:
            line = json.dumps(
                record | {"finished_at": utc_now().isoformat()}, default=str
            )
            files.create_text(
                self.spark,
                f"{self.path}/{run.run_id}-{layer}-{uuid4().hex}.json",
                line + "\n",
            )

    def read(self) -> DataFrame:
        """Read all run records."""
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.json(self.path, HISTORY_SCHEMA, mode="FAILFAST")
