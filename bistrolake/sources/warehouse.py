"""Storage for the tables, settings and reports that jobs publish."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bistrolake.sources import files
from bistrolake.sources.keyed_table import KeyedTable
from bistrolake.sources.raw_table import RawTable
from bistrolake.sources.schemas import DIMENSION, OPENING_HOURS, Fields
from bistrolake.sources.scratch import new_scratch_path
from bistrolake.sources.sinks import publish_table

logger = logging.getLogger(__name__)

_RUN_LOG_FIELDS = {
    "run_id": "bigint",
    "verdict": "string",
    "cause": "string",
    "n_fetched": "bigint",
}


@dataclass(frozen=True)
class Warehouse:
    """A root folder with one subfolder per table."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root`, or a new one in the shared scratch folder for a dry run."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    @property
    def raw(self) -> RawTable:
        """The raw table of all loaded listing snapshots."""
        return RawTable(self.spark, self.path("raw_listings"))

    @property
    def run_log(self) -> KeyedTable:
        """The outcome of each collection run, with the reason if it was not accepted."""
        return self.keyed_table("run_log", _RUN_LOG_FIELDS, ["run_id"])

    @property
    def dimension(self) -> KeyedTable:
        """The dimension table of operating restaurants."""
        return self.keyed_table("restaurants", DIMENSION, ["id"])

    @property
    def hours(self) -> KeyedTable:
        """The weekly opening periods of operating restaurants."""
        return self.keyed_table("opening_hours", OPENING_HOURS, ["restaurant_id"])

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root}/{name}"

    def keyed_table(
        self, name: str, fields: Fields, keys: Sequence[str], n_buckets: int = 0
    ) -> KeyedTable:
        """Return a table that supports upserts on `keys`."""
        return KeyedTable(self.spark, self.path(name), fields, keys, n_buckets)

    def recall(self, name: str) -> str | None:
        """Return a setting saved by `remember`, or None if it is not set."""
        path = self.path(f"settings/{name}")
        return (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def remember(self, name: str, value: str) -> None:
        """Persist a setting for later jobs."""
        files.write_text(self.spark, self.path(f"settings/{name}"), value)

    def loads_merged(self, mart: KeyedTable) -> int:
        """Return the number of raw table loads recorded as merged into a mart."""
        return int(self.recall(f"loads_in_{posixpath.basename(mart.path)}") or 0)

    def mark_merged(self, mart: KeyedTable, n_loads: int) -> None:
        """Record `loads_merged`. A crash before this only makes the next merge redo some work."""
        self.remember(f"loads_in_{posixpath.basename(mart.path)}", str(n_loads))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a plain Parquet table and read it back."""
        return publish_table(df, self.path(name), partition_by)

    def report(self, name: str, **metrics: Any) -> None:
        """Log job metrics and write them to `reports/<name>.json`."""
        logger.info("%s: %s", name, metrics)
        files.write_json(self.spark, self.path(f"reports/{name}.json"), metrics)
