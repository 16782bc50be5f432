"""The raw table of listing snapshots, loaded from history files, collection runs and streams."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, raise_error

from bistrolake.primitives.joins import skew_join
from bistrolake.sources import files
from bistrolake.sources.schemas import (
    LOADED_LISTINGS,
    RAW_LISTINGS,
    STORED_LISTINGS,
    Fields,
    to_ddl,
)
from bistrolake.sources.sinks import (
    commit_folder,
    list_committed_folders,
    find_commit_metadata,
)

_RUN_FIELDS = {
    "run_id": "bigint",
    "version": "bigint",
    "first_response": "bigint",
    "load": "int",
}
_QUARANTINE_FIELDS = {**RAW_LISTINGS, "faults": "array<string>"}


@dataclass(frozen=True)
class RawTable:
    """An append-only Parquet table with one partition per load.

    Loads are atomic because readers see only committed partitions. Each load's commit metadata
    records its source, which prevents duplicate loads, and which earlier rows it supersedes.
    Stored files are immutable. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def n_loads(self) -> int:
        """Return the number of committed loads, which is also the next load id."""
        return len(list_committed_folders(self.spark, self.path))

    def read(self, fields: Fields = LOADED_LISTINGS, since: int = 0) -> DataFrame:
        """Read the current rows from load `since` onward (all loads by default)."""
        first_load = max([since, *self._notes("quarantine")])
        df = self._loaded(range(first_load, self.n_loads()))
        if max(self._notes("replaces_runs"), default=0) > first_load:
            latest = self.runs().selectExpr("run_id", "load AS latest")
            df = skew_join(df, latest, ["run_id"], "left").filter(
                "load >= coalesce(latest, 0)"
            )
        return df.selectExpr(*fields)

    def withdrawn_since(self, since: int) -> DataFrame | None:
        """Return the ids of rows quarantined or superseded from load `since` onward, or None."""
        removed = None
        if max(self._notes("quarantine"), default=-1) >= since:
            removed = self.quarantined(since).select("id")
        if max(self._notes("replaces_runs"), default=-1) >= since:
            reloaded = self.runs().filter(f"load >= {since}")
            replaced = (
                self._loaded(range(since))
                .join(reloaded, "run_id", "left_semi")
                .select("id")
            )
            removed = replaced if removed is None else removed.union(replaced)
        return removed

    def runs(self) -> DataFrame:
        """Return each loaded run with the `version` and `first_response` of its latest `load`."""
        latest = expr("max_by(struct(version, first_response, load), load) AS last")
        run_metadata = self._read_notes("runs", _RUN_FIELDS)
        return run_metadata.groupBy("run_id").agg(latest).select("run_id", "last.*")

    def next_ingest_seq(self) -> int:
        """Return a value above every stored `ingest_seq`, including quarantined or superseded rows.

        Each micro-batch records its starting sequence number, so earlier loads need not be scanned.
        """
        seq_paths = self._notes("first_seq")
        since = max(seq_paths, default=0)
        min_seq = int(files.read_text(self.spark, seq_paths[since])) if seq_paths else 0
        recent = self._loaded(range(since, self.n_loads()))
        return recent.selectExpr(f"greatest(max(ingest_seq) + 1, {min_seq})").first()[0]

    def has_runs(self) -> bool:
        """Return whether any run has been loaded."""
        return bool(self._notes("runs"))

    def quarantined(self, since: int = 0) -> DataFrame:
        """Read the rows quarantined from load `since` onward, with their `faults`."""
        return self._read_notes("quarantine", _QUARANTINE_FIELDS, since)

    def with_history(self, history: DataFrame) -> DataFrame:
        """Return the raw listings as they would be after `import_history`, without writing."""
        if not self.n_loads():
            return history
        existing, (new_rows, _) = self.read(RAW_LISTINGS), self._unseen(history)
        return existing if new_rows is None else existing.unionByName(new_rows)

    def import_history(self, history: DataFrame) -> None:
        """Import a Parquet table of historical snapshots, skipping files already imported."""
        new_rows, metadata = self._unseen(history)
        if new_rows is not None:
            self._commit(new_rows, metadata)

    def append(
        self, df: DataFrame, metadata: Mapping[str, DataFrame | str] | None = None
    ) -> None:
        """Append rows unchanged. A null id fails the load and nothing is committed."""
        required_id = coalesce("id", raise_error("A raw listing must have an id."))
        self._commit(df.withColumn("id", required_id), metadata or {})

    def append_runs(self, df: DataFrame, runs: DataFrame, is_reload: bool) -> None:
        """Append the rows of `runs`. Set `is_reload` if any of these runs were loaded before."""
        run_metadata = runs.withColumn("load", lit(self.n_loads())).select(*_RUN_FIELDS)
        self.append(
            df, {"runs": run_metadata, **({"replaces_runs": ""} if is_reload else {})}
        )

    def append_batch(self, df: DataFrame, batch_id: int, first_seq: int) -> None:
        """Append a micro-batch whose sequence starts at `first_seq`, unless already committed."""
        if not self._notes(f"batch-{batch_id}"):
            self.append(df, {f"batch-{batch_id}": "", "first_seq": str(first_seq)})

    def set_aside(self, valid_df: DataFrame, invalid_df: DataFrame) -> None:
        """Replace the current rows with `valid_df` and quarantine `invalid_df`.

        Earlier commit metadata is retained, so later loads do not re-ingest the same rows.
        """
        self._commit(valid_df, {"quarantine": invalid_df})

    def _unseen(self, history: DataFrame) -> tuple[DataFrame | None, dict[str, str]]:
        """Return the rows of files not yet imported (or None) and the metadata listing those files.

        Files are identified by name and size, so the input folder can be moved. If a file was
        replaced under the same name, only its new rows are returned.
        """
        manifests = [
            files.read_text(self.spark, path) for path in self._notes("files").values()
        ]
        imported = {
            (name, size)
            for manifest in manifests
            for name, size in json.loads(manifest)
        }
        file_keys = {
            path: (path.rpartition("/")[2], files.size_in_bytes(self.spark, path))
            for path in map(unquote, history.inputFiles())
        }
        new_files = {
            path: key for path, key in file_keys.items() if key not in imported
        }
        metadata = {"files": json.dumps(list(new_files.values()))}
        if not manifests:
            return history.select(*RAW_LISTINGS), metadata
        if not new_files:
            return None, metadata
        df = self.spark.read.schema(to_ddl(RAW_LISTINGS)).parquet(
            *map(files.escape_glob, new_files)
        )
        if dict(imported).keys() & dict(new_files.values()).keys():
            df = df.join(
                self._loaded(list(self._notes("files"))), "ingest_seq", "left_anti"
            )
        return df, metadata

    def _commit(self, df: DataFrame, metadata: Mapping[str, DataFrame | str]) -> None:
        projected = df.selectExpr(
            *(name for name in STORED_LISTINGS if name in df.columns)
        )
        commit_folder(projected, f"{self.path}/load={self.n_loads()}", metadata)

    def _loaded(self, load_ids: range | list[int]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**STORED_LISTINGS, "load": "int"}))
        if load_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/load={load_id}" for load_id in load_ids))

    def _notes(self, name: str) -> dict[int, str]:
        """Map load id to the path of metadata entry `name`, for each load that has it."""
        paths = find_commit_metadata(self.spark, self.path, name)
        return {int(folder.rpartition("=")[2]): path for folder, path in paths.items()}

    def _read_notes(self, name: str, fields: Fields, since: int = 0) -> DataFrame:
        paths = [
            path for load_id, path in self._notes(name).items() if load_id >= since
        ]
        reader = self.spark.read.schema(to_ddl(fields)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)
