"""Versioned table store: a directory of numbered loads, where readers see the latest committed load.

    <store>/000002-<run id>/users, products, orders, order_items, payments, ..., load_manifest

Loads are immutable and are committed by writing the manifest last. An uncommitted load is invisible to readers,
so all five tables are replaced atomically. A store supports only one writer at a time.

An uncommitted load records the job that started it and the preceding load. Only that job can resume it, and only
if no load has been committed since. Any other attempt with the same run id gets a new, higher-numbered directory.
"""

import re
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import TABLES, Tables
from tillbook.session import run_in_parallel
from tillbook.sources import files, provenance

MANIFEST_TABLE = "load_manifest"
DEFAULT_PRODUCER = "tillbook"

_ATTEMPT, _REJECTED = "_ATTEMPT", "_REJECTED"
_RUN_ID_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*"


class NoLoad(FileNotFoundError):
    """Raised when the store has no committed load."""


@dataclass(frozen=True)
class Load:
    """A single version of a store's tables."""

    spark: SparkSession
    store_dir: str
    number: int
    run_id: str

    def path(self, name: str) -> str:
        return f"{self.store_dir}/{self.number:06d}-{self.run_id}/{name}"

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table published with this load."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def tables(self) -> Tables:
        return {name: self.read(name, table.schema) for name, table in TABLES.items()}

    def manifest(self) -> DataFrame:
        return self.read(MANIFEST_TABLE, provenance.MANIFEST_SCHEMA)

    def contents(self) -> Tables:
        """Return the five tables and the manifest."""
        return {**self.tables(), MANIFEST_TABLE: self.manifest()}

    def finish(self, manifest: DataFrame) -> None:
        """Commit this load by writing its manifest, making it visible to readers."""
        files.write_if_incomplete(manifest, self.path(MANIFEST_TABLE))

    def reject(self) -> None:
        """Mark this uncommitted load as rejected so that it is never resumed."""
        files.write_text(self.spark, self.path(_REJECTED), "")

    def is_attempt(self, description: str) -> bool:
        """Return whether this load was started with `description` and has not been rejected."""
        is_started, is_rejected = (
            files.exists(self.spark, self.path(marker))
            for marker in (_ATTEMPT, _REJECTED)
        )
        return (
            is_started
            and not is_rejected
            and files.read_text(self.spark, self.path(_ATTEMPT)) == description
        )


@dataclass(frozen=True)
class Store:
    """A handle to a store directory, which need not exist yet. All state is kept on disk."""

    spark: SparkSession
    folder: str

    def loads(self) -> list[Load]:
        """List the committed loads, oldest first."""
        dir_names = files.list_folders_containing(
            self.spark, self.folder, f"{MANIFEST_TABLE}/{files.SUCCESS_MARKER}"
        )
        matches = (
            re.fullmatch(rf"(\d+)-({_RUN_ID_PATTERN})", name) for name in dir_names
        )
        loads = [
            Load(self.spark, self.folder, int(match[1]), match[2])
            for match in matches
            if match
        ]
        return sorted(loads, key=lambda load: load.number)

    def current(self) -> Load:
        loads = self.loads()
        if not loads:
            raise NoLoad(f"{self.folder} holds no finished load")
        return loads[-1]

    def find(self, run_id: str) -> Load | None:
        """Return the committed load for `run_id`, or None if there is none."""
        return next((load for load in self.loads() if load.run_id == run_id), None)

    def begin(self, run_id: str, job: str | None) -> Load:
        """Resume an interrupted attempt of `job` or start an empty load. The load is invisible until committed."""
        if not re.fullmatch(_RUN_ID_PATTERN, run_id):
            raise ValueError(
                f"a run id consists of letters, digits, '.', '_' and '-', unlike {run_id!r}"
            )
        latest_number = max((load.number for load in self.loads()), default=0)
        description = f"{job} after load {latest_number}"
        load = Load(self.spark, self.folder, latest_number + 1, run_id)
        while files.exists(self.spark, load.path("")):
            if load.is_attempt(description):
                return load
            load = replace(load, number=load.number + 1)
        if job:
            files.write_text(self.spark, load.path(_ATTEMPT), description)
        return load

    def publish(
        self,
        run_id: str,
        tables: Tables,
        producer: str = DEFAULT_PRODUCER,
        loaded_at: datetime | None = None,
        parts: DataFrame | None = None,
        job: str | None = "publish",
    ) -> Load:
        """Write the five required tables, and any others in `tables`, as the next load. The data is not validated.

        Retrying with the same `run_id` and `job` resumes an interrupted attempt; without a `job` it starts over.
        A committed load is never rewritten. For `parts`, see `provenance.manifest`.
        """
        if missing_tables := TABLES.keys() - set(tables):
            raise ValueError(f"a load needs the tables {sorted(missing_tables)} too")
        if committed_load := self.find(run_id):
            return committed_load
        load = self.begin(run_id, job)

        def write_table(name: str) -> DataFrame:
            df = tables[name]
            files.write_if_incomplete(df, load.path(name))
            return load.read(name, df.schema.toDDL())

        written_tables = dict(
            zip(tables, run_in_parallel(self.spark, write_table, tables))
        )
        load.finish(
            provenance.manifest(written_tables, run_id, producer, loaded_at, parts)
        )
        return load
