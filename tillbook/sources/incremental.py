"""Parquet tables that are updated incrementally in batches.

Each batch is written to its own folder and becomes visible only once committed, so readers never see partial
batches. Writes are idempotent: a batch replayed after a restart is identified by its number and skipped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import (
    build_range_predicate,
    filter_by_keys,
    split_by_keys,
    union_all,
)
from tillbook.schema import ColumnTypes, conform_to_schema, to_ddl
from tillbook.session import LEDGER_SCAN_BYTES
from tillbook.sources import files

_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class BatchLog:
    """An append-only table."""

    spark: SparkSession
    folder: str
    columns: ColumnTypes

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        names = files.list_folders_containing(
            self.spark, self.folder, files.SUCCESS_MARKER
        )
        return sorted(int(name.removeprefix("batch_")) for name in names)

    def append(self, batch_no: int, df: DataFrame) -> None:
        files.write_if_incomplete(
            conform_to_schema(df, self.columns), self._path(batch_no)
        )

    def read_batches(self, *batch_numbers: int) -> DataFrame:
        return files.read_parquet(
            self.spark,
            to_ddl(self.columns),
            [self._path(number) for number in batch_numbers],
        )

    def read(self, before: float = inf) -> DataFrame:
        """Read all batches, or only those numbered below `before`."""
        return self.read_batches(
            *(number for number in self.batch_numbers() if number < before)
        )

    def size(self, *batch_numbers: int) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            files.total_bytes(self.spark, self._path(number))
            for number in batch_numbers
        )

    def _path(self, batch_no: int) -> str:
        return f"{self.folder}/batch_{batch_no}"


class _MergeTableParts(NamedTuple):
    """Batch numbers in a `MergeTable`: at most one snapshot, at most one later digest, and subsequent updates."""

    snapshot: list[int]
    digest: list[int]
    updates: list[int]


class MergeTable:
    """A merge-on-read table with one row per key, into which each batch is upserted.

    `values` maps each non-key column to its type and the SQL aggregate that merges it, such as `sum(revenue)` or
    `max_by(status, record_no)`. The aggregates must be associative, because each batch writes only its own rows
    and merging happens at read time. Every `compact_every` batches, all updates since the snapshot are compacted
    into one digest. The full table is rewritten only once those updates reach a quarter of the snapshot's size.

    Files are sorted by key, and snapshot files cover disjoint key ranges. Lookups push the requested key ranges
    down to the scan, so a small batch reads only a small part of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: ColumnTypes,
        values: Mapping[str, tuple[str, str]],
        compact_every: int = 50,
    ):
        columns = {
            **keys,
            **{name: data_type for name, (data_type, _) in values.items()},
        }
        self._keys = list(keys)
        self._merges = [
            f"cast({agg_sql} AS {data_type}) AS {name}"
            for name, (data_type, agg_sql) in values.items()
        ]
        self._compact_every = compact_every
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", columns)
        self._digests = BatchLog(spark, f"{folder}/digests", columns)
        self._updates = BatchLog(spark, f"{folder}/updates", columns)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, which precedes batch 0. `df` must have one row per key."""
        self._snapshots.append(0, df.orderBy(self._keys))

    def batch_numbers(self) -> list[int]:
        """Return the merged batch numbers in ascending order."""
        return self._updates.batch_numbers()

    def merge(self, batch_no: int, df: DataFrame) -> None:
        """Upsert a batch, which may have multiple rows per key. Batch numbers must be increasing."""
        layout = self._layout(batch_no)
        if len(layout.updates) >= self._compact_every:
            snapshot_bytes, delta_bytes = self._sizes(layout)
            if delta_bytes >= _COMPACTION_THRESHOLD * snapshot_bytes:
                self._snapshots.append(
                    batch_no, self.read(before=batch_no).orderBy(self._keys)
                )
            else:
                self._digests.append(
                    batch_no, self._merged(self._parts(layout)[1]).orderBy(self._keys)
                )
        self._updates.append(
            batch_no, self._merged(df).sortWithinPartitions(self._keys)
        )

    def read(self, before: float = inf) -> DataFrame:
        """Read the current table, or its state before a given batch. Rows with no updates are not shuffled."""
        layout = self._layout(before)
        snapshot_df, delta_df = self._parts(layout)
        if not layout.snapshot:
            return self._merged(delta_df)
        matched_df, unmatched_df = split_by_keys(
            snapshot_df, delta_df.select(*self._keys)
        )
        return unmatched_df.unionByName(self._merged(matched_df.unionByName(delta_df)))

    def rows_for(self, keys_df: DataFrame, before: float = inf) -> DataFrame:
        """Look up the rows matching `keys_df`. The result may also include non-matching rows.

        `keys_df` must contain either the first key column or all key columns.
        """
        return self._merged(self._versions(keys_df, before))

    def updates(self, batch_no: int) -> DataFrame:
        """Read the updates from a single batch, with one row per key."""
        return self._updates.read_batches(batch_no)

    def unmerged(self, before: float = inf) -> DataFrame:
        """Return the rows that `read` would merge. Filters on the result are pushed down to the Parquet scan."""
        return union_all(self._parts(self._layout(before)))

    def changes(self, batch_no: int) -> DataFrame:
        """Return a batch's changelog: before images with `sign` -1 and after images with `sign` 1.

        To maintain a total over this table incrementally, add each value multiplied by `sign`.
        """
        updates_df = self.updates(batch_no)
        signed_df = updates_df.selectExpr("*", "1 AS sign")
        if not any(self._layout(batch_no)):
            return signed_df
        prior_df = self._versions(updates_df.select(*self._keys), batch_no)
        return self._merged(
            prior_df.selectExpr("*", "explode(array(-1, 1)) AS sign").unionByName(
                signed_df
            ),
            ["sign"],
        )

    def _parts(self, layout: _MergeTableParts) -> tuple[DataFrame, DataFrame]:
        """Read the snapshot and the delta, which consists of all later updates."""
        delta_df = self._updates.read_batches(*layout.updates)
        if layout.digest:
            delta_df = delta_df.unionByName(self._digests.read_batches(*layout.digest))
        return self._snapshots.read_batches(*layout.snapshot), delta_df

    def _sizes(self, layout: _MergeTableParts) -> tuple[int, int]:
        """Return the sizes of the snapshot and the delta in bytes."""
        delta_bytes = self._digests.size(*layout.digest) + self._updates.size(
            *layout.updates
        )
        return self._snapshots.size(*layout.snapshot), delta_bytes

    def _versions(self, keys_df: DataFrame, before: float) -> DataFrame:
        layout = self._layout(before)
        df = union_all(self._parts(layout))
        if sum(self._sizes(layout)) > LEDGER_SCAN_BYTES.get(df.sparkSession):
            df = df.filter(build_range_predicate(keys_df, self._keys[0]))
        return filter_by_keys(df, keys_df)

    def _merged(self, df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        return df.groupBy(*self._keys, *extra_keys).agg(*map(F.expr, self._merges))

    def _layout(self, before: float) -> _MergeTableParts:
        """Select the snapshot, digest and updates to read. A snapshot or digest numbered n covers batches before n."""
        snapshot = [
            number for number in self._snapshots.batch_numbers() if number <= before
        ][-1:]
        digest = [
            number
            for number in self._digests.batch_numbers()
            if max([0, *snapshot]) < number <= before
        ][-1:]
        start = max([0, *snapshot, *digest])
        return _MergeTableParts(
            snapshot,
            digest,
            [number for number in self.batch_numbers() if start <= number < before],
        )


def latest_value_aggregates(
    columns: ColumnTypes, by: str = "record_no"
) -> dict[str, tuple[str, str]]:
    """Build `MergeTable` aggregates that take values from the row with the highest `by`. A null `by` ranks lowest."""
    aggregates = {
        name: (data_type, f"max_by({name}, struct({by}))")
        for name, data_type in columns.items()
    }
    return aggregates | {by: ("bigint", f"max({by})")}


def sum_aggregates(columns: ColumnTypes) -> dict[str, tuple[str, str]]:
    """Build `MergeTable` aggregates that sum each column."""
    return {name: (data_type, f"sum({name})") for name, data_type in columns.items()}
