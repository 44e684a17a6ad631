"""Atomically replace the contents of a store with five CSV inputs.

The inputs are parsed and written once, as an uncommitted load that is invisible to readers. Validation runs on the
written files, and the manifest is committed only if it passes, using metrics collected during the write. An
uncommitted load from this job is never resumed by any job.
"""

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.operators.records import cast_columns
from tillbook.quality import constraints
from tillbook.schema import TABLES, Table, Tables
from tillbook.session import run_in_parallel, together
from tillbook.sources import files
from tillbook.sources.csv_inputs import read_csv_input
from tillbook.sources.provenance import manifest, manifest_aggregates
from tillbook.sources.scratch import materialize
from tillbook.sources.store import DEFAULT_PRODUCER, Load, Store

_RECORDS_READ_FILE = "records_read.json"


class LoadRejected(Exception):
    """Raised when the inputs violate a constraint. Exposes the raw `records` and their counts in `records_read`."""

    def __init__(self, records: Tables, records_read: dict[str, int]):
        super().__init__("the inputs break the constraints of the store")
        self.records = records
        self.records_read = records_read

    def violations(self) -> DataFrame:
        """Return all violations in the `constraints.violations` format. Unparseable records have the rule `quoting`."""
        parsed = {
            name: df.filter("broken_record IS NULL")
            for name, df in self.records.items()
        }
        corrupt_records = union_all(
            df.filter("broken_record IS NOT NULL").selectExpr(
                f"'{name}' AS table_name", "broken_record AS value"
            )
            for name, df in self.records.items()
        )
        quoting_violations = constraints.count_values(corrupt_records).withColumn(
            "rule", F.lit("quoting")
        )
        return union_all([constraints.violations(parsed), quoting_violations], pad=True)


def resolve_input_paths(spark: SparkSession, source_dir: str) -> dict[Table, str]:
    """Return the five `<table>.csv` paths in `source_dir`. Raise `FileNotFoundError` if any is missing."""
    paths = {table: f"{source_dir}/{table.file_name}" for table in TABLES.values()}
    if missing_paths := [
        path for path in paths.values() if not files.exists(spark, path)
    ]:
        raise FileNotFoundError(f"missing input: {', '.join(missing_paths)}")
    return paths


def load_csv_folder(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    run_id: str,
    producer: str = DEFAULT_PRODUCER,
) -> Load:
    """Publish the five `<table>.csv` inputs in `source_dir` as the store's next load, or raise `LoadRejected`."""
    store = Store(spark, store_dir)
    if existing_load := store.find(run_id):
        return existing_load
    paths = resolve_input_paths(spark, source_dir)
    load = store.begin(run_id, job=None)

    def stage_table(table: Table) -> tuple[DataFrame, dict]:
        """Write one table as Parquet and return its raw records and metrics (`manifest_aggregates` and `malformed`)."""
        raw = read_csv_input(spark, paths[table], table)
        observation = Observation()
        is_malformed = F.expr(
            " OR ".join(f"{column} IS NULL" for column in table.columns)
        )
        typed = cast_columns(raw, table).drop("broken_record")
        observed = typed.observe(
            observation,
            *manifest_aggregates(table),
            F.count_if(is_malformed).alias("malformed"),
        )
        observed.write.parquet(load.path(table.name))
        return raw, observation.get

    records, metrics = (
        dict(zip(TABLES, results))
        for results in zip(*run_in_parallel(spark, stage_table, paths))
    )
    counts = {name: table_metrics["n"] for name, table_metrics in metrics.items()}
    files.write_text(spark, load.path(_RECORDS_READ_FILE), json.dumps(counts))
    if not any(table_metrics["malformed"] for table_metrics in metrics.values()):
        staged_tables = load.tables()
        keys_valid, manifest_df = together(
            spark,
            lambda: constraints.satisfies_key_constraints(staged_tables),
            lambda: materialize(
                manifest(staged_tables, run_id, producer, observed=metrics)
            ),
        )
        if keys_valid:
            load.finish(manifest_df)
            return load
    load.reject()
    raise LoadRejected(records, counts)


def records_read(load: Load) -> dict[str, int]:
    """Return the input record counts of a full refresh, keyed by table name."""
    return json.loads(files.read_text(load.spark, load.path(_RECORDS_READ_FILE)))
