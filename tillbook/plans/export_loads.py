"""Load CSV exports from multiple shops in one run, accepting or rejecting each export as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.joins import broadcast_if_small, lookup_join, union_all
from tillbook.operators.records import cast_columns
from tillbook.quality.constraints import violations
from tillbook.schema import TABLES, Table, Tables
from tillbook.session import run_in_parallel
from tillbook.sources import shop_exports
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Load, Store

OUTCOMES = (
    "missing_file",
    "broken_quoting",
    "missing_column",
    "bad_value",
    "repeated_key",
    "orphan",
    "accepted",
)
"""Outcomes in order of precedence. Each export is assigned the first that applies."""

_OUTCOMES_TABLE = "export_outcomes"


def load_exports(lines: DataFrame, store: Store, run_id: str) -> Load:
    """Publish the accepted exports as five typed tables with an `export_id` column and one manifest row per export.

    Keys are unique only within an export, so use a dedicated store for these loads.
    """
    if existing_load := store.find(run_id):
        return existing_load

    def parse_table(table: Table) -> DataFrame:
        return materialize(shop_exports.extract_table_records(lines, table))

    records = dict(
        zip(TABLES, run_in_parallel(store.spark, parse_table, TABLES.values()))
    )
    validation_results = _validate_headers(lines).unionByName(
        _validate_records(records)
    )
    precedence = F.array_position(F.lit(list(OUTCOMES)), F.col("outcome"))
    first_outcome = F.element_at(F.lit(list(OUTCOMES)), F.min(precedence).cast("int"))
    outcomes = materialize(
        validation_results.groupBy("export_id").agg(first_outcome.alias("outcome"))
    )

    accepted_ids = outcomes.filter("outcome = 'accepted'").select("export_id")
    # Avoid shuffling by export so each write task handles one split of the staged records, regardless of export size.
    accepted_lookup = broadcast_if_small(accepted_ids)
    tables = {
        name: cast_columns(
            lookup_join(df.drop("broken"), accepted_lookup, "export_id", "left_semi"),
            TABLES[name],
        )
        for name, df in records.items()
    }
    return store.publish(
        run_id, {**tables, _OUTCOMES_TABLE: outcomes}, parts=accepted_ids, job="exports"
    )


def summarize_exports(load: Load) -> DataFrame:
    """Return the outcome, loaded row count and order revenue for each export."""
    stored = union_all(
        load.read(name, f"export_id bigint, {table.schema}").selectExpr(
            "export_id", "total_amount" if name == "orders" else "NULL AS total_amount"
        )
        for name, table in TABLES.items()
    )
    metrics = stored.groupBy("export_id").agg(
        F.count("*").alias("rows_loaded"), total("total_amount").alias("revenue")
    )
    return (
        load.read(_OUTCOMES_TABLE, "export_id bigint, outcome string")
        .join(metrics, "export_id", "left")
        .fillna(0)
    )


def _validate_headers(lines: DataFrame) -> DataFrame:
    """Return one outcome per export, based only on its file headers."""
    has_missing_column = " OR ".join(
        f"(file_name = '{table.file_name}' AND get(positions, {index}) IS NULL)"
        for table in TABLES.values()
        for index, field in enumerate(table.fields)
        if field.default is None
    )
    outcome = f"""CASE WHEN count(*) < {len(TABLES)} THEN 'missing_file'
                       WHEN any(header IS NULL) THEN 'broken_quoting'
                       WHEN any({has_missing_column}) THEN 'missing_column'
                       ELSE 'accepted' END"""
    outcomes = (
        shop_exports.parse_headers(lines)
        .groupBy("export_id")
        .agg(F.expr(outcome).alias("outcome"))
    )
    return (
        lines.select("export_id")
        .distinct()
        .join(outcomes, "export_id", "left")
        .fillna({"outcome": "missing_file"})
    )


def _validate_records(records: Tables) -> DataFrame:
    """Return zero or more outcomes per export, one for each constraint violation or quoting error."""
    outcome = """CASE WHEN rule = 'foreign_key' THEN 'orphan'
                      WHEN rule IN ('primary_key', 'unique') AND value IS NOT NULL THEN 'repeated_key'
                      ELSE 'bad_value' END"""
    constraint_errors = violations(records, ["export_id"]).selectExpr(
        "export_id", f"{outcome} AS outcome"
    )
    csv_errors = (
        df.filter("broken").selectExpr("export_id", "'broken_quoting' AS outcome")
        for df in records.values()
    )
    return union_all([constraint_errors, *csv_errors])
