"""Load the valid records of a dirty delivery and quarantine the rest.

A job validates the candidates (the latest well-formed record for each key) and assigns each an
`outcome`. The load includes two extra tables: `lineage` lists the accepted records, and
`quarantine` holds all other records in their raw form.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.records import (
    get_latest_records,
    with_bad_columns,
    deduplicate_records,
)
from tillbook.schema import TABLES, DEPENDENCY_TIERS, Table, Tables
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Load, Store

LOADED = "loaded"
ORPHAN = "orphan"

_LINEAGE_SCHEMA = "table_name string, record_no bigint, row_key string, outcome string"
_QUARANTINE_SCHEMA = f"{_LINEAGE_SCHEMA}, bad_columns string, fields map<string,string>, received_at timestamp"


def load_with_quarantine(delivery: Tables, store: Store, run_id: str) -> Load:
    """Publish the valid rows of a delivery as a full load.

    If several users share an email, only the one with the lowest `record_no` is loaded. A row whose parent is not
    loaded is an orphan, so rejections cascade down the foreign keys.
    """
    if existing_load := store.find(run_id):
        return existing_load

    def validate_table(table: Table, validated_tables: Tables) -> DataFrame:
        df = candidates(delivery, table)
        for field in table.unique_fields:
            first_occurrences = df.groupBy(field.name).agg(
                F.min("record_no").alias("first_claim")
            )
            joined = lookup_join(df, first_occurrences, field.name)
            df = reject_rows(
                joined, "record_no != first_claim", f"{field.name}_taken"
            ).drop("first_claim")
        df = reject_orphans(df, table, filter_by_outcome(validated_tables, [LOADED]))
        return df.fillna({"outcome": LOADED})

    validated_tables = validate_in_dependency_order(store.spark, validate_table)
    tables = filter_by_outcome(validated_tables, [LOADED])
    return store.publish(
        run_id,
        {
            **tables,
            **build_lineage_and_quarantine(delivery, validated_tables, [LOADED]),
        },
        job="screening",
    )


def lineage(load: Load) -> DataFrame:
    """Read the `lineage` table, which lists the records that a screened load accepted."""
    return load.read("lineage", _LINEAGE_SCHEMA)


def quarantine(load: Load) -> DataFrame:
    """Read the records that a screened load quarantined, with their raw values in `fields`."""
    return load.read("quarantine", _QUARANTINE_SCHEMA)


def get_record_outcomes(load: Load) -> DataFrame:
    """Return the outcome of every record in the source delivery of a screened load."""
    accepted = lineage(load)
    return accepted.unionByName(quarantine(load).select(*accepted.columns))


def candidates(delivery: Tables, table: Table) -> DataFrame:
    """Return the typed candidate records of one table, with `outcome` initialized to null."""
    latest_records = get_latest_records(delivery[table.name].drop("received_at"), table)
    return latest_records.withColumn("outcome", F.lit(None).cast("string"))


def reject_rows(df: DataFrame, condition: str, outcome: str) -> DataFrame:
    """Set `outcome` on the rows that match `condition` and have no outcome yet."""
    return df.withColumn(
        "outcome", F.expr(f"coalesce(outcome, if({condition}, '{outcome}', NULL))")
    )


def reject_orphans(df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Mark rows as orphans if a foreign key has no match in `parents`. Parent keys must be unique."""
    for field in table.foreign_keys:
        parent_keys = parents[field.parent].selectExpr(field.name, "true AS has_parent")
        df = reject_rows(
            lookup_join(df, parent_keys, field.name, "left"),
            "has_parent IS NULL",
            ORPHAN,
        ).drop("has_parent")
    return df


def validate_in_dependency_order(
    spark: SparkSession, validate_table: Callable[[Table, Tables], DataFrame]
) -> Tables:
    """Run `validate_table` once per table, passing it the validated tables of earlier dependency tiers."""
    validated_tables: dict[str, DataFrame] = {}
    for tier in DEPENDENCY_TIERS:
        tier_results = run_in_parallel(
            spark,
            lambda table: materialize(validate_table(table, validated_tables)),
            tier,
        )
        validated_tables |= {table.name: df for table, df in zip(tier, tier_results)}
    return validated_tables


def filter_by_outcome(validated_tables: Tables, outcomes: Collection[str]) -> Tables:
    """Return the business columns of the candidates whose outcome is in `outcomes`."""
    matches_outcome = F.col("outcome").isin(*outcomes)
    return {
        name: df.filter(matches_outcome).selectExpr(*TABLES[name].columns)
        for name, df in validated_tables.items()
    }


def build_lineage_and_quarantine(
    delivery: Tables, validated_tables: Tables, accepted_outcomes: Collection[str]
) -> Mapping[str, DataFrame]:
    """Build the `lineage` and `quarantine` tables. Every distinct record appears in exactly one of them."""
    is_accepted = F.col("outcome").isin(*accepted_outcomes)

    def build_lineage(table: Table) -> DataFrame:
        columns = [
            f"'{table.name}' AS table_name",
            "record_no",
            f"{table.key} AS row_key",
            "outcome",
        ]
        return validated_tables[table.name].filter(is_accepted).selectExpr(*columns)

    def build_quarantine(table: Table) -> DataFrame:
        with_outcomes = lookup_join(
            delivery[table.name],
            validated_tables[table.name].select("record_no", "outcome"),
            "record_no",
            "left",
        )
        quarantined = deduplicate_records(
            with_outcomes.filter(F.isnull("outcome") | ~is_accepted)
        )
        map_args = ", ".join(f"'{name}', {name}" for name in table.columns)
        return with_bad_columns(quarantined, table).selectExpr(
            f"'{table.name}' AS table_name",
            "record_no",
            f"nullif({table.key}, '') AS row_key",
            "coalesce(outcome, if(bad_columns = '', 'superseded', 'malformed')) AS outcome",
            "bad_columns",
            f"map({map_args}) AS fields",
            "received_at",
        )

    return {
        "lineage": union_all(map(build_lineage, TABLES.values())),
        "quarantine": union_all(map(build_quarantine, TABLES.values())),
    }
