"""Row counts, content fingerprints and the manifest that records them for a load.

A fingerprint is based on the sum of row hashes, so it needs no sort and is independent of row order and file layout.
It detects accidental differences between loads but does not protect against deliberate tampering.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.schema import TABLES, Table, Tables
from tillbook.sources.files import create_small_dataframe

MANIFEST_SCHEMA = "run_id string, loaded_at timestamp, row_counts_json string, content_sha1 string, producer string"


def table_row_counts(tables: Tables) -> DataFrame:
    """Return `(table_name, row_count)` for any set of tables."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def compute_content_fingerprints(tables: Tables) -> DataFrame:
    """Return `(table_name, row_count, fingerprint)` for the five tables, using a hash that any engine can reproduce."""
    stack_args = ", ".join(
        f"'{name}', {name}_rows, {name}_fingerprint" for name in TABLES
    )
    digests_df = _digests(tables, _portable_hash_sql)
    return digests_df.selectExpr(
        f"stack({len(TABLES)}, {stack_args}) AS (table_name, row_count, fingerprint)"
    )


def manifest_aggregates(table: Table) -> list[Column]:
    """Build the `n` and `hash_sum` aggregates, the only table metrics that `manifest` needs."""
    return _count_and_hash_aggregates(_fast_hash_sql(table))


def manifest(
    tables: Tables,
    run_id: str,
    producer: str,
    loaded_at: datetime | None = None,
    load_keys_df: DataFrame | None = None,
    observed: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Build the manifest row for a load of the five tables. `loaded_at` defaults to the current time.

    If the tables contain multiple loads, pass their identifying keys in `load_keys_df` to get one row per load.
    For a single load, a writer that has already collected `manifest_aggregates` for every table can pass the
    results in `observed`, keyed by table name, to avoid scanning the tables.
    """
    sorted_tables = sorted(TABLES.values(), key=lambda table: table.file_name)
    counts_format = (
        "{" + ", ".join(f'"{table.file_name}": %d' for table in sorted_tables) + "}"
    )
    load_timestamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    return _digests(tables, _fast_hash_sql, load_keys_df, observed).select(
        *([] if load_keys_df is None else load_keys_df.columns),
        F.lit(run_id).alias("run_id"),
        F.date_trunc("second", load_timestamp).alias("loaded_at"),
        F.format_string(
            counts_format, *(f"{table.name}_rows" for table in sorted_tables)
        ).alias("row_counts_json"),
        F.sha1(
            F.concat_ws(",", *(f"{table.name}_fingerprint" for table in sorted_tables))
        ).alias("content_sha1"),
        F.lit(producer).alias("producer"),
    )


def _fast_hash_sql(table: Table) -> str:
    """Build SQL for a typed row hash cheap enough for every load. `xxhash64` skips nulls, so null flags are added."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in table.columns)})"


def _portable_hash_sql(table: Table) -> str:
    """Build SQL for the first 60 bits of a row's SHA-1. Length prefixes make field boundaries unambiguous."""
    string_exprs = [f"cast({name} AS string)" for name in table.columns]
    encoded = ", ".join(
        f"octet_length({expr}), if({expr} IS NULL, 'N', ':'), {expr}"
        for expr in string_exprs
    )
    return f"cast(conv(substring(sha1(concat_ws('', {encoded})), 1, 15), 16, 10) AS bigint)"


def _count_and_hash_aggregates(hash_sql: str) -> list[Column]:
    return [
        F.expr("count(*) AS n"),
        F.expr(f"sum(cast({hash_sql} AS decimal(28,0))) AS hash_sum"),
    ]


def _digests(
    tables: Tables,
    build_hash_sql: Callable[[Table], str],
    load_keys_df: DataFrame | None = None,
    observed: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Compute `<table>_rows` and `<table>_fingerprint` for all five tables, with one row per load."""
    group_keys = [] if load_keys_df is None else load_keys_df.columns
    if observed:
        metrics = [
            (name, observed[name]["n"], observed[name]["hash_sum"]) for name in TABLES
        ]
        totals_df = create_small_dataframe(
            tables["users"].sparkSession,
            metrics,
            "table_name string, n bigint, hash_sum decimal(38,0)",
        )
    else:
        totals_df = union_all(
            tables[name]
            .groupBy(*group_keys)
            .agg(*_count_and_hash_aggregates(build_hash_sql(table)))
            .withColumn("table_name", F.lit(name))
            for name, table in TABLES.items()
        )
    if load_keys_df is not None:
        totals_df = totals_df.unionByName(load_keys_df, allowMissingColumns=True)

    agg_exprs = []
    for name in TABLES:
        row_count, hash_sum = (
            f"coalesce(max({metric}) FILTER (WHERE table_name = '{name}'), 0)"
            for metric in ("n", "hash_sum")
        )
        agg_exprs += [
            f"{row_count} AS {name}_rows",
            f"sha1({row_count} || ':' || {hash_sum}) AS {name}_fingerprint",
        ]
    return totals_df.groupBy(*group_keys).agg(*map(F.expr, agg_exprs))
