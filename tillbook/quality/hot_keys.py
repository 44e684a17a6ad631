"""Detect hot keys: foreign key values that account for a large share of a child table and cause join skew."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.schema import TABLES, Table, Tables

_BUCKETS_PER_HOT_KEY = 50


def find_hot_keys(tables: Tables, min_share: float = 0.005) -> DataFrame:
    """Find the foreign key values that appear in at least `min_share` of their table's rows, in two scans per table.

    The first scan hashes the keys into a fixed number of buckets and counts the rows per bucket in parallel. A hot key
    makes its bucket hot, so the second scan counts only the keys in hot buckets. `rows_estimate` is therefore exact.
    """
    num_buckets = ceil(_BUCKETS_PER_HOT_KEY / min_share)
    keys = union_all(
        _unpivot_foreign_keys(df, TABLES[name])
        for name, df in tables.items()
        if TABLES[name].foreign_keys
    )
    keys = keys.withColumn(
        "bucket", F.pmod(F.xxhash64("key_value"), F.lit(num_buckets))
    )
    bucket_columns = ["foreign_key", "bucket"]
    bucket_counts = (
        keys.groupBy(bucket_columns)
        .count()
        .withColumn(
            "table_rows", F.sum("count").over(Window.partitionBy(bucket_columns[0]))
        )
    )
    # Safe to broadcast: each foreign key has at most 1 / min_share hot buckets, regardless of table size.
    hot_buckets = F.broadcast(
        bucket_counts.filter(f"count >= {min_share} * table_rows")
    )
    return (
        keys.join(hot_buckets, bucket_columns)
        .groupBy("foreign_key", "key_value", "table_rows")
        .agg(F.count("*").alias("rows_estimate"))
        .filter(f"key_value IS NOT NULL AND rows_estimate >= {min_share} * table_rows")
    )


def _unpivot_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
    stack_args = ", ".join(
        f"'{table.name}.{field.name}', {field.name}" for field in table.foreign_keys
    )
    return df.selectExpr(
        f"stack({len(table.foreign_keys)}, {stack_args}) AS (foreign_key, key_value)"
    )
