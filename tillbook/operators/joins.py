"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import BROADCAST_KEYS

_MAX_RANGES = 128
_PREFIX_TRIM_LENGTHS = (*range(12), 16, 24, 32, 2**30)


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `pad`, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key, using null-safe equality.

    Adaptive execution broadcasts `lookup_df` if it is small at runtime, and otherwise splits skewed partitions
    across tasks. It can only split when both sides come straight from a shuffle and nothing downstream relies
    on their partitioning, which a plain join next to an aggregate on the same key rules out. Null-safe
    equality uses its own partitioning expressions, so the join always gets shuffles that can be split.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of one numeric key column if its row count is within the limit."""
    return F.broadcast(keys_df) if _can_broadcast(keys_df) else keys_df


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a large DataFrame into rows that may match `keys_df` on its columns and rows that definitely do not.

    This lets the second part skip a shuffle; all rows with the same key stay together. If `keys_df` is too large
    to broadcast, every row stays in the first part, and the caller's own join or aggregate does the matching.
    """
    if not _can_broadcast(keys_df):
        return df, df.filter("false")
    return _join_on_hashes(df, keys_df, "left_semi"), _join_on_hashes(
        df, keys_df, "left_anti"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large DataFrame to `keys_df` on its columns. Hash collisions may cause false positives."""
    if not _can_broadcast(keys_df):
        return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")
    return _join_on_hashes(df, keys_df, "left_semi")


def build_range_predicate(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate that covers every value of `column` in `keys_df` with a bounded number of ranges.

    Unlike a join, it can be pushed down to Parquet to skip files, row groups and pages. Values are grouped into
    ranges by prefix, trimming as few trailing characters as the range limit allows.
    """
    values = keys_df.filter(f"{column} IS NOT NULL").selectExpr(
        f"{column} AS value", f"string({column}) AS text"
    )
    prefixes = [
        F.expr(f"left(text, length(text) - {trim_length})")
        for trim_length in _PREFIX_TRIM_LENGTHS
    ]
    distinct_counts = values.agg(
        *(F.approx_count_distinct(prefix, 0.1) for prefix in prefixes)
    ).first()
    prefix = next(
        prefix
        for prefix, count in zip(prefixes, distinct_counts)
        if count <= _MAX_RANGES
    )
    bounds = values.groupBy(prefix).agg(F.min("value"), F.max("value")).collect()
    conditions = [
        F.col(column).isNull(),
        *(F.col(column).between(low, high) for _, low, high in bounds),
    ]
    while len(conditions) > 1:
        conditions = [*conditions[2:], conditions[0] | conditions[1]]
    return conditions[0]


def _can_broadcast(keys_df: DataFrame) -> bool:
    return keys_df.count() <= BROADCAST_KEYS.get(keys_df.sparkSession)


def _join_on_hashes(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Broadcast join on 8-byte key hashes, so the key count bounds the broadcast size regardless of key length."""
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    return df.join(
        F.broadcast(keys_df.selectExpr(f"{key_hash} AS _key_hash")),
        F.expr(f"{key_hash} = _key_hash"),
        how,
    )
