"""Pair generation within groups, tiled to bound the size of each unit of work."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.session import PAIR_TILE_SIZE
from tillbook.sources.scratch import materialize


def pairs_in_array(df: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Return all pairs `(a, b)` where `a` precedes `b` in `array_col`. The caller must bound the array length."""
    exploded = df.selectExpr(
        *keep_cols, array_col, f"posexplode({array_col}) AS (position, a)"
    )
    return exploded.selectExpr(
        *keep_cols,
        "a",
        f"explode(slice({array_col}, position + 2, size({array_col}))) AS b",
    )


def tiled_pairs(df: DataFrame, group_col: str, member: Column) -> DataFrame:
    """Return `(group_col, a, b)` with `a < b` for all member pairs in a group. Members must be unique per group.

    Each group is hashed into tiles of roughly the configured size, and every pair of tiles is a separately
    shuffled unit of work. The output is still quadratic, so callers should first remove or merge the members
    whose pairs they can account for without enumerating them.
    """
    members = df.select(group_col, member.alias("member"))
    tile_size = PAIR_TILE_SIZE.get(df.sparkSession)
    tile_counts = members.groupBy(group_col).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = materialize(
        lookup_join(members, tile_counts, group_col)
        .groupBy(group_col, "tiles", F.expr("pmod(xxhash64(member), tiles) AS tile"))
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )

    # An explicit partition count keeps these few but expensive rows from being coalesced into one task.
    join_keys = [group_col, "first", "second"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_tiles = tiles.filter("tile < tiles - 1").selectExpr(
        group_col,
        "tile AS first",
        "explode(sequence(tile + 1, tiles - 1)) AS second",
        "members AS these",
    )
    right_tiles = tiles.filter("tile > 0").selectExpr(
        group_col,
        "explode(sequence(0, tile - 1)) AS first",
        "tile AS second",
        "members AS those",
    )
    cross_tile_pairs = (
        left_tiles.repartition(num_partitions, *join_keys)
        .join(
            right_tiles.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        .selectExpr(group_col, "explode(these) AS this", "those")
        .selectExpr(group_col, "this", "explode(those) AS that")
        .selectExpr(group_col, "least(this, that) AS a", "greatest(this, that) AS b")
    )
    return pairs_in_array(tiles, "members", group_col).unionByName(cross_tile_pairs)


def tiled_join(left: DataFrame, right: DataFrame, group_col: str) -> DataFrame:
    """Join many-to-many on `group_col` by salting `left` into tiles and replicating `right` to each tile."""
    spark = left.sparkSession
    join_keys = [group_col, "tile"]
    tile_counts = left.groupBy(group_col).agg(
        F.ceil(F.count("*") / PAIR_TILE_SIZE.get(spark)).alias("tiles")
    )
    salted = lookup_join(left, tile_counts, group_col).withColumn(
        "tile", F.pmod(F.xxhash64(*left.columns), F.col("tiles"))
    )
    replicated = lookup_join(right, tile_counts, group_col).withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        side.drop("tiles").repartition(num_partitions, *join_keys)
        for side in (salted, replicated)
    )
    return replicated.join(salted.hint("merge"), join_keys).drop("tile")
