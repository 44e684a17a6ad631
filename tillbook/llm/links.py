"""Shared helpers for similarity joins: exact deduplication, blocked comparison and link aggregation.

A *node* represents a group of exact duplicates and is the group's lowest id. Linked pairs are never materialized:
for each node, a block pair emits only the number of rows it links to there and one node in the same component.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import map_groups
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]
"""A function that returns the boolean adjacency matrix between the rows of two tables."""


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return `(id, row_hash, node, copies)` for each non-null id in `(id, row_hash, fingerprint)`.

    Rows with the same fingerprint are duplicates; null fingerprints never match. If several rows share an id, the
    one with the lowest `row_hash` is kept.
    """
    min_row = F.min(F.struct("row_hash", "fingerprint")).alias("row")
    deduped = (
        df.filter("id IS NOT NULL").groupBy("id").agg(min_row).select("id", "row.*")
    )
    groups = deduped.groupBy("fingerprint").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    joined = lookup_join(
        deduped,
        groups.filter("fingerprint IS NOT NULL AND copies > 1"),
        "fingerprint",
        "left",
    )
    return materialize(
        joined.selectExpr(
            "id", "row_hash", "nvl(node, id) AS node", "nvl(copies, 1) AS copies"
        )
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given the edges `(src, dst)`."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def find_links_in_blocks(
    members: DataFrame, scope_cols: Sequence[str], match_fn: Comparison
) -> DataFrame:
    """Return one `(node, links, neighbour)` row per node and block pair in which that node has links.

    `members` must contain `scope_cols`, `node`, `copies`, `block`, `others` (the blocks to compare against, including
    the row's own) and any columns that `match_fn` needs. A block pair is two blocks in the same scope, or a block
    with itself. The caller must bound the block sizes and ensure that two nodes are linked in at most one scope.
    """

    def compare_blocks(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        if rows["low"][0] == rows["high"][0]:
            src, dst = np.nonzero(np.triu(match_fn(rows, rows), 1))
        else:
            is_low = rows["block"].to_numpy() == rows["low"].to_numpy()
            left = np.flatnonzero(is_low)
            right = np.flatnonzero(~is_low)
            matrix = (
                match_fn(rows.take(left), rows.take(right))
                if len(left) and len(right)
                else np.zeros((0, 0))
            )
            src, dst = (
                indices[matches]
                for indices, matches in zip((left, right), np.nonzero(matrix))
            )
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        neighbours = nodes[local_connected_components(len(nodes), src, dst)]
        return pa.table(
            {"node": nodes, "links": links.astype(np.int64), "neighbour": neighbours}
        ).filter(links > 0)

    exploded = members.withColumn("other", F.explode("others"))
    paired = exploded.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    schema = "node long, links long, neighbour long"
    return materialize(
        map_groups(
            paired.drop("others", "other"),
            [*scope_cols, "low", "high"],
            compare_blocks,
            schema,
        )
    )


def summarize_links(duplicate_groups: DataFrame, block_links: DataFrame) -> DataFrame:
    """Return `(id, node, copies, n_links, component)` for each row from `group_exact_duplicates`.

    Exact duplicates count as linked to each other.
    """
    components = connected_components(block_links.select("node", "neighbour"))
    node_stats = (
        block_links.select("node", "links")
        .unionByName(components, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    )
    return lookup_join(duplicate_groups, node_stats, "node", "left").selectExpr(
        "id",
        "node",
        "copies",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
