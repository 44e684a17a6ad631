"""Weighted PageRank on the product co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.graphs.baskets import Baskets, BulkBaskets
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.pagerank import build_adjacency_lists, pagerank
from tillbook.operators.pairs import pairs_in_array
from tillbook.sources.scratch import leaving_one_table, materialize


@leaving_one_table
def product_centrality(
    order_items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree (`neighbours`) and PageRank `score`, weighting edges by shared order count.

    Ordinary baskets become weighted edges. Each bulk basket becomes a hub node that sums its members' contributions
    and passes the total to every member, which then subtracts its own contribution. This is equivalent to a clique
    over the members, but needs only one row per member.
    """
    baskets = Baskets.from_lines(order_items)
    pairs = pairs_in_array(baskets.ordinary, "products")
    edges = materialize(pairs.groupBy("a", "b").agg(F.count("*").alias("weight")))
    nodes = materialize(
        _build_nodes(edges, baskets.bulk).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    hops = [
        build_adjacency_lists(arcs) for arcs in _build_hops(edges, nodes, baskets.bulk)
    ]
    return nodes.join(pagerank(nodes, hops, iterations, damping), "node").select(
        "product_id", "neighbours", "score"
    )


def _build_hops(
    edges: DataFrame, nodes: DataFrame, bulk: BulkBaskets | None
) -> list[DataFrame]:
    """Build the arcs for each hop of an iteration: one hop, or two if there are hubs. Hubs have negative node IDs."""
    attrs = nodes.selectExpr("product_id", "struct(node, neighbours, strength) AS end")
    triplets = lookup_join(
        lookup_join(edges, attrs.toDF("a", "end_a"), "a"), attrs.toDF("b", "end_b"), "b"
    )
    symmetric = triplets.selectExpr(
        "stack(2, end_a, end_b.node, end_b, end_a.node) AS (start, target)", "weight"
    )
    direct_arcs = _select_arcs(
        symmetric, "start.node", "target", "weight / start.strength", "start.neighbours"
    )
    if bulk is None:
        return [direct_arcs]

    members = bulk.members.filter("basket_size > 1")
    hubs = materialize(
        members.select("order_id")
        .distinct()
        .withColumn("hub", -1 - F.monotonically_increasing_id())
    )
    spokes = materialize(
        lookup_join(lookup_join(members, hubs, "order_id"), nodes, "product_id")
    )
    hub_counts = spokes.groupBy("node", "strength").agg(F.count("*").alias("hubs"))
    to_hub = _select_arcs(
        lookup_join(spokes, hub_counts, ["node", "strength"]),
        "node",
        "hub",
        "1 / strength",
        "hubs",
    )
    self_correction = _select_arcs(hub_counts, "node", "node", "-hubs / strength")
    from_hub = _select_arcs(spokes, "hub", "node", fan_out="basket_size")
    return [
        union_all([direct_arcs, to_hub, self_correction]),
        union_all([from_hub, _select_arcs(nodes, "node", "node")]),
    ]


def _select_arcs(
    df: DataFrame, source: str, target: str, share: str = "1D", fan_out: str = "1"
) -> DataFrame:
    return df.selectExpr(
        f"{source} AS source",
        f"{target} AS target",
        f"{share} AS share",
        f"{fan_out} AS fan_out",
    )


def _build_nodes(edges: DataFrame, bulk: BulkBaskets | None) -> DataFrame:
    """Return `(product_id, neighbours, strength)` for non-isolated products. Strength is the sum of edge weights."""
    endpoints_expr = "explode(array(a, b)) AS product_id"
    if bulk is None:
        parts = [edges.selectExpr(endpoints_expr, "1L AS partners", "weight")]
    else:
        non_bulk_edges = edges.join(bulk.shared_by(edges), ["a", "b"], "left_anti")
        parts = [
            edges.selectExpr(endpoints_expr, "weight"),
            bulk.members.selectExpr("product_id", "basket_size - 1 AS weight"),
            non_bulk_edges.selectExpr(endpoints_expr, "1L AS partners"),
            bulk.partners(),
        ]
    grouped = union_all(parts, pad=True).groupBy("product_id")
    return grouped.agg(
        F.sum("partners").alias("neighbours"), F.sum("weight").alias("strength")
    ).filter("strength > 0")
