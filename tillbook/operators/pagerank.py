"""PageRank by power iteration over numeric node IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

_EDGES_PER_ROW = 512
_HOPS_PER_CHECKPOINT = 5


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Materialize `(source, target, share)` edges as adjacency lists of bounded length.

    `fan_out` must be an upper bound on the source's out-degree. Each iteration then joins once per list instead of
    once per edge, and a high-degree node is still split across many rows.
    """
    bucket = F.expr(f"pmod(xxhash64(target), fan_out DIV {_EDGES_PER_ROW} + 1)")
    adjacency = edges.groupBy("source", bucket).agg(
        F.collect_list(F.struct("target", "share")).alias("arcs")
    )
    return materialize(
        adjacency.selectExpr("source", "arcs.target AS targets", "arcs.share AS shares")
    )


def pagerank(
    nodes: DataFrame, hops: Sequence[DataFrame], iterations: int, damping: float
) -> DataFrame:
    """Return `(node, score)` after a fixed number of iterations, starting from uniform scores.

    Each iteration propagates the scores through `hops` in order, which are outputs of `build_adjacency_lists`.
    Every node must receive a contribution in the last hop.
    """
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select(
        F.col("node").alias("source"), F.lit(uniform_score).alias("score")
    )
    damped_score = F.col("score") * damping + (1 - damping) * uniform_score
    hops_since_checkpoint = 0
    for _ in range(iterations):
        if hops_since_checkpoint >= _HOPS_PER_CHECKPOINT:
            scores = materialize(scores)
            hops_since_checkpoint = 0
        for hop in hops:
            contributions = lookup_join(hop, scores, "source").selectExpr(
                "score", "shares", "posexplode(targets) AS (i, target)"
            )
            scores = contributions.groupBy(F.expr("target AS source")).agg(
                F.expr("sum(score * shares[i]) AS score")
            )
        scores = scores.withColumn("score", damped_score)
        hops_since_checkpoint += len(hops)
    return scores.toDF("node", "score")
