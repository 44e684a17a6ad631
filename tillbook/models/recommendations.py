"""Recommend unpurchased products based on each buyer's affinity for learned product clusters.

Each buyer has one signature product: their most distinctive purchase. Every purchase is paired with its buyer's
signature, each product is linked to the product it is most strongly associated with, and the connected components
form the clusters. Cluster affinity is then estimated from all of a buyer's purchases. Every step is linear in the
number of purchases.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.products import get_dated_order_lines
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_k_per_group
from tillbook.operators.running import (
    with_running_aggregates,
    detect_hot_groups,
    sum_before,
)
from tillbook.operators.sizing import run_with_sized_partitions, spread
from tillbook.sources.scratch import materialize

# Smoothing pseudo-counts, in purchases: the weight of the global prior per buyer, and the shrinkage per cluster.
_GLOBAL_PRIOR_WEIGHT = 8
_GROUP_SHRINKAGE = 10

# Minimum ratio of observed to expected co-occurrence for linking two products.
_MIN_LIFT = 1.5

# Pair weights are summed as integer multiples of this unit, so the clusters do not depend on summation order.
_WEIGHT_UNIT = 1e-3

# Number of salt buckets for ranking the candidates of a buyer with a huge history, such as a guest account.
_HOT_BUYER_SALT_BUCKETS = 1024


def product_recommendations(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    cutoff: date,
    k: int = 5,
) -> DataFrame:
    """Recommend `k` active products to each pre-cutoff buyer, and flag the ones they bought afterwards.

    A product's score is its buyer count times the buyer's affinity for its cluster, which is at least the global
    prior. The top `k` are exact without a cross join of buyers and catalogue: only the `k` most popular unpurchased
    products can qualify, both overall and within each cluster the buyer has purchased from.
    """

    def job() -> DataFrame:
        return _recommend(
            products,
            materialize(_build_purchase_history(products, orders, order_items, cutoff)),
            k,
        )

    return run_with_sized_partitions(
        products.sparkSession, k * order_items.count(), job
    )


def _recommend(products: DataFrame, history: DataFrame, k: int) -> DataFrame:
    """Learn product clusters and buyer affinities from `history`, and select the top `k` products per buyer."""
    purchases = history.filter("times > 0").drop("later")
    sales_aggs = [F.sum("times").alias("sold"), F.count("*").alias("buyers")]
    demand = materialize(purchases.groupBy("product_id").agg(*sales_aggs))
    clustered = demand.join(cluster_products(purchases, demand), "product_id", "left")
    catalogue = materialize(
        products.join(clustered, "product_id", "left").selectExpr(
            "product_id",
            "is_active",
            "zeroifnull(buyers) AS buyers",
            "coalesce(group, product_id) AS group",
        )
    )
    recommendations = _top_k_unpurchased(
        _generate_candidates(purchases, catalogue, k), history, k
    )
    return recommendations.selectExpr(
        "user_id", "rank_no", "product_id", "later IS TRUE AS bought_later"
    )


def _build_purchase_history(
    products: DataFrame, orders: DataFrame, order_items: DataFrame, cutoff: date
) -> DataFrame:
    """For each user and product, count purchases before the cutoff (`times`) and flag any on or after it (`later`)."""
    order_lines = get_dated_order_lines(orders, order_items).withColumn(
        "past", F.col("order_date") < cutoff
    )
    return (
        lookup_join(
            order_lines, products.select("product_id"), "product_id", "left_semi"
        )
        .groupBy("user_id", "product_id")
        .agg(F.count_if("past").alias("times"), F.expr("any(NOT past) AS later"))
    )


def cluster_products(purchases: DataFrame, demand: DataFrame) -> DataFrame:
    """Cluster products by co-purchase and return `(product_id, group)`. Unlinked products are omitted."""
    user_volumes = purchases.groupBy("user_id").agg(F.sum("times").alias("volume"))
    # A one-off purchase may be noise, so it gets half weight here, and a signature bought once is down-weighted below.
    weighted_pmi = (F.col("times") - 0.5) * F.log(
        F.expr("times / volume / sold") * demand.agg(F.sum("sold")).scalar()
    )
    signatures = (
        lookup_join(
            lookup_join(purchases, user_volumes, "user_id"), demand, "product_id"
        )
        .groupBy("user_id")
        .agg(F.max(F.struct(weighted_pmi, "product_id", "times")).alias("signature"))
    )
    pairs = materialize(
        lookup_join(purchases, signatures, "user_id")
        .filter("product_id != signature.product_id")
        .selectExpr(
            "stack(2, product_id, signature.product_id, signature.product_id, product_id) AS (a, b)",
            f"bigint(times * (1 - 0.9D / signature.times) / {_WEIGHT_UNIT}D) AS weight",
        )
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )

    marginals = pairs.groupBy("a").sum("weight")
    observed = F.col("weight") * _WEIGHT_UNIT
    expected = (
        F.col("of_a")
        / pairs.agg(F.sum("weight")).scalar()
        * F.col("of_b")
        * _WEIGHT_UNIT
    )
    strongest_edges = (
        lookup_join(
            lookup_join(pairs, marginals.toDF("a", "of_a"), "a"),
            marginals.toDF("b", "of_b"),
            "b",
        )
        .select("a", "b", observed.alias("observed"), expected.alias("expected"))
        .filter(f"observed > {_MIN_LIFT} * (expected + 0.5)")
        .groupBy("a")
        .agg(
            F.expr(
                "max(struct(observed * ln(observed / expected) - observed + expected, b)).b"
            )
        )
    )
    return connected_components(strongest_edges).toDF("product_id", "group")


def _generate_candidates(
    purchases: DataFrame, catalogue: DataFrame, k: int
) -> DataFrame:
    """Return `(user_id, product_id, score)` candidates that include each buyer's top `k` unpurchased active products.

    Each `shelf` ranks one cluster's active products by popularity, and the null `shelf` is the global ranking. A
    buyer's first `k` unpurchased products are each at most `k` positions after the start or after a purchased product,
    and within the first n + k if the buyer has purchased n from that ranking. This bounds the number of rows per
    purchase. The result may contain duplicate user-product pairs.
    """
    exploded = catalogue.withColumn("shelf", F.expr("explode(array(group, NULL))"))
    by_popularity = [F.desc("is_active"), F.desc("buyers"), "product_id"]
    rankings = materialize(
        with_running_aggregates(
            exploded, ["shelf"], by_popularity, {"place": sum_before(F.lit(1))}
        )
    )
    purchased = lookup_join(purchases, rankings, "product_id")
    affinity_keys = ["user_id", "shelf"]

    global_prior = _GLOBAL_PRIOR_WEIGHT / catalogue.agg(F.sum("buyers") + 1).scalar()
    purchase_counts = purchased.groupBy(affinity_keys).agg(
        F.count("*").alias("bought"), F.sum("times").alias("times")
    )
    affinities = lookup_join(
        purchase_counts,
        rankings.groupBy("shelf").agg(F.sum("buyers").alias("demand")),
        "shelf",
    ).withColumn(
        "taste",
        global_prior
        + F.expr(
            f"if(shelf IS NULL, 0, (times - bought / 2) / (demand + {_GROUP_SHRINKAGE}))"
        ),
    )
    purchased_ranks = lookup_join(
        purchased.select(*affinity_keys, "place"), affinities, affinity_keys
    ).filter(f"place < bought + {k} - 1")
    candidate_ranks = purchased_ranks.unionByName(
        affinities.withColumn("place", F.lit(-1))
    ).selectExpr(
        *affinity_keys, "taste", f"explode(sequence(place + 1, place + {k})) AS place"
    )
    candidates = lookup_join(
        candidate_ranks, rankings.filter("is_active"), ["shelf", "place"]
    )
    return candidates.selectExpr("user_id", "product_id", "taste * buyers AS score")


def _top_k_unpurchased(candidates: DataFrame, history: DataFrame, k: int) -> DataFrame:
    """Return each buyer's top `k` unpurchased candidates, with `rank_no` and `later`.

    A single shuffle co-locates a buyer's candidates and history, and only `k` rows are passed downstream. Hot buyers
    are salted by product, and the top rows of their salt buckets are merged in a final ranking.
    """
    pair_keys = ["user_id", "product_id"]
    salted_keys = ["user_id", "part"]
    history_count, is_hot = detect_hot_groups(history, ["user_id"])
    salt = (
        F.lit(0)
        if is_hot is None
        else F.when(is_hot, F.pmod(F.xxhash64("product_id"), _HOT_BUYER_SALT_BUCKETS))
    )
    combined = candidates.unionByName(
        history.dropna(subset=pair_keys), allowMissingColumns=True
    ).withColumn("part", salt)
    unpurchased = (
        spread(combined, salted_keys, (k + 1) * history_count)
        .groupBy(*salted_keys, "product_id")
        .agg(*(F.max(name).alias(name) for name in ("score", "times", "later")))
        .filter("score IS NOT NULL AND zeroifnull(times) = 0")
    )
    top_per_bucket = top_k_per_group(unpurchased, salted_keys, k, "score", "product_id")
    return (
        top_per_bucket
        if is_hot is None
        else top_k_per_group(top_per_bucket, ["user_id"], k, "score", "product_id")
    )
