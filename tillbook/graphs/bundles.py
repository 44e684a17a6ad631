"""Frequent itemset mining over orders. Counts are exact and include baskets of every size."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.graphs.baskets import Baskets
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.pairs import pairs_in_array
from tillbook.sources.scratch import materialize

MIN_BUNDLE_SUPPORT = 10
BASKETS_PER_SUPPORT_COUNT = 100_000


def _count_baskets(order_items: DataFrame) -> int:
    return order_items.select("order_id").distinct().count()


def _with_product_counts(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    counts = baskets.product_counts()
    return lookup_join(
        lookup_join(pairs, counts.toDF("a", "baskets_a"), "a"),
        counts.toDF("b", "baskets_b"),
        "b",
    )


def products_bought_together(order_items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with confidence and lift."""
    baskets = Baskets.from_lines(order_items, min_lines=min_baskets)
    return _with_product_counts(
        baskets.frequent_pairs(min_baskets), baskets
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "together",
        "together / baskets_a AS confidence_a_to_b",
        "together / baskets_b AS confidence_b_to_a",
        f"double(together) * {_count_baskets(order_items)} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_bundles(
    order_items: DataFrame, max_size: int = 4, min_baskets: int | None = None
) -> DataFrame:
    """Return itemsets of 3 to `max_size` products that appear in at least `min_baskets` orders.

    Minimum support defaults to one in 100,000 orders, with a floor of ten. Uses Apriori: each level extends only the
    frequent bundles by one product (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994).
    """
    basket_count = _count_baskets(order_items)
    if min_baskets is None:
        min_baskets = max(
            MIN_BUNDLE_SUPPORT, ceil(basket_count / BASKETS_PER_SUPPORT_COUNT)
        )

    baskets = Baskets.from_lines(order_items, min_lines=min_baskets)
    pairs = materialize(baskets.frequent_pairs(min_baskets))

    expanders = [_SmallBasketExpander(baskets, pairs)] + (
        [_BulkBasketExpander(baskets, pairs)] if baskets.bulk else []
    )
    levels = [pairs.selectExpr("array(a, b) AS bundle")]
    for _ in range(3, max_size + 1):
        candidates = union_all(
            expander.grow(levels[-1].select("bundle")) for expander in expanders
        )
        levels.append(
            materialize(
                candidates.groupBy("bundle")
                .count()
                .filter(F.col("count") >= min_baskets)
            )
        )

    return union_all(levels[1:]).selectExpr(
        "array_join(bundle, ',') AS product_ids",
        "size(bundle) AS bundle_size",
        "count AS basket_count",
        f"try_divide(count, {basket_count}) AS support",
    )


class _SmallBasketExpander:
    """Merges frequent bundles in a small basket that share a prefix and whose last products form a frequent pair."""

    def __init__(self, baskets: Baskets, pairs: DataFrame):
        self._pairs = pairs.select("a", "b")
        initial_groups = baskets.ordinary.filter("size(products) > 2").withColumn(
            "stem", F.array()
        )
        self._occurrences = self._extended(initial_groups)

    def grow(self, frequent: DataFrame) -> DataFrame:
        """Extend the frequent bundles by one product, returning one `bundle` row per basket and candidate."""
        pruned = lookup_join(self._occurrences, frequent, "bundle", "left_semi")
        by_prefix = pruned.groupBy(
            "order_id", F.expr("slice(bundle, 1, size(bundle) - 1) AS stem")
        )
        suffixes = by_prefix.agg(
            F.sort_array(F.collect_list("b")).alias("products")
        ).filter("size(products) > 1")
        self._occurrences = lookup_join(
            self._extended(materialize(suffixes)), self._pairs, ["a", "b"], "left_semi"
        )
        return self._occurrences.select("bundle")

    @staticmethod
    def _extended(suffixes: DataFrame) -> DataFrame:
        pairs = pairs_in_array(suffixes, "products", "order_id", "stem")
        return pairs.selectExpr(
            "order_id", "a", "b", "concat(stem, array(a, b)) AS bundle"
        )


class _BulkBasketExpander:
    """Extends bundles along frequent pairs, keeping the candidates whose basket contains the added product.

    Pairs are directed from the less frequent product to the more frequent one, so popular products terminate
    paths instead of causing high fan-out.
    """

    def __init__(self, baskets: Baskets, pairs: DataFrame):
        self._members = baskets.bulk.members.selectExpr(
            "order_id", "product_id AS last"
        )
        directed_pairs = _with_product_counts(pairs, baskets).selectExpr(
            "if(baskets_a <= baskets_b, a, b) AS last",
            "if(baskets_a <= baskets_b, b, a) AS next",
        )
        self._steps = materialize(directed_pairs)
        self._occurrences = self._extended(
            self._members.withColumn("bundle", F.array("last"))
        )

    def grow(self, frequent: DataFrame) -> DataFrame:
        """Extend the frequent bundles by one product, returning one `bundle` row per basket and candidate."""
        self._occurrences = self._extended(
            lookup_join(self._occurrences, frequent, "bundle", "left_semi")
        )
        return self._occurrences.select("bundle")

    def _extended(self, occurrences: DataFrame) -> DataFrame:
        candidates = lookup_join(occurrences, self._steps, "last").selectExpr(
            "order_id",
            "next AS last",
            "sort_array(concat(bundle, array(next))) AS bundle",
        )
        return lookup_join(candidates, self._members, ["order_id", "last"], "left_semi")
