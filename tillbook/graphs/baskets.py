"""Market baskets (distinct products per order) with exact pair co-occurrence counts at any basket size.

An ordinary basket is a short array, so pair generation has a bounded cost per line. A bulk basket may contain the
whole catalogue and is stored as one row per product. Its candidate pairs are pruned to products that occur in enough
other bulk baskets, and each pair's bulk co-occurrences are counted with a membership join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.pairs import tiled_join, pairs_in_array, tiled_pairs
from tillbook.operators.running import group_sum, with_running_aggregates, sum_before
from tillbook.session import PAIR_TILE_SIZE
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class BulkBaskets:
    """Baskets for `orders` whose distinct product count exceeds the tile size.

    `members` has columns `(order_id, product_id, basket_size, wider, baskets)`. `wider` counts the product's bulk
    baskets that precede this one in descending size order, and `baskets` is its total bulk basket count.
    """

    orders: DataFrame
    members: DataFrame

    @classmethod
    def find(cls, lines: DataFrame) -> "BulkBaskets | None":
        """Find the bulk baskets in `(order_id, product_id)` lines, or return None if there are none."""
        tile_size = PAIR_TILE_SIZE.get(lines.sparkSession)

        def find_oversized_orders(df: DataFrame) -> DataFrame:
            sizes = df.groupBy("order_id").agg(F.count("*").alias("basket_size"))
            return materialize(sizes.filter(F.col("basket_size") > tile_size))

        # Prefilter on line count, which is cheap, so only a few orders need a distinct product count.
        candidate_orders = find_oversized_orders(lines)
        if candidate_orders.isEmpty():
            return None
        members = materialize(
            lookup_join(lines, candidate_orders, "order_id", "left_semi").distinct()
        )
        orders = find_oversized_orders(members)
        if orders.isEmpty():
            return None
        aggregates = {"wider": sum_before(F.lit(1)), "baskets": group_sum(F.lit(1))}
        sort_keys = [F.desc("basket_size"), "order_id"]
        ranked = with_running_aggregates(
            lookup_join(members, orders, "order_id"),
            ["product_id"],
            sort_keys,
            aggregates,
        )
        return cls(orders, materialize(ranked))

    def candidate_pairs(self, min_baskets: int) -> DataFrame:
        """Return a superset of the `(a, b)` pairs in at least `min_baskets` bulk baskets, possibly with duplicates.

        In the smallest basket containing such a pair, both products have at least `min_baskets - 1` preceding
        baskets. Only rows meeting that condition are paired, which prunes each product's largest baskets.
        """
        eligible = self.members.filter(F.col("wider") >= min_baskets - 1)
        return tiled_pairs(eligible, "order_id", F.col("product_id")).drop("order_id")

    def shared_by(self, pairs: DataFrame) -> DataFrame:
        """Return each of the distinct `pairs` once per bulk basket containing it, joining on the rarer product first."""
        counts = self.members.filter("wider = 0").select("product_id", "baskets")
        oriented = lookup_join(
            lookup_join(pairs, counts.toDF("a", "of_a"), "a"),
            counts.toDF("b", "of_b"),
            "b",
        ).selectExpr(
            "a",
            "b",
            "if(of_a <= of_b, a, b) AS rarer",
            "if(of_a <= of_b, b, a) AS product_id",
        )
        members = self.members.select("order_id", "product_id")
        candidate_baskets = lookup_join(
            oriented, members.toDF("order_id", "rarer"), "rarer"
        )
        return lookup_join(
            candidate_baskets, members, members.columns, "left_semi"
        ).select("a", "b")

    def partners(self) -> DataFrame:
        """Return `(product_id, partners)`, counting the other products that share a bulk basket with each product.

        Products in exactly the same bulk baskets form an equivalence class. A class's largest basket is counted
        from its size, and only the remaining baskets are scanned for classes absent from the largest.
        """
        checksums = ", ".join(f"bit_xor(xxhash64({salt}, order_id))" for salt in (0, 1))
        products = materialize(
            self.members.groupBy("product_id").agg(
                F.expr(f"concat_ws(':', {checksums}) AS class"),
                F.expr("min_by(order_id, wider) AS widest"),
                F.expr("max(basket_size) - 1 AS in_widest"),
            )
        )
        members_with_class = lookup_join(self.members, products, "product_id")
        classes = materialize(
            members_with_class.groupBy("order_id", "class", "widest").agg(
                F.count("*").alias("n")
            )
        )
        remaining_baskets = classes.filter("order_id != widest").select(
            "order_id", "class", "widest"
        )
        class_pairs = tiled_join(
            remaining_baskets,
            classes.selectExpr("order_id", "class AS other", "n"),
            "order_id",
        )
        in_largest = classes.selectExpr("order_id AS widest", "class AS other")
        extra_pairs = lookup_join(
            class_pairs.drop("order_id"), in_largest, in_largest.columns, "left_anti"
        ).distinct()
        extra_counts = extra_pairs.groupBy("class").agg(F.sum("n").alias("more"))
        return lookup_join(products, extra_counts, "class", "left").selectExpr(
            "product_id", "in_widest + nvl(more, 0) AS partners"
        )


@dataclass(frozen=True)
class Baskets:
    """Order baskets split by size.

    `ordinary` has `order_id` and a sorted `products` array. `bulk` is None if no basket exceeds the tile size.
    """

    ordinary: DataFrame
    bulk: BulkBaskets | None

    @classmethod
    def from_lines(cls, order_items: DataFrame, min_lines: int = 1) -> "Baskets":
        """Build baskets, pruning products on fewer than `min_lines` lines since they cannot be in that many baskets."""
        lines = order_items.select("order_id", "product_id")
        if min_lines > 1:
            frequent_products = materialize(
                lines.groupBy("product_id").count().filter(F.col("count") >= min_lines)
            )
            lines = lookup_join(lines, frequent_products, "product_id", "left_semi")
        bulk = BulkBaskets.find(lines)
        if bulk:
            lines = lookup_join(lines, bulk.orders, "order_id", "left_anti")
        ordinary = lines.groupBy("order_id").agg(
            F.sort_array(F.collect_set("product_id")).alias("products")
        )
        return cls(materialize(ordinary), bulk)

    def product_counts(self) -> DataFrame:
        """Count the baskets containing each product, returning `(product_id, baskets)`."""
        members = self.ordinary.selectExpr("explode(products) AS product_id")
        if self.bulk:
            members = members.unionByName(self.bulk.members.select("product_id"))
        return members.groupBy("product_id").agg(F.count("*").alias("baskets"))

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return `(a, b, together)` with `a < b` for exactly the pairs that co-occur in at least `min_baskets` baskets."""

        def sum_pair_counts(*dfs: DataFrame) -> DataFrame:
            return (
                union_all(dfs, pad=True)
                .groupBy("a", "b")
                .agg(F.sum("together").alias("together"))
            )

        unit_count = F.lit(1).alias("together")
        partial_counts = [
            pairs_in_array(self.ordinary, "products").select("*", unit_count)
        ]
        if self.bulk:
            candidates = materialize(
                sum_pair_counts(*partial_counts, self.bulk.candidate_pairs(min_baskets))
            )
            partial_counts = [
                candidates,
                self.bulk.shared_by(candidates).select("*", unit_count),
            ]
        return sum_pair_counts(*partial_counts).filter(F.col("together") >= min_baskets)
