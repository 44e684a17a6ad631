"""Entry points that run the graph analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.graphs import accounts, bundles, centrality, families
from tillbook.sources.datasets import stored


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders."""
    return bundles.products_bought_together(**stored(spark, data_dir, "order_items"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three or four products."""
    return bundles.frequent_bundles(**stored(spark, data_dir, "order_items"))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return centrality.product_centrality(**stored(spark, data_dir, "order_items"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share emails or payment transactions."""
    return accounts.linked_accounts(
        **stored(spark, data_dir, "users", "orders", "payments")
    )


def product_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product variant hierarchy and roll up revenue for each subtree."""
    return families.product_variant_families(
        **stored(spark, data_dir, "products", "order_items")
    )
