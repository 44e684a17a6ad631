"""Product variant hierarchies and revenue rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.products import aggregate_product_revenue
from tillbook.functions.money import total
from tillbook.operators.joins import lookup_join
from tillbook.schema import VARIANT_SUFFIXES
from tillbook.sources.scratch import materialize


def product_variant_families(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return each product's parent, root, depth and total revenue including all of its descendants.

    A variant's parent is the product in the same category whose name matches the variant's with the last suffix
    removed. Ties are broken by the lowest ID.
    """
    hierarchy = materialize(_find_ancestors(products))
    contributions = hierarchy.join(
        aggregate_product_revenue(order_items), "product_id", "left"
    ).selectExpr(
        "explode(array_prepend(ancestors, product_id)) AS product_id", "revenue"
    )
    subtree_revenue = contributions.groupBy("product_id").agg(
        total("revenue").alias("subtree_revenue")
    )
    return hierarchy.join(subtree_revenue, "product_id").selectExpr(
        "product_id",
        "get(ancestors, 0) AS parent_id",
        "coalesce(try_element_at(ancestors, -1), product_id) AS root_id",
        "size(ancestors) AS depth",
        "subtree_revenue",
    )


def _find_ancestors(products: DataFrame) -> DataFrame:
    """Return `(product_id, ancestors)`, with ancestors ordered from parent to root.

    Every candidate ancestor name is a prefix of the product name, so a single join covers any depth. The list has
    at most one entry per suffix and stops at the first name with no matching product.
    """
    base_word_count = f"array_max(transform(words, (word, i) -> if(i > 0 AND word IN {VARIANT_SUFFIXES}, 0, i + 1)))"
    candidates = (
        products.selectExpr(
            "product_id", "category", "name", "split(name, ' ') AS words"
        )
        .selectExpr(
            "*",
            f"posexplode(array_repeat(size(words), size(words) - {base_word_count})) AS (step, word_count)",
        )
        .selectExpr(
            "product_id",
            "category",
            "step",
            "substring_index(name, ' ', word_count - step - 1) AS name",
        )
    )
    name_lookup = products.groupBy("category", "name").agg(
        F.min("product_id").alias("ancestor_id")
    )
    matches = (
        lookup_join(candidates, name_lookup, ["category", "name"])
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("step", "ancestor_id"))).alias("found")
        )
    )
    contiguous_ancestors = F.expr(
        "coalesce(filter(found, (link, i) -> link.step = i).ancestor_id, array())"
    )
    return products.join(matches, "product_id", "left").select(
        "product_id", contiguous_ancestors.alias("ancestors")
    )
