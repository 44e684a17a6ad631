"""Deterministic sampling of customers and their related rows, to build small test datasets."""

from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.schema import Tables
from tillbook.sources.scratch import materialize


def consistent_sample(tables: Tables, one_in: int = 10) -> Tables:
    """Sample about one in `one_in` users, with their orders, order items, payments and ordered products.

    Selection depends only on the SHA-1 hash of `user_id`, so the sample is reproducible across runs and engines,
    and a sampled user stays in it as the store grows.
    """
    user_hash = F.expr("bigint(conv(substring(sha1(user_id), 1, 8), 16, 10))")
    is_sampled = user_hash % one_in == 0
    users = tables["users"].filter(is_sampled)
    orders = materialize(
        lookup_join(
            tables["orders"].filter(is_sampled),
            users.select("user_id"),
            "user_id",
            "left_semi",
        )
    )
    order_ids = orders.select("order_id")
    order_items = materialize(
        lookup_join(tables["order_items"], order_ids, "order_id", "left_semi")
    )
    return {
        "users": users,
        "products": tables["products"].join(
            order_items.select("product_id").distinct(), "product_id", "left_semi"
        ),
        "orders": orders,
        "order_items": order_items,
        "payments": lookup_join(tables["payments"], order_ids, "order_id", "left_semi"),
    }
