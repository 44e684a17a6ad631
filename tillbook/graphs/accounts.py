"""Identity resolution for accounts that share an email or a payment transaction."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

# Non-matching references, such as "n/a" or "manual", are placeholders and must not link accounts.
_VALID_TRANSACTION_PATTERN = r"\ATXN[0-9]+\z"


def linked_accounts(
    users: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return directly or transitively linked users, with the size and revenue of their connected component.

    Emails are matched after trimming spaces and lowercasing ASCII letters. Users sharing an email or transaction
    are linked to the minimum user ID among them rather than pairwise, so the edge count grows linearly.
    """
    normalized_email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    by_email = _filter_shared_tokens(
        users.select("user_id", normalized_email.alias("token")).filter("token != ''")
    )

    transactions = payments.selectExpr("order_id", "transaction_reference AS token")
    shared_txns = _filter_shared_tokens(
        transactions.filter(F.col("token").rlike(_VALID_TRANSACTION_PATTERN))
    ).distinct()
    payers = (
        lookup_join(shared_txns, orders.select("order_id", "user_id"), "order_id")
        .select("user_id", "token")
        .distinct()
    )
    by_transaction = lookup_join(
        payers, users.select("user_id"), "user_id", "left_semi"
    )

    join_keys = ["kind", "token"]
    user_tokens = materialize(
        by_email.withColumn("kind", F.lit("email")).unionByName(
            by_transaction.withColumn("kind", F.lit("transaction"))
        )
    )
    min_user_ids = user_tokens.groupBy(*join_keys).agg(F.min("user_id").alias("lowest"))
    components = connected_components(
        lookup_join(user_tokens, min_user_ids, join_keys).select("user_id", "lowest")
    )
    components = components.toDF("user_id", "group_id")

    user_revenue = orders.groupBy("user_id").agg(total("total_amount").alias("revenue"))
    component_metrics = (
        components.join(user_revenue, "user_id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), total("revenue").alias("group_revenue"))
    )
    return lookup_join(components, component_metrics, "group_id")


def _filter_shared_tokens(df: DataFrame) -> DataFrame:
    """Keep rows whose token occurs more than once, usually a small fraction of the input."""
    return lookup_join(
        df, df.groupBy("token").count().filter("count > 1"), "token", "left_semi"
    )
