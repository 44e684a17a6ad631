"""Payment failure prediction from features available at the time of the payment attempt."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.models.regression import fit_logistic_regression, encode_log_odds
from tillbook.operators.joins import lookup_join
from tillbook.schema import SUCCEEDED
from tillbook.sources.scratch import materialize

_CATEGORICAL_FEATURES = (
    "payment_method",
    "order_status",
    "shipping_method",
    "segment",
    "country",
)

_NUMERIC_FEATURES = {
    "order_size": "ln(1 + greatest(total_amount, 0))",
    "loyalty": "asinh(loyalty_score / 1000)",
    "delay": "ln(1 + greatest(datediff(payment_date, order_date), 0))",
}


def predict_payment_failures(
    users: DataFrame, orders: DataFrame, payments: DataFrame, cutoff: date
) -> DataFrame:
    """Train a logistic regression on payments before the cutoff and predict failure probabilities from the cutoff on."""
    attempts = payments.filter("payment_date IS NOT NULL").select(
        "payment_id",
        "order_id",
        "payment_date",
        "payment_method",
        (F.col("status") != SUCCEEDED).alias("unsuccessful"),
    )
    enriched = lookup_join(
        lookup_join(
            attempts, orders.withColumnRenamed("status", "order_status"), "order_id"
        ),
        users,
        "user_id",
    )
    numeric_exprs = [
        f"{expression} AS {name}" for name, expression in _NUMERIC_FEATURES.items()
    ]
    examples = materialize(
        enriched.selectExpr(
            "payment_id",
            "payment_date",
            "unsuccessful",
            *_CATEGORICAL_FEATURES,
            *numeric_exprs,
        )
    )

    is_train = F.col("payment_date") < cutoff
    encoded = encode_log_odds(
        examples, examples.filter(is_train), _CATEGORICAL_FEATURES, "unsuccessful"
    )
    features = [F.col(name) for name in (*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)]
    probability = fit_logistic_regression(
        encoded.filter(is_train), features, F.col("unsuccessful")
    )
    return encoded.filter(~is_train).select(
        "payment_id", "unsuccessful", probability.alias("failure_probability")
    )
