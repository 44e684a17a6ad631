"""Test models for accuracy on a temporal holdout of the supplied data, data leakage, and edge-case handling."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from math import ceil
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, connect
from tests.frames import create_df, rows
from tillbook.models import queries, recommendations
from tillbook.models.anomalies import payment_anomaly_scores
from tillbook.models.clusters import customer_clusters
from tillbook.models.customers import churn_forecast, customer_value_forecast
from tillbook.models.demand import category_demand_forecast
from tillbook.models.payment_failures import predict_payment_failures
from tillbook.models.recommendations import product_recommendations
from tillbook.models.regression import (
    fit_poisson_regression,
    fit_logistic_regression,
    encode_log_odds,
)
from tillbook.operators.ranking import top_k_per_group
from tillbook.session import HOT_GROUP_ROWS, TASK_ROWS
from tillbook.sources.datasets import stored

CUTOFF = queries.QUARTER_CUTOFF

PURCHASES_SQL = f"""
    SELECT DISTINCT user_id, product_id, order_date < '{CUTOFF}' AS past
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE order_date IS NOT NULL
"""


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(scope="module")
def supplied(data_root) -> str:
    return f"{data_root}/sf0.01"


def test_value_forecast_top_decile_lift_and_calibration(spark, supplied):
    forecast = table(queries.customer_value_forecast(spark, supplied)).sort_values(
        "predicted_revenue", ascending=False
    )
    actual = forecast.actual_revenue.astype(float)
    assert actual[: ceil(len(actual) / 10)].sum() >= 0.35 * actual.sum()
    assert forecast.predicted_revenue.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_churn_model_auc_and_calibration(spark, supplied):
    churn = table(queries.churn_model(spark, supplied))
    assert compute_roc_auc(churn.churned, churn.churn_probability) >= 0.68
    assert churn.churn_probability.mean() == pytest.approx(
        churn.churned.mean(), abs=0.08
    )


def test_payment_failure_model_auc_and_calibration(spark, supplied):
    payments = table(queries.payment_failure_model(spark, supplied))
    assert compute_roc_auc(payments.unsuccessful, payments.failure_probability) >= 0.75
    assert payments.failure_probability.mean() == pytest.approx(
        payments.unsuccessful.mean(), abs=0.04
    )


# Ground-truth columns and reference SQL for each query. The 90-day horizon ends on 30 December, exclusive.
NEXT_ORDERS_SQL = "FROM shop_orders AS o WHERE o.user_id = u.user_id AND order_date BETWEEN '2024-10-01' AND '2024-12-29'"
OUTCOMES = {
    "customer_value_forecast": (
        ["user_id", "actual_revenue"],
        f"""SELECT user_id, (SELECT coalesce(sum(total_amount), 0) {NEXT_ORDERS_SQL})::DECIMAL(28, 2) AS actual_revenue
            FROM shop_users AS u WHERE signup_date < '2024-10-01'""",
    ),
    "churn_model": (
        ["user_id", "churned"],
        f"""SELECT user_id, NOT EXISTS ({NEXT_ORDERS_SQL}) AS churned FROM shop_users AS u
            SEMI JOIN (FROM shop_orders WHERE order_date BETWEEN '2024-04-04' AND '2024-09-30') USING (user_id)""",
    ),
    "payment_failure_model": (
        ["payment_id", "unsuccessful"],
        """SELECT payment_id, p.status <> 'succeeded' AS unsuccessful
           FROM shop_payments AS p JOIN shop_orders USING (order_id) JOIN shop_users USING (user_id)
           WHERE payment_date >= '2024-10-01'""",
    ),
}


@pytest.mark.parametrize("name", OUTCOMES)
def test_evaluation_labels_match_ground_truth(spark, supplied, name):
    columns, sql = OUTCOMES[name]
    assert_matches_sql(
        getattr(queries, name)(spark, supplied).select(columns), supplied, sql
    )


def test_regression_fits_tiny_training_set_without_clipping_predictions(spark):
    x, train_df = F.col("id"), spark.range(2)
    predictions = [
        fit_logistic_regression(train_df, [x], x > 0),
        fit_poisson_regression(train_df, [x], 1 + 2 * x),
    ]
    (low_prob, _), (high_prob, _), (_, extrapolated) = (
        spark.range(0, 21, 10).select(predictions).collect()
    )
    assert low_prob < 0.5 < high_prob and extrapolated > 2 * 3


def test_log_odds_encoding_handles_rare_and_unseen_categories(spark):
    train_df = spark.range(20_000).selectExpr(
        "if(id < 99, 'rare', 'usual') AS method", "id < 99 OR id % 10 = 0 AS bad"
    )
    test_df = spark.sql(
        "SELECT method, method AS name FROM VALUES ('rare'), ('unseen') AS methods(method)"
    )
    log_odds = dict(
        rows(encode_log_odds(test_df, train_df, ["method"], "bad"), "name", "method")
    )
    assert log_odds["rare"] > 2 and log_odds["unseen"] == 0


def test_clusters_converge_with_low_inertia(spark, supplied):
    buyers = table(queries.customer_clusters(spark, supplied))
    features = np.log1p(
        buyers[["recency_days", "order_count", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(buyers.cluster_no).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assignments = buyers.cluster_no.to_numpy() - 1
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.revenue.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (
        distances[np.arange(len(assignments)), assignments].sum()
        <= 0.38 * (features**2).to_numpy().sum()
    )


def test_fewer_buyers_than_clusters_yields_singleton_clusters(shop):
    assert rows(customer_clusters(shop["orders"]), "user_id", "cluster_no") == [
        ("U1", 2),
        ("U2", 3),
        ("U5", 1),
    ]
    assert rows(
        customer_clusters(shop["orders"].where("user_id = 'U1'")), "cluster_no"
    ) == [(1,)]


def test_recommendations_outperform_popularity_baseline(spark, supplied):
    ((baseline_hits,),) = connect(supplied).execute(f"""
        WITH purchases AS ({PURCHASES_SQL}),
        past AS (FROM purchases WHERE past),
        popular AS (
            SELECT product_id, count(*) AS n FROM past JOIN shop_products USING (product_id)
            WHERE is_active GROUP BY ALL
        ),
        offered AS (
            FROM (FROM (SELECT DISTINCT user_id FROM past), popular) ANTI JOIN past USING (user_id, product_id)
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product_id) <= 5
        )
        SELECT count(*) FROM offered JOIN purchases USING (user_id, product_id)
        """).fetchall()
    recommended = table(queries.product_recommendations(spark, supplied))
    holdout = set(
        connect(supplied)
        .execute(f"SELECT user_id, product_id FROM ({PURCHASES_SQL}) WHERE NOT past")
        .fetchall()
    )
    assert list(recommended.bought_later) == [
        pair in holdout for pair in zip(recommended.user_id, recommended.product_id)
    ]
    assert recommended.bought_later.sum() > 1.1 * baseline_hits


def test_every_buyer_gets_five_recommendations_or_all_eligible_products(
    spark, awkward_dir
):
    eligible = connect(awkward_dir).execute(f"""
        WITH past AS (FROM ({PURCHASES_SQL}) WHERE past)
        SELECT user_id, product_id FROM (SELECT DISTINCT user_id FROM past), shop_products WHERE is_active
        EXCEPT SELECT user_id, product_id FROM past
        """).df()
    recommended = table(queries.product_recommendations(spark, awkward_dir))
    assert len(
        recommended.drop_duplicates(["user_id", "product_id"]).merge(eligible)
    ) == len(recommended)
    expected = {
        user: list(range(1, min(count, 5) + 1))
        for user, count in eligible.user_id.value_counts().items()
    }
    assert recommended.groupby("user_id").rank_no.agg(sorted).to_dict() == expected


def test_recommendation_ranking_bounds_partition_size_under_user_skew(
    spark, settings, monkeypatch
):
    rng = Random(3)
    train_date = CUTOFF - timedelta(days=1)
    baskets = [
        (f"U{user}", day, rng.sample(range(40), 3))
        for user in range(500)
        for day in (train_date, CUTOFF)
    ]
    baskets += [
        ("guest", train_date, range(0, 12_000, 2)),
        ("wholesaler", train_date, range(1, 12_000, 2)),
    ]
    products = spark.range(12_000).selectExpr(
        "format_string('P%05d', id) AS product_id", "true AS is_active"
    )
    order_rows = [(str(i), user, day) for i, (user, day, _) in enumerate(baskets)]
    line_rows = [
        (str(i), f"P{product:05}")
        for i, (*_, basket) in enumerate(baskets)
        for product in basket
    ]
    orders = create_df(
        spark,
        {"order_id": "string", "user_id": "string", "order_date": "date"},
        order_rows,
    )
    lines = create_df(spark, {"order_id": "string", "product_id": "string"}, line_rows)
    expected = rows(product_recommendations(products, orders, lines, CUTOFF))
    max_partition_sizes = []

    def top_k_spy(candidates, *args):
        max_partition_sizes.append(
            max(
                size
                for _, size in candidates.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
        )
        return top_k_per_group(candidates, *args)

    monkeypatch.setattr(recommendations, "top_k_per_group", top_k_spy)
    with settings({TASK_ROWS.key: 2_000, HOT_GROUP_ROWS.key: 1_000}):
        assert (
            rows(product_recommendations(products, orders, lines, CUTOFF)) == expected
        )
    assert len(expected) == 5 * 502 and any(
        bought_later for *_, bought_later in expected
    )
    assert max(max_partition_sizes) <= 2_000


def test_demand_forecast_outperforms_four_week_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    cutoff = queries.MONTH_CUTOFF
    sales = connect(data_dir).execute(f"""
        SELECT category, order_date - DATE '{cutoff}' AS day, sum(quantity)::BIGINT AS units
        FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
        WHERE quantity > 0 AND day BETWEEN -28 AND 27 GROUP BY ALL ORDER BY ALL
        """).df()
    forecast = table(queries.category_demand_forecast(spark, data_dir)).sort_values(
        ["category", "order_date"]
    )
    assert list(forecast.actual_units[forecast.actual_units > 0]) == list(
        sales.units[sales.day >= 0]
    )
    baseline = forecast.category.map(
        sales[sales.day < 0].groupby("category").units.sum() / 28
    )
    errors = [
        (units - forecast.actual_units).abs().sum()
        for units in (forecast.predicted_units, baseline)
    ]
    assert errors[0] <= 0.85 * errors[1]


def test_demand_forecast_is_robust_to_outlier_order(spark, supplied):
    products, orders, lines = stored(
        spark, supplied, "products", "orders", "order_items"
    ).values()
    recent_orders = orders.where("order_date BETWEEN '2024-09-20' AND '2024-09-30'")
    outlier_line = (
        lines.join(recent_orders, "order_id", "left_semi")
        .limit(1)
        .withColumn("quantity", F.lit(10**6))
    )
    baseline, with_outlier = (
        np.array(rows(category_demand_forecast(products, orders, input_lines, CUTOFF)))[
            :, -1
        ]
        for input_lines in (lines, lines.unionByName(outlier_line))
    )
    assert np.abs(with_outlier - baseline).sum() < 0.1 * baseline.sum()


@pytest.mark.parametrize(
    ("model", "inputs", "observed"),
    [
        (customer_value_forecast, ["users"], "actual_revenue"),
        (churn_forecast, ["users"], "churned"),
        (product_recommendations, ["products", "order_items"], "bought_later"),
        (category_demand_forecast, ["products", "order_items"], "actual_units"),
    ],
)
def test_future_orders_do_not_leak_into_forecast(
    spark, data_root, model, inputs, observed
):
    tables = dict(stored(spark, f"{data_root}/sf0.001", "orders", *inputs))
    orders = tables.pop("orders")
    forecast = partial(model, **tables, cutoff=CUTOFF)
    with ThreadPoolExecutor() as pool:
        with_future, without_future = pool.map(
            lambda input_orders: rows(forecast(orders=input_orders).drop(observed)),
            [orders, orders.where(F.col("order_date") < CUTOFF)],
        )
    assert with_future == without_future


def test_payment_failure_model_has_no_target_leakage(spark, data_root):
    users, orders, payments = stored(
        spark, f"{data_root}/sf0.001", "users", "orders", "payments"
    ).values()
    before_cutoff = F.col("payment_date") < CUTOFF
    leaky_columns = ("status", "amount", "transaction_reference")
    masked_payments = payments.withColumns(
        {name: F.when(before_cutoff, F.col(name)) for name in leaky_columns}
    )
    expected, actual = (
        predict_payment_failures(users, orders, df, CUTOFF)
        for df in (payments, masked_payments)
    )
    assert rows(expected.drop("unsuccessful")) == rows(actual.drop("unsuccessful"))


def test_injected_anomalies_rank_high_with_expected_reasons(spark, supplied):
    tables = stored(spark, supplied, "users", "orders", "payments")
    baseline_scores = table(payment_anomaly_scores(**tables))
    normal_ids = sorted(
        baseline_scores.query("anomaly_score == 0 and amount > 0").payment_id
    )
    inflated_id, late_id = normal_ids[:2]
    modified_payments = tables["payments"].selectExpr(
        "* EXCEPT (amount, payment_date)",
        f"if(payment_id = '{inflated_id}', 3 * amount, amount) AS amount",
        f"date_add(payment_date, if(payment_id = '{late_id}', 400, 0)) AS payment_date",
    )
    scores = table(
        payment_anomaly_scores(**{**tables, "payments": modified_payments})
    ).set_index("payment_id")
    assert len(normal_ids) > len(scores) / 2
    assert (scores.anomaly_score.rank(pct=True)[[inflated_id, late_id]] > 0.97).all()
    assert list(scores.reason[[inflated_id, late_id]]) == [
        "is over twice the order total",
        "is over 90 days after its order",
    ]


# For each query: the prediction column, its upper bound, and SQL that returns the expected number of rows.
EXPECTED_ROWS = {
    "customer_value_forecast": (
        "predicted_revenue",
        np.inf,
        f"FROM shop_users WHERE signup_date < '{CUTOFF}'",
    ),
    "churn_model": (
        "churn_probability",
        1,
        f"""SELECT DISTINCT user_id FROM shop_users JOIN shop_orders USING (user_id)
            WHERE DATE '{CUTOFF}' - order_date BETWEEN 1 AND 180""",
    ),
    "payment_failure_model": (
        "failure_probability",
        1,
        f"""FROM shop_payments JOIN shop_orders USING (order_id) JOIN shop_users USING (user_id)
            WHERE payment_date >= '{CUTOFF}'""",
    ),
    "customer_clusters": (
        "cluster_no",
        5,
        "SELECT DISTINCT user_id FROM shop_orders WHERE order_date IS NOT NULL",
    ),
    "category_demand_forecast": (
        "predicted_units",
        np.inf,
        "FROM (SELECT DISTINCT category FROM shop_products), range(28)",
    ),
    "payment_anomaly_scores": ("anomaly_score", np.inf, "FROM shop_payments"),
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_edge_case_and_empty_inputs_yield_expected_row_counts_and_valid_predictions(
    spark, awkward_dir, empty_dir, name
):
    query, (prediction_col, upper_bound, rows_sql) = (
        getattr(queries, name),
        EXPECTED_ROWS[name],
    )
    predictions = table(query(spark, awkward_dir))[prediction_col]
    assert len(predictions) == len(connect(awkward_dir).execute(rows_sql).fetchall())
    assert np.isfinite(predictions).all() and predictions.between(0, upper_bound).all()
    assert query(spark, empty_dir).count() == 0
