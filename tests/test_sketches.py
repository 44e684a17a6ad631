"""Tests comparing approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import connect
from tests.frames import rows
from tillbook.analytics import queries
from tillbook.analytics.sketches import estimate_order_quantiles
from tillbook.quality.hot_keys import find_hot_keys


@pytest.fixture(params=["supplied", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir) -> str:
    return {
        "supplied": f"{data_root}/sf0.1",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = connect(data_dir).execute("""
        SELECT category, strftime(order_date, '%Y-%m') AS month, count(*), count(DISTINCT user_id)
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        WHERE order_date IS NOT NULL
        GROUP BY CUBE (category, month) HAVING count(*) > 0 ORDER BY ALL NULLS FIRST
        """)
    estimated = rows(queries.approx_distinct_buyers(spark, data_dir).drop("grain"))
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert group == exact_group and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    cohorts = connect(data_dir).execute("""
        SELECT strftime(signup_date, '%Y-%m'), list(total_amount ORDER BY total_amount)
        FROM shop_orders JOIN shop_users USING (user_id) GROUP BY ALL
        """)
    amounts = dict(cohorts.fetchall())
    estimated = rows(queries.approx_order_quantiles(spark, data_dir))
    assert len(estimated) == 4 * len(amounts)
    for cohort, percentile, n, estimate in estimated:
        min_rank = bisect_left(amounts[cohort], estimate) + 1
        max_rank = bisect_right(amounts[cohort], estimate)
        tolerance = 0.002 * n + 1
        assert n == len(amounts[cohort]) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_quantiles_stay_accurate_when_input_far_exceeds_sketch_size(spark, shop):
    n = 1_000_000
    orders = spark.range(n).selectExpr(
        "'U1' AS user_id", "cast(id AS decimal(18,2)) AS total_amount"
    )
    for _, percentile, _, estimate in rows(
        estimate_order_quantiles(shop["users"], orders)
    ):
        assert abs(estimate - n * percentile // 100) <= 0.002 * n


def test_detects_hot_keys_at_threshold_among_unique_keys(spark):
    key_expr = """CASE WHEN id % 200 = 0 THEN 'spread' WHEN id > 198994 THEN 'clumped'
                  WHEN id % 202 = 1 THEN 'warm' ELSE string(id) END"""
    orders = spark.range(200_000).selectExpr(f"{key_expr} AS user_id")
    assert rows(find_hot_keys({"orders": orders}), "key_value", "rows_estimate") == [
        ("clumped", 1000),
        ("spread", 1000),
    ]
