"""Daily demand forecast per category. Day and week indexes are relative to the cutoff, so past ones are negative."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.products import get_dated_order_lines
from tillbook.operators.joins import lookup_join
from tillbook.sources.files import create_small_dataframe
from tillbook.sources.scratch import materialize

_HALF_LIFE_WEEKS = 8
_REWEIGHTING_ITERATIONS = 30
# A week gets half weight when its residual is this fraction of the median weekly units.
_TOLERANCE = 0.25


def category_demand_forecast(
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    cutoff: date,
    days: int = 28,
) -> DataFrame:
    """Return predicted and actual daily units per category for `days` days starting at the cutoff.

    Daily sales of a single category are too noisy to estimate trend or weekly seasonality, so both are fitted on
    shop-wide sales. The forecast is the shop's weekly trend, times the weekday's share of a week, times the
    category's recent share of total units.
    """
    order_lines = get_dated_order_lines(orders, order_items.filter("quantity > 0"))
    sales = materialize(
        lookup_join(
            order_lines, products.select("product_id", "category"), "product_id"
        )
        .groupBy("category", F.datediff("order_date", F.lit(cutoff)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    history = sales.filter("day < 0").selectExpr(
        "*", "floor(day / 7) AS week", "pmod(day, 7) AS weekday"
    )
    weekly_units = dict(history.groupBy("week").sum("units").collect())
    level, slope, week_weights = _fit_trend(weekly_units)
    # Safe to broadcast: there is only one row per week.
    weeks = F.broadcast(
        create_small_dataframe(
            sales.sparkSession, list(week_weights.items()), "week bigint, trust double"
        )
    )
    category_shares, weekday_shares = _estimate_demand_shares(
        history.join(weeks, "week")
    )

    weekly_forecast = F.greatest(F.floor(F.col("day") / 7) * slope + level, F.lit(0))
    predicted = (
        weekly_forecast
        * F.get(F.lit(weekday_shares), F.col("day") % 7)
        * F.zeroifnull("share")
    )
    calendar = (
        products.select("category")
        .distinct()
        .withColumn("day", F.expr(f"explode(sequence(0, {days - 1}))"))
    )
    return (
        calendar.join(category_shares, "category", "left")
        .join(sales, ["category", "day"], "left")
        .select(
            "category",
            F.date_add(F.lit(cutoff), "day").alias("order_date"),
            F.zeroifnull("units").alias("actual_units"),
            predicted.alias("predicted_units"),
        )
    )


def _fit_trend(weekly_units: dict[int, int]) -> tuple[float, float, dict[int, float]]:
    """Fit a robust linear trend and return its level at week 0, its weekly slope and each week's robustness weight.

    Uses iteratively reweighted least squares over all weeks. Weights decay with age and with residual size, which
    limits the influence of promotions and outlier orders. A small ridge penalty on the slope keeps the system
    solvable with a single week of data.
    """
    weeks = np.arange(min(weekly_units, default=-1), 0)
    units = np.array([weekly_units.get(week, 0) for week in weeks], float)
    recency_weights = 2.0 ** (weeks / _HALF_LIFE_WEEKS)
    design = np.column_stack([np.ones(len(weeks)), weeks])
    median_units = np.quantile(
        units, 0.5, weights=recency_weights, method="inverted_cdf"
    )
    coefficients = np.array([median_units, 0.0])
    for _ in range(_REWEIGHTING_ITERATIONS):
        robust_weights = 1 / (
            1 + ((units - design @ coefficients) / (_TOLERANCE * median_units + 1)) ** 2
        )
        weighted_design = design.T * recency_weights * robust_weights
        coefficients = np.linalg.solve(
            weighted_design @ design + np.diag([0.0, 1.0]), weighted_design @ units
        )
    return (
        float(coefficients[0]),
        float(coefficients[1]),
        {week: float(robust_weights[week]) for week in weekly_units},
    )


def _estimate_demand_shares(history: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return each category's recency-weighted `share` of units, and each weekday's share of a week."""
    # Round to integers so the sums are exact regardless of summation order.
    weighted_units = "rint(1000 * trust * units)"
    recent_units = (
        f"sum(rint(1000 * trust * units * pow(2, week / {_HALF_LIFE_WEEKS})))"
    )
    total_recent_units, *weekday_shares = history.selectExpr(
        f"greatest({recent_units}, 1)",
        *(
            f"nvl(try_divide(sum(if(weekday = {day}, {weighted_units}, 0)), sum({weighted_units})), 0)"
            for day in range(7)
        ),
    ).first()
    return (
        history.groupBy("category").agg(
            (F.expr(recent_units) / total_recent_units).alias("share")
        ),
        weekday_shares,
    )
