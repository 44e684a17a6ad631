"""Generalized linear models whose predictions are plain column expressions.

MLlib fits them by iteratively reweighted least squares, which takes only a few passes over the data.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import materialize

# Pseudo-count that smooths each category's rate towards the global rate.
_RATE_SHRINKAGE = 50

# Round coefficients to remove floating-point noise from summation order, so predictions are reproducible.
_WEIGHT_DECIMALS = 4


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on a boolean `label` and return the predicted probability as a column."""
    return _fit_glm(train_df, features, label, "binomial", without_examples=0.5)


def fit_poisson_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a Poisson regression on a count `label` and return the expected count as a column."""
    return _fit_glm(train_df, features, label, "poisson", without_examples=0.0)


def encode_log_odds(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Target-encode the categorical `columns` of `df` as each value's log-odds ratio for `label_col` in `train_df`.

    There is no cardinality limit. Rare values are smoothed towards the global rate, and unseen values encode to 0.
    """
    global_rate = train_df.select(
        (F.count_if(label_col) + 1) / (F.count("*") + 2)
    ).first()[0]
    rate = (F.count_if(label_col) + _RATE_SHRINKAGE * global_rate) / (
        F.count("*") + _RATE_SHRINKAGE
    )
    grouped = train_df.unpivot([label_col], list(columns), "name", "value").groupBy(
        "name", "value"
    )
    effects = materialize(
        grouped.agg(
            F.log(rate / (1 - rate) * (1 - global_rate) / global_rate).alias("effect")
        )
    )
    for name in columns:
        column_effects = effects.filter(F.col("name") == name).selectExpr(
            f"value AS {name}", "effect"
        )
        df = (
            lookup_join(df, column_effects, name, "left")
            .withColumn(name, F.zeroifnull("effect"))
            .drop("effect")
        )
    return df


def _fit_glm(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    without_examples: float,
) -> Column:
    """Fit a GLM and return its prediction column, or the mean label if the label or all features are constant."""
    inputs = {
        f"x{index}": feature.cast("double") for index, feature in enumerate(features)
    }
    features_df = materialize(
        train_df.withColumns({**inputs, "label": label.cast("double")}).selectExpr(
            *inputs, "label"
        )
    )
    row_count, mean_label, min_label, max_label, *feature_ranges = (
        features_df.selectExpr(
            "count(*)",
            "avg(label)",
            "min(label)",
            "max(label)",
            *(f"max({name}) - min({name})" for name in inputs),
        ).first()
    )
    varying_cols = [
        name for name, feature_range in zip(inputs, feature_ranges) if feature_range
    ]
    if not varying_cols or min_label == max_label:
        return F.lit(mean_label if row_count else without_examples)

    # An L2 penalty of 1/n handles collinearity and perfect separation, and vanishes as the data grows.
    estimator = GeneralizedLinearRegression(
        family=family, regParam=1 / row_count, tol=1e-4
    )
    model = estimator.fit(
        VectorAssembler(inputCols=varying_cols, outputCol="features").transform(
            features_df
        )
    )
    intercept, *weights = (
        round(float(weight), _WEIGHT_DECIMALS)
        for weight in [model.intercept, *model.coefficients]
    )
    linear_predictor = sum(
        (inputs[name] * weight for name, weight in zip(varying_cols, weights)),
        intercept,
    )
    return (
        1 / (1 + F.exp(-linear_predictor))
        if family == "binomial"
        else F.exp(linear_predictor)
    )
