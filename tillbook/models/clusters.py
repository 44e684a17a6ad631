"""Customer segmentation by k-means clustering on RFM metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.rfm import compute_rfm_metrics
from tillbook.session import run_in_parallel
from tillbook.sources.scratch import materialize

_RFM_FEATURES = ("revenue", "order_count", "recency_days")
_NUM_RESTARTS = 4


def customer_clusters(orders: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster buyers with k-means on their log-scaled, standardized recency, frequency and revenue.

    Clusters are numbered from 1 by ascending revenue. The model is fitted on all distinct feature vectors, each
    weighted by its number of buyers.
    """
    rfm_metrics = materialize(compute_rfm_metrics(orders))
    feature_exprs = _standardize_features(rfm_metrics)
    feature_columns = [
        F.expr(f"{expr} AS {name}") for name, expr in feature_exprs.items()
    ]
    points = materialize(
        rfm_metrics.select(feature_columns)
        .groupBy(*feature_exprs)
        .agg(F.count("*").alias("buyers"))
    )

    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({expr} - ({coordinate!r}D), 2)"
            for expr, coordinate in zip(feature_exprs.values(), centroid)
        )

    centroids = sorted(_fit_centroids(points, k, seed))
    distances = f"array({', '.join(map(squared_distance_sql, centroids))})"
    return rfm_metrics.withColumn(
        "cluster_no",
        F.expr(f"int(array_position({distances}, array_min({distances})))"),
    )


def _standardize_features(rfm_metrics: DataFrame) -> dict[str, str]:
    """Return a SQL expression for the z-score of each log-scaled feature. A zero-variance feature maps to 0."""
    log_exprs = {name: f"ln(1 + greatest(double({name}), 0))" for name in _RFM_FEATURES}
    moments = rfm_metrics.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in log_exprs.values())
    ).first()
    return {
        name: f"(({expr} - {mean!r}D) / {stddev!r}D)" if stddev else "0D"
        for (name, expr), (mean, stddev) in zip(log_exprs.items(), moments)
    }


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return the lowest-cost centroids across several restarts, since k-means only finds a local optimum."""
    first_points = points.select(*_RFM_FEATURES).take(k + 1)
    if len(first_points) <= k:
        return [list(point) for point in first_points] or [[0.0] * len(_RFM_FEATURES)]
    vectors = VectorAssembler(
        inputCols=list(_RFM_FEATURES), outputCol="features"
    ).transform(points)

    def fit_kmeans(restart: int) -> tuple[float, list[list[float]]]:
        model = KMeans(
            k=k, seed=seed + restart, weightCol="buyers", maxIter=50, tol=0.005
        ).fit(vectors)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    return min(run_in_parallel(points.sparkSession, fit_kmeans, range(_NUM_RESTARTS)))[
        1
    ]
