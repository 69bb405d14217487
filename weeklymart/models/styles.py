"""Cluster companies into trading styles by volatility and trading volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.numbers import has_multiple_values
from weeklymart.operators.series import (
    COMPANY_WEEK,
    priced_facts,
    week_over_week_return,
)
from weeklymart.sources.scratch import materialize

FEATURES = ("typical_move", "log_volume")
# K-means can waste centroids on a few outliers, so it is restarted until the clusters explain this much variance.
MIN_EXPLAINED_VARIANCE = 0.5
MAX_STARTS = 5


def trading_features(
    facts: DataFrame, dates: DataFrame, min_returns: int = 26
) -> DataFrame:
    """Compute the median absolute return and mean log volume for each company with enough returns and any volume."""
    log_volume = F.ln("stock_volume")
    return (
        priced_facts(facts, dates)
        .groupBy(*COMPANY_WEEK)
        .agg(
            F.max(F.struct("week_date", "close_price"))["close_price"].alias(
                "close_price"
            ),
            F.sum(log_volume).alias("log_volume_sum"),
            F.count(log_volume).alias("volumes"),
        )
        .withColumn("move", F.abs(week_over_week_return()))
        .groupBy("company_id")
        .agg(
            F.count("move").alias("returns"),
            F.median("move").alias("typical_move"),
            F.try_divide(F.sum("log_volume_sum"), F.sum("volumes")).alias("log_volume"),
        )
        .filter((F.col("returns") >= min_returns) & F.isnotnull("log_volume"))
        .drop("returns")
    )


def assign_styles(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Add a `cluster_id` using k-means on the standardised features. Constant features are scaled to 0."""
    features = materialize(features, "trading-features")
    stat_exprs = (
        F.struct(
            F.avg(name),
            F.when(has_multiple_values(name), 1 / F.stddev_pop(name)).otherwise(0),
        )
        for name in FEATURES
    )
    num_companies, *feature_stats = features.agg(F.count("*"), *stat_exprs).first()
    if num_companies == 0:
        return features.withColumn("cluster_id", F.lit(0))

    standardised = (
        (F.col(name) - mean) * scale
        for name, (mean, scale) in zip(FEATURES, feature_stats, strict=True)
    )
    points = features.withColumn("features", array_to_vector(F.array(*standardised)))
    total_sum_squares = num_companies * sum(scale > 0 for _, scale in feature_stats)
    return (
        _fit_kmeans(points, k, seed, (1 - MIN_EXPLAINED_VARIANCE) * total_sum_squares)
        .transform(points)
        .drop("features")
    )


def _fit_kmeans(
    points: DataFrame, k: int, seed: int, target_cost: float
) -> KMeansModel:
    models = []
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, maxIter=100, tol=0.01, predictionCol="cluster_id"
        )
        models.append(kmeans.fit(points))
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
