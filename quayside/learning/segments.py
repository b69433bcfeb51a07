"""Cluster suppliers by reliability and cost."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently
from quayside.functions.nulls import present
from quayside.layers.silver import all_known
from quayside.sources.workspace import checkpoint

MEASURES = ("delivery_rate_pct", "delay_rate_pct", "avg_freight_cost_usd")

_RESTARTS = 6


def supplier_segments(
    scorecard: DataFrame, num_segments: int = 4, min_shipments: int = 10
) -> DataFrame:
    """Cluster suppliers with at least ``min_shipments`` by k-means on their standardized measures.

    Segment 1 has the highest mean delivery rate.
    """
    suppliers = checkpoint(
        scorecard.where(
            all_known("supplier") & (F.col("total_shipments") >= min_shipments)
        )
        .where(present(*MEASURES))
        .select("supplier", *MEASURES)
    )
    if len(suppliers.select(*MEASURES).distinct().take(2)) < 2:
        return suppliers.withColumn("segment", F.lit(1))
    features_df = suppliers.withColumn("features", _standardize_features(suppliers))
    clustered = _fit_best_kmeans(features_df, num_segments).transform(features_df)
    # Collects only one row per cluster to the driver.
    delivery_rates = dict(
        clustered.groupBy("prediction").avg("delivery_rate_pct").collect()
    )
    ranked_clusters = sorted(
        delivery_rates, key=lambda cluster: (-delivery_rates[cluster], cluster)
    )
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int")
    return clustered.select(*suppliers.columns, segment.alias("segment"))


def _standardize_features(suppliers: DataFrame) -> Column:
    stats = suppliers.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in MEASURES)
    )
    scaled = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, stats.first())
    )
    return array_to_vector(F.array(*scaled))


def _fit_best_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost model of several seeds, as k-means can hit a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=3e-3).fit(
            features_df
        )

    models = map_concurrently(features_df.sparkSession, fit, range(_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)
