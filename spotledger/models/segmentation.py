"""Segment clients by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spotledger.analytics.clients import filter_purchases
from spotledger.functions.expressions import exprs
from spotledger.functions.numbers import money_sum
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import staged

# Log-transform the features so the few very large clients do not each form their own cluster.
_RFM_FEATURES = [
    f"log1p(greatest({name}, 0))" for name in ("recency_days", "won_deals", "netvalue")
]

_SEED = 7


def build_rfm_profiles(deals: DataFrame) -> DataFrame:
    """Compute RFM metrics per buyer, with recency relative to the latest purchase in the data."""
    purchases = filter_purchases(deals)
    totals = ["count(*) AS won_deals", f"{money_sum('netvalue')} AS netvalue"]
    recency = "bigint(datediff(today, latest)) AS recency_days"
    return (
        purchases.groupBy("organization_id")
        .agg(*exprs("max(criacao_data) AS latest", *totals))
        .withColumn("today", purchases.selectExpr("max(criacao_data)").scalar())
        .selectExpr("organization_id", recency, "won_deals", "netvalue")
    )


def with_segment(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add ``segment`` using k-means on standardized features. Segment 0 has the lowest spend."""
    feature_stats = profiles.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in _RFM_FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.selectExpr("*", "0 AS segment")

    z_scores = ", ".join(
        f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(_RFM_FEATURES, feature_stats)
    )
    scaled = profiles.withColumn(
        "features", array_to_vector(expr(f"array({z_scores})"))
    )
    model = _fit_kmeans(scaled.select("features"), num_segments)
    spending = [center[-1] for center in model.clusterCenters()]
    cluster_order = ", ".join(
        map(str, sorted(range(len(spending)), key=spending.__getitem__))
    )
    return model.transform(scaled).selectExpr(
        *profiles.columns,
        f"int(array_position(array({cluster_order}), prediction)) - 1 AS segment",
    )


def client_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster buying clients into four segments by recency, frequency and monetary value."""
    return with_segment(
        staged(build_rfm_profiles(Inputs.of(spark, data_dir).read("stored_deals")))
    )


def _fit_kmeans(features: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means on distinct vectors weighted by client count, so initial centers are distinct."""
    weighted = features.groupBy("features").count()
    num_clusters = weighted.limit(num_segments).count()
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        initMode="random",
        seed=_SEED,
        maxIter=50,
        tol=0.01,
    )
    return estimator.fit(weighted)
