"""Vehicle usage profiles: k-means clustering on daily distance, utilisation, weekend share and fuel efficiency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit

from haulbook.functions.values import is_driven_day
from haulbook.models.common import feature_vector
from haulbook.sources.scratch import materialize

_FEATURES = {
    "mean_km": "avg(distance_km)",
    "usage_share": "count(*) / (datediff(max(record_date), min(record_date)) + 1)",
    "weekend_share": "count_if(weekday(record_date) >= 5) / count(*)",
    "km_per_litre": "sum(distance_km) / sum(fuel_total)",
}
# A standard deviation below this fraction of the mean is floating-point error, so the feature is treated as constant.
_ZERO_STDDEV_TOLERANCE = 1e-12


def usage_features(history: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the four usage features for each vehicle with at least ``min_days`` driven days."""
    features = (F.expr(expr).alias(name) for name, expr in _FEATURES.items())
    vehicles = (
        history.where(is_driven_day())
        .groupBy("plate")
        .agg(count("*").alias("days"), *features)
    )
    return vehicles.where(col("days") >= min_days).drop("days")


def usage_clusters(
    history: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return `usage_features` with a ``cluster_id``. Clusters are numbered by ascending mean daily distance.

    Features are standardised, and zero-variance features are excluded from the fit.
    """
    vehicles = materialize(usage_features(history), "usage")
    moments = vehicles.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, moments)
        if stddev and stddev > _ZERO_STDDEV_TOLERANCE * abs(mean)
    ]
    if not scaled_features:
        return vehicles.withColumn("cluster_id", lit(0))
    features_df = vehicles.withColumn("features", feature_vector(scaled_features))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(features_df)
    scaled_mean_km = [centroid[0] for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(scaled_mean_km)), key=scaled_mean_km.__getitem__)
    cluster_id = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return model.transform(features_df).select(
        *vehicles.columns, cluster_id.alias("cluster_id")
    )
