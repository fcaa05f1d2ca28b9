"""Cluster cities by the time of day at which their pollution peaks."""

import logging
from functools import partial
from operator import itemgetter

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, hour, lit, when

from hazeline.functions.labels import is_plausible
from hazeline.functions.logic import all_not_null
from hazeline.functions.numeric import exact_mean
from hazeline.session import run_concurrently
from hazeline.sources.scratch import materialize

log = logging.getLogger(__name__)

DAY_PARTS = ["night", "morning", "afternoon", "evening"]

_MAX_ITERATIONS = 300
_PARALLEL_RESTARTS = 4
_MAX_RESTARTS = 40
# Profiles that match to this many decimal places differ only by floating-point noise.
_PROFILE_DECIMALS = 12


def city_profiles(raw_air: DataFrame) -> DataFrame:
    """Compute each city's mean per six-hour period, normalised by the mean of the four periods."""
    value = col("value")
    readings = raw_air.where(
        all_not_null("city", "recorded_at") & is_plausible(value) & (value > 0)
    )
    period = floor(hour("recorded_at") / 6).alias("quarter")
    period_means = readings.groupBy("city", period).agg(exact_mean(value).alias("mean"))
    pivoted = period_means.groupBy("city").agg(
        *(
            F.max(when(col("quarter") == i, col("mean"))).alias(part)
            for i, part in enumerate(DAY_PARTS)
        )
    )
    overall_mean = sum(map(col, DAY_PARTS)) / len(DAY_PARTS)
    ratios = (
        F.round(col(part) / overall_mean, _PROFILE_DECIMALS).alias(part)
        for part in DAY_PARTS
    )
    return pivoted.dropna().select("city", *ratios)


def cluster_city_profiles(raw_air: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return the profiles with a ``cluster_id`` from k-means, run until assignments converge.

    Identical profiles are clustered as one weighted point, so that duplicates of one profile cannot
    be chosen for all the initial centroids.
    """
    profiles = materialize(city_profiles(raw_air))
    distinct_profiles = materialize(profiles.groupBy(*DAY_PARTS).count())
    n_clusters = min(n_clusters, distinct_profiles.count())
    if n_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    features = array_to_vector(array(*DAY_PARTS))
    model = _fit_best_kmeans(
        distinct_profiles.withColumn("features", features), n_clusters
    )
    return model.transform(profiles.withColumn("features", features)).drop("features")


def _fit_best_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Return the best of several random restarts, since k-means only finds a local optimum.

    Retries until no cluster is empty, up to ``_MAX_RESTARTS`` fits.
    """

    def fit_with_seed(seed: int) -> tuple[int, float, KMeansModel]:
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.0, weightCol="count"
        )
        model = kmeans.setPredictionCol("cluster_id").setInitMode("random").fit(points)
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return n_empty, model.summary.trainingCost, model

    for first_seed in range(0, _MAX_RESTARTS, _PARALLEL_RESTARTS):
        restarts = [
            partial(fit_with_seed, first_seed + offset)
            for offset in range(_PARALLEL_RESTARTS)
        ]
        n_empty, _, model = min(
            run_concurrently(points.sparkSession, restarts), key=itemgetter(0, 1)
        )
        if not n_empty:
            break
    else:
        log.warning(
            "%d clusters are still empty after %d starts", n_empty, _MAX_RESTARTS
        )
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "the clusters have not settled within %d iterations", _MAX_ITERATIONS
        )
    return model
