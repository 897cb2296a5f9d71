"""Infers markets by clustering symbols on their hourly trading profiles."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.sources.workspace import materialize

_FIRST_ITERATIONS = 300


def build_hourly_profiles(trades: DataFrame, min_trades: int) -> DataFrame:
    """Compute the ``profile`` (share of trades by UTC hour) of each symbol with at least ``min_trades`` trades."""
    hourly_counts = trades.groupBy("symbol", F.hour("trade_ts").alias("hour")).agg(
        F.count("*").alias("n")
    )
    shares = [
        F.sum(F.when(F.col("hour") == hour, F.col("n")).otherwise(0)) / F.sum("n")
        for hour in range(24)
    ]
    profiles = hourly_counts.groupBy("symbol").agg(
        F.sum("n").alias("n_trades"), F.array(*shares).alias("profile")
    )
    return profiles.filter(F.col("n_trades") >= min_trades)


def fit_centroids(profiles: DataFrame, clusters: int, starts: int) -> list[list[float]]:
    """Run k-means to convergence from ``starts`` seeds and return the centroids of the best run."""
    distinct_profiles = profiles.select("profile").distinct().take(clusters + 1)
    if len(distinct_profiles) <= clusters:
        return sorted(row.profile for row in distinct_profiles)
    features = profiles.select(array_to_vector("profile").alias("features"))

    def fit(
        seed: int, max_iter: int = _FIRST_ITERATIONS
    ) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=clusters, initSteps=clusters, maxIter=max_iter, tol=1e-12, seed=seed
        ).fit(features)
        # A run that hits the iteration limit may not have converged and cannot be resumed, so restart it.
        if model.summary.numIter >= max_iter:
            return fit(seed, 4 * max_iter)
        n_empty_clusters = clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return n_empty_clusters, model.summary.trainingCost, model

    with ThreadPoolExecutor(starts) as pool:
        results = pool.map(
            inheritable_thread_target(profiles.sparkSession)(fit), range(starts)
        )
        *_, best_model = min(results, key=lambda result: result[:2])
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def cluster(
    trades: DataFrame, clusters: int = 5, min_trades: int = 20, starts: int = 5
) -> DataFrame:
    """Return each symbol's ``cluster_id`` and the ``distance`` from its profile to that cluster's centroid."""
    profiles = materialize(build_hourly_profiles(trades, min_trades))
    centroids = F.lit(fit_centroids(profiles, clusters, starts)).cast(
        "array<array<double>>"
    )

    def distance_to_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), index.alias("cluster_id"))

    assignments = profiles.withColumn(
        "nearest", F.array_min(F.transform(centroids, distance_to_centroid))
    )
    return assignments.select(
        "symbol", "n_trades", "nearest.cluster_id", "nearest.distance"
    )
