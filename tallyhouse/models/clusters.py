"""K-means clustering of customers by recency, frequency and revenue (RFM)."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, lit, log1p, rint

from tallyhouse.models.cells import deduplicate_with_weights
from tallyhouse.sources import files

RFM_FEATURES = ("recency_days", "orders", "revenue")

_CELLS_PER_STDDEV = 10
_NUM_INITIALIZATIONS = 3


@dataclass(frozen=True)
class ClusteringModel:
    """Standardization parameters for the log-transformed `RFM_FEATURES`, and the centroids in standardized space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a `cluster` column with the index of the nearest centroid."""
        features = _standardize_features(self.means, self.deviations)
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centroid))
                for centroid in self.centres
            )
        )
        return customers.withColumn(
            "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        files.create_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusteringModel:
        """Load a model written by `save`."""
        return cls(**json.loads(files.read_text(spark, path)))


def train(customers: DataFrame, k: int = 4, seed: int = 0) -> ClusteringModel:
    """Run k-means from several initializations and keep the lowest-cost model.

    Clusters are numbered by ascending revenue. Customers are first binned into a fine grid, so the
    iterations run over its non-empty cells, whose number does not grow with the customer count.
    """
    stat_exprs = [
        f"coalesce(round({stat}(log1p({name})), 9), 0)"
        for stat in ("avg", "stddev_pop")
        for name in RFM_FEATURES
    ]
    stats = customers.selectExpr(*stat_exprs).first()
    means = list(stats[: len(RFM_FEATURES)])
    stddevs = list(stats[len(RFM_FEATURES) :])

    binned = [
        rint(feature * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV
        for feature in _standardize_features(means, stddevs)
    ]
    cells = deduplicate_with_weights(customers.select(*binned).toDF(*RFM_FEATURES))
    cells = cells.withColumn("features", array_to_vector(array(*RFM_FEATURES)))
    if cells.count() <= k:
        return ClusteringModel(
            means,
            stddevs,
            _sort_centroids([cell.features.toArray() for cell in cells.collect()]),
        )

    @inheritable_thread_target(customers.sparkSession)
    def fit_kmeans(run: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed + run, weightCol="weight", tol=0.02, maxIter=40, solver="row"
        ).fit(cells)

    with ThreadPoolExecutor(_NUM_INITIALIZATIONS) as pool:
        best = min(
            pool.map(fit_kmeans, range(_NUM_INITIALIZATIONS)),
            key=lambda model: model.summary.trainingCost,
        )
    return ClusteringModel(means, stddevs, _sort_centroids(best.clusterCenters()))


def _sort_centroids(centroids: list[np.ndarray]) -> list[list[float]]:
    """Sort centroids by ascending revenue. If there are none, return a single centroid at the mean."""
    rounded = [
        centroid.round(6).tolist()
        for centroid in centroids or [np.zeros(len(RFM_FEATURES))]
    ]
    return sorted(rounded, key=lambda centroid: centroid[::-1])


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(RFM_FEATURES, means, stddevs)
    ]
