"""K-means clustering of queries by resource usage."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.history import ran_on_warehouse
from costlens.functions.numbers import safe_log1p
from costlens.operators.bounded import collect_bounded
from costlens.operators.series import explode_range
from costlens.session import scratch_table
from costlens.sources.schemas import QUERY_KEY
from costlens.sources.tables import DataLocation, deduplicate_queries, read_history

FEATURES = (
    "execution_time",
    "bytes_scanned",
    "bytes_written",
    "bytes_spilled_to_local_storage",
    "queued_overload_time",
)
# Side length of a grid cell, in standard deviations.
_GRID_CELL_SIZE = 0.25
_PARTS_PER_CELL = 4
# K-means can converge to a poor local optimum, so keep the best of several runs.
_NUM_RESTARTS = 4
# Training stops when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def scaled_features(history: DataFrame) -> DataFrame:
    """Return each warehouse query's log-scaled features, standardised to mean 0 and variance 1."""
    log_features = deduplicate_queries(
        history.filter(ran_on_warehouse()),
        **{name: safe_log1p(name) for name in FEATURES},
    )
    features, stats = scratch_table(
        log_features,
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{
            f"spread_{name}": F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            for name in FEATURES
        },
    )
    return features.withColumns(
        {
            name: F.zeroifnull(
                (F.col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
            )
            for name in FEATURES
        }
    )


def _initial_centroids(features: DataFrame, count: int) -> list[list[float]]:
    """Return at most ``count`` initial centroids, to reduce the iterations over all queries.

    Queries are binned into a fine grid, and the cell means are clustered, weighted by query count.
    """
    mean_cols = [f"mean_{name}" for name in FEATURES]
    cells, stats = scratch_table(
        features.groupBy(
            *(F.floor(F.col(name) / _GRID_CELL_SIZE).alias(name) for name in FEATURES)
        ).agg(
            F.count("*").alias("queries"),
            *(
                F.avg(name).alias(alias)
                for name, alias in zip(FEATURES, mean_cols, strict=True)
            ),
        ),
        cells=F.count("*"),
        mean_queries=F.avg("queries"),
    )
    if stats["cells"] <= count:
        return sorted(map(list, collect_bounded(cells.select(mean_cols), count)))

    # Initialisation ignores weights and would favour outliers, so split dense cells into copies.
    num_copies = F.ceil(F.col("queries") / stats["mean_queries"] * _PARTS_PER_CELL)
    vectors = VectorAssembler(inputCols=mean_cols, outputCol="features").transform(
        cells
    )
    points = vectors.select(
        "features",
        (F.col("queries") / num_copies).alias("weight"),
        explode_range(F.lit(1), num_copies),
    )
    # Fitting fails if initialisation finds too few centroids, and a step might add only one.
    kmeans = KMeans(k=count, initSteps=count - 1, weightCol="weight", tol=0.02)
    models = (kmeans.setSeed(seed).fit(points) for seed in range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _euclidean_distance(centre: Sequence[float]) -> Column:
    deltas = [F.col(name) - value for name, value in zip(FEATURES, centre, strict=True)]
    return F.sqrt(reduce(add, (delta * delta for delta in deltas)))


def _with_nearest_centroid(
    features: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    distances = F.array(*map(_euclidean_distance, centroids)).cast("array<double>")
    min_distance = F.array_min("distances")
    cluster = (F.array_position("distances", min_distance) - 1).cast("int")
    with_distances = features.withColumn("distances", distances)
    return with_distances.withColumns({"cluster": cluster, "distance": min_distance})


def fit_centroids(features: DataFrame, count: int) -> list[list[float]]:
    """Fit at most ``count`` centroids to all the scaled ``features`` using Lloyd's algorithm."""
    centroids = _initial_centroids(features, count)
    while True:
        means = (
            _with_nearest_centroid(features, centroids)
            .groupBy("cluster")
            .agg(*map(F.avg, FEATURES))
        )
        updated = {row[0]: list(row[1:]) for row in collect_bounded(means, count)}
        max_shift = max(
            (math.dist(centroids[i], mean) for i, mean in updated.items()), default=0
        )
        centroids = sorted(updated.values())
        if max_shift <= _CONVERGENCE_TOLERANCE:
            return centroids


def classify_workloads(history: DataFrame, count: int) -> DataFrame:
    """Return each warehouse query's nearest ``cluster`` and its ``distance`` from the centroid.

    Clusters are numbered from the shortest typical run time to the longest.
    """
    features = scaled_features(history)
    classified = _with_nearest_centroid(features, fit_centroids(features, count))
    return classified.select(*QUERY_KEY, "cluster", "distance")


def workload_clusters(
    spark: SparkSession, data_dir: DataLocation, count: int = 6
) -> DataFrame:
    """Cluster queries by resource usage, so similar queries can be routed and budgeted together."""
    return classify_workloads(read_history(spark, data_dir), count)
