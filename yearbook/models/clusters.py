"""K-means clustering of time series by normalised shape."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.jobs import job
from yearbook.operators.catalog import filter_indicators
from yearbook.operators.impute import filter_finite_cells
from yearbook.schema import SERIES_KEY
from yearbook.sources.scratch import materialize
from yearbook.sources.tables import Tables

log = logging.getLogger(__name__)

SHAPE_POINTS = 10
_AXES = [f"_axis_{index}" for index in range(SHAPE_POINTS)]

# Initial centroids come from the best of several fits on this many shapes, sampled by a hash of the series key. If
# the sample yields too few centroids, or a cluster later becomes empty, more are sampled from the full dataset.
SEED_SHAPES = 2000
SEED_FITS = 8
SEED_ITERATIONS = 25

# Stop iterating once at most this fraction of all shapes would change cluster. Hitting the limit logs a warning.
CONVERGENCE_FRACTION = 0.01
MAX_ITERATIONS = 200

# A shape within this squared distance of a centroid differs from it only by rounding error.
_SHAPE_DISTANCE_TOLERANCE = 1e-16


def normalise_series_shapes(panel: DataFrame, min_observations: int = 5) -> DataFrame:
    """Min-max scale each non-constant series to [0, 1] and resample it at evenly spaced points in its year range."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    full_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def min_max_scale(col_name: str, upper_bound: int, lead_offset: int) -> Column:
        min_value = F.min(col_name).over(full_window)
        max_value = F.max(col_name).over(full_window)
        return F.try_divide(
            (F.lead(col_name, lead_offset).over(year_window) - min_value) * upper_bound,
            max_value - min_value,
        )

    # Linear segments between consecutive observations, with time rescaled so the sample points fall at 0, 1, 2, etc.
    segments = filter_finite_cells(panel).select(
        *SERIES_KEY,
        F.count("*").over(full_window).alias("observations"),
        min_max_scale("year", SHAPE_POINTS - 1, 0).alias("start"),
        min_max_scale("year", SHAPE_POINTS - 1, 1).alias("end"),
        min_max_scale("value", 1, 0).alias("start_height"),
        min_max_scale("value", 1, 1).alias("end_height"),
    )
    valid_segments = segments.filter(
        (F.col("observations") >= min_observations) & F.col("end_height").isNotNull()
    )
    valid_segments = valid_segments.withColumn(
        "slope", F.expr("try_divide(end_height - start_height, end - start)")
    )
    points = [
        F.expr(
            f"max(if({time} BETWEEN start AND end, start_height + slope * ({time} - start), NULL))"
        )
        for time in range(SHAPE_POINTS)
    ]
    return valid_segments.groupBy(*SERIES_KEY, "observations").agg(
        F.array(*points).alias("shape")
    )


def _init_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of the lowest-inertia k-means++ fit, fewer than `k` if distinct shapes run out."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((sample[:, None] - centroids) ** 2).sum(axis=2)

    def fit() -> np.ndarray:
        centroids = rng.choice(sample, 1)
        while (
            len(centroids) < k
            and (weights := squared_distances(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(sample, p=weights / weights.sum())]
            )
        for _ in range(SEED_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = np.array(
                [
                    sample[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        return centroids

    return min(
        (fit() for _ in range(SEED_FITS)),
        key=lambda centroids: squared_distances(centroids).min(axis=1).sum(),
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    """Build an array of a shape's squared distances to the centroids, unrolled to enable Spark codegen."""
    terms = (
        [f"pow({axis} - {coord!r}D, 2)" for axis, coord in zip(_AXES, centroid)]
        for centroid in centroids.tolist()
    )
    return F.array(*(F.expr(" + ".join(squares)) for squares in terms))


def _assign_nearest_centroid(
    shapes: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    with_distances = shapes.withColumn("_squared", _squared_distances(centroids))
    return with_distances.withColumn(
        output_col, F.array_position("_squared", F.array_min("_squared")) - 1
    ).drop("_squared")


def _add_missing_centroids(
    shapes: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Sample centroids from all shapes with k-means++ until there are `k` or every shape coincides with one.

    Taking the minimum of an exponential variate divided by squared distance selects a shape with probability
    proportional to that squared distance. The variates are derived from hashes, so sampling is deterministic.
    """
    while len(centroids) < k:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*SERIES_KEY, F.lit(len(centroids))), 12) + 1
        ) / 2.0**52
        candidates = shapes.withColumn(
            "_pull", F.array_min(_squared_distances(centroids))
        ).filter(F.col("_pull") > _SHAPE_DISTANCE_TOLERANCE)
        sampled_row = (
            candidates.orderBy(-F.log(uniform) / F.col("_pull"), *SERIES_KEY)
            .select("shape")
            .first()
        )
        if sampled_row is None:
            break
        centroids = np.vstack([centroids, sampled_row.shape])
    return centroids


def _run_lloyd_iteration(
    shapes: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cluster means and the fraction of shapes reassigned relative to `prev_centroids`."""
    assigned = _assign_nearest_centroid(
        _assign_nearest_centroid(shapes, prev_centroids, "before"), centroids, "cluster"
    )
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("before") != F.col("cluster")).alias("moved"),
        F.array(*map(F.avg, _AXES)).alias("mean"),
    )
    rows = sorted(clusters.collect())
    # Round the means so that they do not depend on task completion order.
    means = np.array([row.mean for row in rows]).round(10)
    return means, sum(row.moved for row in rows) / sum(row.size for row in rows)


def cluster_shapes(shapes: DataFrame, k: int = 6) -> DataFrame:
    """Add each shape's `cluster` and its `distance` from the cluster mean. Assignments are deterministic."""
    shapes = materialize(
        shapes.withColumns(
            {axis: F.get("shape", index) for index, axis in enumerate(_AXES)}
        )
    )
    sample = (
        shapes.orderBy(F.xxhash64(*SERIES_KEY), *SERIES_KEY)
        .select("shape")
        .take(SEED_SHAPES)
    )
    # Non-nullable scalar columns keep the generated code small enough for the JVM to compile.
    shapes = shapes.withColumns({axis: F.zeroifnull(axis) for axis in _AXES})
    centroids = means = np.zeros((1, SHAPE_POINTS))
    if sample:
        centroids = _add_missing_centroids(
            shapes, _init_centroids(np.array([row.shape for row in sample]), k), k
        )
        means, _ = _run_lloyd_iteration(shapes, centroids, centroids)
        for _ in range(MAX_ITERATIONS):
            next_centroids = _add_missing_centroids(shapes, means, len(centroids))
            next_means, reassigned_fraction = _run_lloyd_iteration(
                shapes, centroids, next_centroids
            )
            if reassigned_fraction <= CONVERGENCE_FRACTION and len(means) == len(
                centroids
            ):
                break
            centroids, means = next_centroids, next_means
        else:
            log.warning("The clusters have not settled after %d passes", MAX_ITERATIONS)
            centroids = means
    distance = F.sqrt(_squared_distances(means)[F.col("cluster")])
    return (
        _assign_nearest_centroid(shapes, centroids, "cluster")
        .withColumn("distance", distance)
        .drop(*_AXES)
    )


@job
def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the selected series into six typical trajectories, such as steady or late growth."""
    tables = Tables(spark, data_dir)
    return cluster_shapes(
        normalise_series_shapes(filter_indicators(tables.panel, tables.catalog))
    ).drop("shape")
