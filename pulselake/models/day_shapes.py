"""Find typical daily activity patterns with k-means clustering of hourly step profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.points import is_metric, start_date
from pulselake.functions.times import utc_hour
from pulselake.metrics import STEPS
from pulselake.session import materialize

Profile = list[float]

_HOURS = range(24)
_SEED = 1
_MAX_ITERATIONS = 100

# Clustering has converged once at most this fraction of days would be reassigned to another cluster.
_REASSIGNMENT_TOLERANCE = 0.01


def build_day_profiles(points: DataFrame) -> DataFrame:
    """Return total ``steps`` and ``profile`` (the fraction of steps per UTC hour) for each subject and active day."""
    hourly_steps = (
        F.sum(F.when(F.col("hour") == hour, F.col("value")).otherwise(0.0))
        for hour in _HOURS
    )
    return (
        points.filter(is_metric(STEPS) & (F.col("value") > 0))
        .withColumn("hour", utc_hour("start_time"))
        .groupBy("subject_id", start_date())
        .agg(F.sum("value").alias("steps"), F.array(*hourly_steps).alias("profile"))
        .withColumn(
            "profile", F.transform("profile", lambda steps: steps / F.col("steps"))
        )
    )


def cluster_days(
    points: DataFrame, shapes_path: str, num_clusters: int = 4
) -> DataFrame:
    """Assign each day a ``cluster_id`` and its ``distance`` from that cluster's mean profile.

    Produces ``num_clusters`` non-empty clusters, or one per distinct profile if there are fewer. The
    mean profiles are written to the new directory ``shapes_path``.
    """
    profiles = materialize(build_day_profiles(points))
    centroids, means = _fit_kmeans(profiles, num_clusters)
    mean_profiles = profiles.sparkSession.range(0, 1, numPartitions=1).select(
        F.posexplode(_centroids_literal(means))
    )
    mean_profiles.toDF("cluster_id", "mean_profile").write.parquet(shapes_path)
    return (
        profiles.withColumn("cluster_id", _nearest_centroid(centroids)["cluster_id"])
        .withColumn(
            "distance",
            F.sqrt(
                _squared_distance(F.get(_centroids_literal(means), F.col("cluster_id")))
            ),
        )
        .drop("profile")
    )


def _fit_kmeans(
    profiles: DataFrame, num_clusters: int
) -> tuple[list[Profile], list[Profile]]:
    """Fit k-means and return the centroids used for assignment and the exact mean of each resulting cluster.

    MLlib does most of the work but may stop early or leave a cluster empty. The refinement loop handles
    both cases, usually in one iteration.
    """
    if profiles.isEmpty():
        return [], []
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(k=num_clusters, seed=_SEED, maxIter=40, tol=1e-3, solver="row").fit(
        vectors
    )
    means = [centroid.tolist() for centroid in model.clusterCenters()]
    for _ in range(_MAX_ITERATIONS):
        centroids = means
        means = _compute_cluster_means(profiles, means)
        if len(means) < num_clusters and (
            outlier := _find_farthest_profile(profiles, means)
        ):
            means.append(outlier)
        elif (
            len(means) == len(centroids)
            and _compute_reassignment_rate(profiles, centroids, means)
            <= _REASSIGNMENT_TOLERANCE
        ):
            return centroids, means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _centroids_literal(centroids: Sequence[Profile]) -> Column:
    return F.from_json(F.lit(str(list(centroids))), "ARRAY<ARRAY<DOUBLE>>")


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: Sequence[Profile]) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(centroid).alias("squared"), index.alias("cluster_id")
        )

    return F.array_min(F.transform(_centroids_literal(centroids), build_candidate))


def _compute_cluster_means(
    profiles: DataFrame, centroids: Sequence[Profile]
) -> list[Profile]:
    """Return each cluster's mean profile in centroid order, omitting empty clusters."""
    mean = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    return [
        mean
        for _, mean in sorted(
            profiles.groupBy(_nearest_centroid(centroids)["cluster_id"])
            .agg(mean)
            .collect()
        )
    ]


def _find_farthest_profile(
    profiles: DataFrame, centroids: Sequence[Profile]
) -> Profile | None:
    """Return the profile farthest from its nearest centroid, or None if all match a centroid within rounding error."""
    squared_distance, profile = profiles.agg(
        F.max(F.struct(_nearest_centroid(centroids)["squared"], "profile"))
    ).first()[0]
    return profile if squared_distance > 1e-20 else None


def _compute_reassignment_rate(
    profiles: DataFrame, centroids: Sequence[Profile], means: Sequence[Profile]
) -> float:
    is_reassigned = (
        _nearest_centroid(centroids)["cluster_id"]
        != _nearest_centroid(means)["cluster_id"]
    )
    return profiles.agg(F.avg(is_reassigned.cast("int"))).first()[0]
