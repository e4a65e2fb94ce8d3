"""Batting styles: k-means clusters of scoring profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, lit, sqrt, struct, when

from scorebox.functions.statistics import squared_distance
from scorebox.models.store import load_parameters, save_parameters
from scorebox.operators.players import PROFILE_BUCKETS

NUM_STYLES = 4

_SEED = 11
_PROFILES_PER_TASK = 250_000


def _with_style(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid as `style` and the squared distance to it as `gap`."""
    shares = [col(name) for name in PROFILE_BUCKETS]
    candidates = [
        struct(
            squared_distance(shares, centroid).alias("gap"), lit(style).alias("style")
        )
        for style, centroid in enumerate(centroids)
    ]
    return profiles.withColumn("nearest", array_min(array(*candidates))).select(
        *profiles.columns, "nearest.*"
    )


def _fit_centroids(
    profiles: DataFrame, num_batsmen: int, num_styles: int
) -> list[list[float]]:
    """Return the k-means centroids, or the distinct profiles if there are at most `num_styles` of them."""
    distinct_profiles = (
        profiles.select(*PROFILE_BUCKETS).distinct().take(num_styles + 1)
    )
    if len(distinct_profiles) <= num_styles:
        return sorted(map(list, distinct_profiles))
    # Initialization samples by row position, so partition and sort deterministically for reproducible results.
    sorted_df = profiles.repartition(
        math.ceil(num_batsmen / _PROFILES_PER_TASK), "batsman"
    ).sortWithinPartitions("batsman")
    features = sorted_df.select(
        array_to_vector(array(*PROFILE_BUCKETS)).alias("features")
    )
    # MLlib fails if initialization finds too few centroids, and with many duplicate profiles a step may find only one.
    model = KMeans(k=num_styles, initSteps=num_styles, seed=_SEED).fit(features)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def fit(profiles: DataFrame, model_path: str, num_styles: int = NUM_STYLES) -> None:
    """Fit and save each style's centroid, used for cluster assignment, and the mean profile of its batsmen.

    If k-means leaves a cluster empty, it is reseeded with the profile farthest from its assigned centroid.
    """
    num_batsmen = profiles.count()
    centroids = means = (
        _fit_centroids(profiles, num_batsmen, num_styles)
        if num_batsmen
        else [[0.0] * len(PROFILE_BUCKETS)]
    )
    profile = array(*PROFILE_BUCKETS)
    while num_batsmen:
        clusters = sorted(
            _with_style(profiles, centroids)
            .groupBy("style")
            .agg(
                array(*map(avg, PROFILE_BUCKETS)).alias("mean"),
                when(
                    F.max(profile) > F.min(profile), F.max(struct("gap", profile))
                ).alias("misfit"),
            )
            .collect()
        )
        centroids, means = [centroids[cluster.style] for cluster in clusters], [
            cluster.mean for cluster in clusters
        ]
        farthest_points = [cluster.misfit for cluster in clusters if cluster.misfit]
        if len(clusters) == num_styles or not farthest_points:
            break
        centroids.append(max(farthest_points)[1])
    save_parameters(
        profiles.sparkSession,
        model_path,
        shares=list(PROFILE_BUCKETS),
        centres=centroids,
        profiles=means,
    )


def assign_styles(profiles: DataFrame, model_path: str) -> DataFrame:
    """Return each batsman's style under the saved model and the distance to that style's mean profile."""
    model = load_parameters(profiles.sparkSession, model_path)
    mean_profile = [
        lit(list(shares))[col("style")]
        for shares in zip(*model["profiles"], strict=True)
    ]
    distance = sqrt(
        squared_distance([col(name) for name in PROFILE_BUCKETS], mean_profile)
    )
    return _with_style(profiles, model["centres"]).select(
        "batsman", "balls", "style", distance.alias("distance")
    )
