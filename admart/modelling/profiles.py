"""Cluster ad groups into performance profiles using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    lit,
    log,
    stddev_pop,
    struct,
)

from admart.feeds import AD_GROUP_KEYS
from admart.functions.arithmetic import comparable_ratio, sums
from admart.functions.columns import all_not_null, all_positive
from admart.functions.metrics import CORE_MEASURES, RATIOS
from admart.runtime import materialize

PROFILE_RATIOS = ("ctr", "cpm", "cvr")

# Accept a fit if no cluster is empty and at most this fraction of the variance is unexplained.
MAX_RESIDUAL_RATIO = 0.45
INIT_MODES = ("k-means||", "k-means||", "random", "k-means||", "random", "random")


def segment(df: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster ad groups on their standardised log CTR, CPM and CVR.

    If there are at most `num_segments` distinct points, each is assigned its own segment.
    """
    ratio_cols = [
        (comparable_ratio(ratio.numerator, ratio.denominator) * ratio.scale).alias(
            ratio.name
        )
        for ratio in map(RATIOS.get, PROFILE_RATIOS)
    ]
    ad_groups_df = materialize(
        df.filter(all_not_null(*AD_GROUP_KEYS))
        .groupBy(*AD_GROUP_KEYS)
        .agg(*sums(*CORE_MEASURES))
        .filter(all_positive(*CORE_MEASURES))
        .select(*AD_GROUP_KEYS, *ratio_cols)
    )
    feature_array, total_sum_squares = _standardise_features(ad_groups_df)
    features = array_to_vector(feature_array).alias("features")

    # Deduplicate points and weight them by count, so that no two initial centroids coincide.
    points_df = materialize(ad_groups_df.groupBy(feature_array.alias("point")).count())
    sample_points = [row.point for row in points_df.take(num_segments + 1)]
    if len(sample_points) <= num_segments:
        centroids = lit(sorted(sample_points)).cast("array<array<double>>")
        return ad_groups_df.withColumn(
            "segment", (array_position(centroids, feature_array) - 1).cast("int")
        )

    train_df = points_df.withColumn("features", array_to_vector(F.col("point")))
    model = _fit_best_kmeans(
        train_df, num_segments, MAX_RESIDUAL_RATIO * total_sum_squares
    )
    return model.transform(ad_groups_df.select("*", features)).drop("features")


def _standardise_features(ad_groups_df: DataFrame) -> tuple[Column, float]:
    """Return an array column of standardised log ratios and their total sum of squares."""
    log_cols = [log(name) for name in PROFILE_RATIOS]
    stat_exprs = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in log_cols
    ]
    count, *feature_stats = ad_groups_df.agg(F.count("*"), *stat_exprs).first()
    scaled_cols = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(
            log_cols, feature_stats, strict=True
        )
    ]
    return array(*scaled_cols), count * sum(
        bool(has_variance) for _, _, has_variance in feature_stats
    )


def _fit_best_kmeans(
    train_df: DataFrame, num_segments: int, cost_threshold: float
) -> KMeansModel:
    """Fit k-means with restarts to avoid poor local optima, and return the best model."""
    attempts = []
    for seed, init_mode in enumerate(INIT_MODES):
        estimator = KMeans(
            k=num_segments, initMode=init_mode, seed=seed, maxIter=50, tol=0.01
        )
        model = (
            estimator.setWeightCol("count").setPredictionCol("segment").fit(train_df)
        )
        num_empty = num_segments - sum(size > 0 for size in model.summary.clusterSizes)
        attempts.append((num_empty, model.summary.trainingCost, seed, model))
        if not num_empty and model.summary.trainingCost <= cost_threshold:
            break
    return min(attempts)[-1]
