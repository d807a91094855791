"""Cluster users by their session, page view, add-to-cart and purchase counts."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.functions import events as E
from cartwake.scratch import materialize
from cartwake.session import run_concurrently

_FEATURES = ("sessions", "page_views", "add_to_carts", "purchases")


def behaviour_segments(
    events: DataFrame, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Assign each user a `segment` by k-means on standardised log counts; 0 is the least active.

    Users with identical counts are aggregated into one weighted point, so the training set barely
    grows with the number of users. The lowest-cost model of `starts` initialisations is selected.
    """
    users = materialize(
        events.groupBy("user_id").agg(
            F.count_distinct("session_id").alias("sessions"),
            E.count_event_type(E.PAGE_VIEW).alias("page_views"),
            E.count_event_type(E.ADD_TO_CART).alias("add_to_carts"),
            E.count_event_type(E.PURCHASE).alias("purchases"),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    feature_vector = _standardise_features(users)
    points = materialize(
        users.groupBy(*_FEATURES)
        .count()
        .select(feature_vector.alias("features"), "count")
    )
    fit_tasks = [partial(_fit_kmeans, points, segments, seed) for seed in range(starts)]
    model = min(
        run_concurrently(events.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )

    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    predictions = model.transform(users.withColumn("features", feature_vector))
    return predictions.select(*users.columns, segment.cast("int").alias("segment"))


def _standardise_features(users: DataFrame) -> Column:
    log_features = [F.log1p(name) for name in _FEATURES]
    stats = users.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    )
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    estimator = KMeans(
        k=segments, seed=seed, weightCol="count", maxIter=50, tol=5e-3, solver="row"
    )
    return estimator.fit(points)
