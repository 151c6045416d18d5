"""Segment customers by recency, loyalty and reactivation frequency."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions import bitsets
from tenura.functions.dates import reporting_month
from tenura.operators.coverage import active_months
from tenura.sources.scratch import materialize

MEASURES = ("active_months", "active_runs", "months_since_active")
# Use fixed partitioning for the distinct points, so seeded initialization doesn't depend on the input's partitioning.
POINT_PARTITIONS = 2
MAX_STARTS = 10


def compute_behaviour_features(activity: DataFrame, as_of: date) -> DataFrame:
    """Count each customer's active months, runs of consecutive active months, and months since last active."""
    features = (
        bitsets.count_set_bits("months"),
        bitsets.count_runs("months"),
        reporting_month(as_of) - bitsets.last_set_bit("months"),
    )
    return active_months(activity, as_of).select(
        "customer_id",
        *(
            feature.cast("long").alias(name)
            for name, feature in zip(MEASURES, features)
        ),
    )


def segment_customers(
    activity: DataFrame, as_of: date, segment_count: int = 5
) -> DataFrame:
    """Cluster customers by k-means on features scaled to unit variance. Segment 0 is the most recently active.

    The features are small integers, so k-means runs on the distinct points, weighted by customer count. This has the
    same optimum as clustering the full dataset, at a cost that doesn't grow with the number of customers.
    """
    customers = materialize(compute_behaviour_features(activity, as_of))
    stddevs = customers.select(*map(F.stddev_pop, MEASURES)).first()
    if not any(stddevs):
        return customers.withColumn("segment", F.lit(0).cast("long"))
    scaled = array_to_vector(
        F.array(
            *(F.col(name) / (stddev or 1) for name, stddev in zip(MEASURES, stddevs))
        )
    )
    points = (
        customers.groupBy(*MEASURES).count().repartition(POINT_PARTITIONS, *MEASURES)
    )
    model = _fit_kmeans(
        points.sortWithinPartitions(*MEASURES).withColumn("features", scaled),
        segment_count,
    )
    centroids = model.clusterCenters()
    clusters_by_recency = sorted(
        range(len(centroids)), key=lambda cluster: tuple(reversed(centroids[cluster]))
    )
    segment = F.array_position(F.lit(clusters_by_recency), F.col("prediction")) - 1
    return model.transform(customers.withColumn("features", scaled)).select(
        "customer_id", *MEASURES, segment.alias("segment")
    )


def _fit_kmeans(points: DataFrame, segment_count: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty despite enough distinct points."""
    points.persist()
    try:
        expected_clusters = min(segment_count, points.count())
        for seed in range(MAX_STARTS):
            model = KMeans(
                k=segment_count, weightCol="count", maxIter=100, tol=1e-3, seed=seed
            ).fit(points)
            if (
                sum(size > 0 for size in model.summary.clusterSizes)
                == expected_clusters
            ):
                return model
        raise RuntimeError(
            f"k-means left a segment empty in each of {MAX_STARTS} starts"
        )
    finally:
        points.unpersist()
