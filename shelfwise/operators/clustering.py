"""Product segmentation using k-means on L2-normalized factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.vectors import euclidean_distance
from shelfwise.operators.matrices import unit_vector
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.similarity import directed_vectors
from shelfwise.runtime import materialize
from shelfwise.settings import SEED

MAX_ITERATIONS = 20

# Unit vectors share a direction if they are equal after rounding to multiples of 1 / this factor.
DIRECTION_PRECISION_FACTOR = 1e11


def cluster_products(
    product_factors: DataFrame, num_clusters: int = 20, seed: int = SEED
) -> DataFrame:
    """L2-normalize the non-zero product vectors and group them into non-empty k-means clusters.

    Produces ``num_clusters`` clusters, or one per distinct direction if there are fewer. Each product gets
    cluster_id (the cluster's lowest product id), cluster_size and its distance to the centroid.
    """
    normalized = materialize(
        directed_vectors(product_factors).select(
            "id", unit_vector("features").alias("unit")
        )
    )
    direction = F.transform(
        "unit",
        lambda value: F.rint(value * DIRECTION_PRECISION_FACTOR)
        / DIRECTION_PRECISION_FACTOR,
    )
    points = normalized.withColumn("direction", direction).withColumn(
        "features", array_to_vector("direction")
    )
    if num_clusters < 2 or points.isEmpty():
        assignments = points.withColumn("cluster", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, maxIter=MAX_ITERATIONS, seed=seed, predictionCol="cluster"
        ).fit(points)
        assignments = kmeans.transform(points)
        if num_missing := num_clusters - sum(
            size > 0 for size in kmeans.summary.clusterSizes
        ):
            assignments = _split_off_outliers(assignments, num_missing)
    return _with_cluster_stats(assignments).selectExpr(
        "id AS product_id", "cluster_id", "cluster_size", "distance"
    )


def _with_cluster_stats(assignments: DataFrame) -> DataFrame:
    cluster_stats = assignments.groupBy("cluster").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("mean"),
    )
    # Safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(cluster_stats), "cluster").withColumn(
        "distance", euclidean_distance("unit", "mean")
    )


def _split_off_outliers(assignments: DataFrame, limit: int) -> DataFrame:
    """Give up to ``limit`` directions farthest from their centroids a new cluster each, without emptying any cluster."""
    directions = _with_cluster_stats(assignments).groupBy("cluster", "direction")
    directions = materialize(
        directions.agg(F.min("id").alias("leader"), F.max("distance").alias("distance"))
    )
    closest = top_n_per_group(
        directions, ["cluster"], ["distance", "leader"], 1
    ).select("leader")
    outliers = (
        directions.join(closest, "leader", "left_anti")
        .orderBy(F.desc("distance"), "leader")
        .limit(limit)
    )
    flagged = assignments.join(
        F.broadcast(outliers.select("direction", "leader")), "direction", "left"
    )
    return flagged.withColumn("cluster", F.concat_ws("/", "cluster", "leader")).drop(
        "leader"
    )
