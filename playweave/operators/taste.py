"""User segmentation by listening preferences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, lit

from playweave.functions import vectors
from playweave.operators.linear_algebra import directions
from playweave.workspace import materialize


def segment_users(
    users: DataFrame, rank: int, n_segments: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster users by running k-means on their normalized factor vectors.

    Returns each user's `segment` and `distance` to its centroid (both null for a zero vector), and
    each segment's `size` and centroid (`mean`).
    """
    unit_vectors = materialize(directions(users, rank))
    if unit_vectors.isEmpty():
        assignments = unit_vectors.withColumn("segment", lit(0))
    else:
        points = unit_vectors.withColumn("point", array_to_vector("features"))
        kmeans = KMeans(k=n_segments, seed=seed, maxIter=100, tol=3e-3)
        kmeans.setFeaturesCol("point").setPredictionCol("segment")
        assignments = materialize(kmeans.fit(points).transform(points).drop("point"))
    centroid = array(*(avg(col("features")[i]) for i in range(rank))).alias("mean")
    segments = materialize(
        assignments.groupBy("segment").agg(count("*").alias("size"), centroid)
    )
    # `segments` has at most `n_segments` rows, so it is safe to broadcast.
    distances = assignments.join(broadcast(segments), "segment").select(
        "user_id",
        "segment",
        vectors.distance("features", "mean", rank).alias("distance"),
    )
    return users.select("user_id").join(distances, "user_id", "left"), segments
