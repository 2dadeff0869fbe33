"""K-means clustering of sparse points, represented as one row per non-zero coordinate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterbook.operators.joins import attach
from meterbook.operators.ordering import add_global_row_number
from meterbook.scratch import materialize


def cluster_points(
    coordinates_df: DataFrame, clusters: int, num_runs: int = 3
) -> DataFrame:
    """Assign each `point` a zero-based `cluster` and compute its `distance` to the centroid.

    `coordinates_df` has columns `point`, `axis` and `value`, with any number of axes. K-means can
    converge to a poor local optimum, so the best of `num_runs` runs is used. Fewer clusters than
    requested are returned if there are not enough distinct points.
    """
    axes_df = add_global_row_number(
        coordinates_df.select("axis").distinct(), ["axis"], "position"
    )
    num_features = axes_df.count()
    if num_features == 0:
        return coordinates_df.select(
            "point", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    entry = F.struct((F.col("position") - 1).cast("int").alias("index"), "value")
    points_df = materialize(
        attach(coordinates_df, axes_df, ["axis"], "inner")
        .groupBy("point")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("features", _sparse_vector(num_features, F.col("entries")))
    )
    kmeans = KMeans(k=clusters, maxIter=100, predictionCol="cluster")
    models = [kmeans.fit(points_df, {kmeans.seed: seed}) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _distances_to_centroids(
        materialize(best_model.transform(points_df).drop("features"))
    )


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse MLlib vector from its JSON form, since no built-in function creates one."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector_struct.alias("vector"))), schema)[
        "vector"
    ]


def _distances_to_centroids(points_df: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each point to its cluster centroid.

    Uses |x - m|^2 = |m|^2 + sum(x * (x - 2m)), summing over only the point's non-zero coordinates.
    """
    entries_df = points_df.select("point", "cluster", F.inline("entries"))
    centroids_df = (
        entries_df.groupBy("cluster", "index")
        .agg(F.sum("value").alias("total"))
        .join(points_df.groupBy("cluster").count(), "cluster")
        .select("cluster", "index", (F.col("total") / F.col("count")).alias("mean"))
    )
    squared_norms_df = centroids_df.groupBy("cluster").agg(
        F.sum(F.col("mean") ** 2).alias("norm")
    )
    point_term = F.sum(F.col("value") * (F.col("value") - 2 * F.col("mean"))).alias(
        "own_axes"
    )
    point_terms_df = (
        attach(entries_df, centroids_df, ["cluster", "index"])
        .groupBy("point", "cluster")
        .agg(point_term)
    )
    distance = F.sqrt(F.greatest(F.col("norm") + F.col("own_axes"), F.lit(0.0)))
    return attach(point_terms_df, squared_norms_df, ["cluster"]).select(
        "point", "cluster", distance.alias("distance")
    )
