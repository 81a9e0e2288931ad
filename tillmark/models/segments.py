"""Customer segmentation by k-means over each category's share of a customer's units.

Vectors are sparse, so they store only the categories that a customer bought from.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructField, StructType

from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import count_by_key
from tillmark.plans.ranking import with_row_number
from tillmark.plans.scratch import materialize


def share_vectors(category_mix: DataFrame) -> DataFrame:
    """Return (customer_id, units, shares) from ``category_mix``, for customers with positive units.

    ``shares`` is a sorted array of nonzero (axis, share); ``axis`` is the 0-based category index.
    """
    category_index = with_row_number(
        category_mix.select("category_id").distinct(), "number", ["category_id"]
    )
    customers = aggregate(
        category_mix.filter("units != 0").join(category_index, "category_id"),
        ["customer_id"],
        units="sum(units)",
        bought="sort_array(collect_list(struct(int(number - 1) AS axis, units)))",
    )
    shares_expr = "transform(bought, part -> struct(part.axis AS axis, part.units / units AS share))"
    return customers.filter("units > 0").selectExpr(
        "customer_id", "units", f"{shares_expr} AS shares"
    )


def segment_customers(
    category_mix: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers and return (customer_id, units, segment, distance to the centroid).

    Segments are numbered from 0 and are never empty. There are fewer than ``num_segments`` only
    when there are too few distinct share vectors.
    """
    vectors = materialize(share_vectors(category_mix))
    num_clusters = len(vectors.select("shares").distinct().take(num_segments))
    if num_clusters > 1:
        features_df = materialize(_with_features(vectors))
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
        )
        model = kmeans.fit(features_df)
        assignments = materialize(model.transform(features_df).drop("features"))
        nonempty_segments = {
            segment for segment, size in enumerate(model.summary.clusterSizes) if size
        }
        for empty_segment in sorted(set(range(num_clusters)) - nonempty_segments):
            assignments = materialize(_reseed_empty_segment(assignments, empty_segment))
    else:
        assignments = vectors.withColumn("segment", lit(0))
    return _centroid_distances(assignments)


def _with_features(vectors: DataFrame) -> DataFrame:
    """Add a ``features`` column holding the shares as a Spark ML sparse vector."""
    (size,) = vectors.selectExpr("max(array_max(shares.axis)) + 1").first()
    struct_expr = f"struct(0Y AS type, {size} AS size, shares.axis AS indices, shares.share AS values)"
    # SQL cannot cast to VectorUDT, but an Arrow round trip reinterprets its underlying struct.
    schema = StructType([*vectors.schema, StructField("features", VectorUDT())])
    return vectors.withColumn("features", expr(struct_expr)).mapInArrow(
        lambda batches: batches, schema
    )


def _centroid_distances(assignments: DataFrame) -> DataFrame:
    """Return (customer_id, units, segment, distance), using Euclidean distance to the centroid."""
    shares = assignments.selectExpr("customer_id", "units", "segment", "inline(shares)")
    centroids = materialize(
        aggregate(shares, ["segment", "axis"], total="sum(share)")
        .join(count_by_key(assignments, "segment", "members"), "segment")
        .selectExpr("segment", "axis", "total / members AS mean")
    )
    customer_sums = aggregate(
        shares.join(centroids, ["segment", "axis"]),
        ["customer_id", "units", "segment"],
        gap="sum(pow(share - mean, 2))",
        axes="count(*)",
        square="sum(mean * mean)",
    )
    centroid_sums = aggregate(
        centroids, ["segment"], all_axes="count(*)", all_square="sum(mean * mean)"
    )
    missing_axes_term = "IF(axes = all_axes, 0, greatest(all_square - square, 0))"
    return customer_sums.join(materialize(centroid_sums), "segment").selectExpr(
        "customer_id",
        "units",
        "segment",
        f"sqrt(gap + {missing_axes_term}) AS distance",
    )


def _reseed_empty_segment(assignments: DataFrame, segment: int) -> DataFrame:
    """Reassign the share vector farthest from its centroid to a segment that k-means left empty."""
    (outlier_id,) = (
        _centroid_distances(assignments)
        .selectExpr("max_by(customer_id, distance)")
        .first()
    )
    outlier_shares = (
        assignments.filter(col("customer_id") == outlier_id).select("shares").scalar()
    )
    return assignments.withColumn(
        "segment",
        when(col("shares") == outlier_shares, segment).otherwise(col("segment")),
    )
