"""Find cores: dense clusters of near-duplicate vectors that are known to be linked without pairwise comparison.

By the triangle inequality, two vectors within half the maximum angle of a centroid are within the maximum angle of
each other. A core therefore costs one cosine per member, and within buckets its members only need comparing with
vectors outside the core. All other comparisons are unchanged, so this adds no false negatives or false positives.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    transform,
    zip_with,
)

from shoptrail.llm.columns import let
from shoptrail.operators.skew import find_hot_keys, lookup_join, salted_join
from shoptrail.runtime import materialize_to_parquet

# With fewer build-side members in a bucket, pairwise comparison is faster than computing the centroid.
MIN_DENSE_BUCKET_SIZE = 64
# Well above the rounding error of a cosine. Vectors this close to a core's boundary are compared pairwise as usual.
BOUNDARY_EPSILON = 1e-9


def find_cores(
    contents: DataFrame, assignments: DataFrame, min_cosine: float
) -> DataFrame:
    """Return a materialized (id, root, links) table with one row per core member.

    ``root`` is the smallest id in the core, and ``links`` is the sum of ``copies`` over its other members.
    ``contents`` has columns (id, copies, vector), and ``assignments`` has (bucket, id, resides). Each vector is a
    candidate for the densest bucket it probes, which keeps a cluster together. A bucket's centroid is the mean
    direction of its candidates.
    """
    densest_buckets = materialize_to_parquet(
        _find_densest_buckets(assignments), "chosen-buckets"
    )
    candidates = contents.join(densest_buckets, "id").select(
        "id", "copies", "bucket", _normalize_vector(col("vector")).alias("unit")
    )
    centroids = materialize_to_parquet(
        candidates.selectExpr("bucket", "posexplode(unit) AS (axis, component)")
        .groupBy("bucket", "axis")
        .agg(expr("sum(component) AS total"), expr("count(*) AS crowd"))
        .groupBy("bucket")
        .agg(
            expr("sort_array(collect_list(struct(axis, total))).total AS totals"),
            expr("max(crowd) AS crowd"),
        )
        .select("bucket", "crowd", _normalize_vector(col("totals")).alias("centre")),
        "centres",
    )
    hot_keys = find_hot_keys(centroids, "bucket", "crowd")
    is_near_centroid = (
        _dot(col("unit"), col("centre"))
        >= sqrt((1 + min_cosine) / 2) + BOUNDARY_EPSILON
    )
    members = salted_join(candidates, centroids, "bucket", hot_keys, "id").where(
        is_near_centroid
    )
    members = materialize_to_parquet(
        members.select("bucket", "id", "copies"), "close-vectors"
    )

    core_stats = members.groupBy("bucket").agg(
        expr("min(id) AS root"), expr("sum(copies) AS total")
    )
    cores = salted_join(members, core_stats, "bucket", hot_keys, "id").selectExpr(
        "id", "root", "total - copies AS links"
    )
    return materialize_to_parquet(cores, "cores")


def route_around_cores(assignments: DataFrame, cores: DataFrame) -> DataFrame:
    """Rewrite ``assignments`` as (bucket, id, probes, resides), skipping only pairs within each bucket's largest core.

    Members of that core no longer probe the bucket. Instead they probe the bitwise complement of the bucket key,
    whose build side holds only the bucket's other members.
    """
    largest_cores = (
        assignments.where("resides")
        .join(cores, "id")
        .groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(expr("max_by(root, struct(count, root)) AS largest"))
    )
    return (
        lookup_join(
            assignments,
            materialize_to_parquet(largest_cores, "largest-cores"),
            "bucket",
            "id",
            "left",
        )
        .join(cores.select("id", "root"), "id", "left")
        .selectExpr("*", "coalesce(root = largest, false) AS within")
        .selectExpr(
            "id",
            """stack(2,
                bucket, NOT within, resides,
                ~bucket, within, resides AND NOT within AND largest IS NOT NULL
            ) AS (bucket, probes, resides)""",
        )
        .where("probes OR resides")
    )


def _find_densest_buckets(assignments: DataFrame) -> DataFrame:
    dense_buckets = (
        assignments.where("resides")
        .groupBy("bucket")
        .agg(expr("count(*) AS crowd"))
        .where(f"crowd >= {MIN_DENSE_BUCKET_SIZE}")
    )
    dense_assignments = lookup_join(
        assignments, materialize_to_parquet(dense_buckets, "crowds"), "bucket", "id"
    )
    return dense_assignments.groupBy("id").agg(
        expr("max_by(bucket, struct(crowd, bucket)) AS bucket")
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: coalesce(x * y, lit(0.0)))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _normalize_vector(vector: Column) -> Column:
    """Scale a non-zero vector to unit length. Dividing by its largest absolute component first avoids overflow."""

    def divide(components: Column, denominator: Column) -> Column:
        return let(
            denominator,
            lambda divisor: transform(components, lambda x: x.cast("double") / divisor),
        )

    max_abs = greatest(array_max(vector), -array_min(vector))
    return let(
        divide(vector, max_abs),
        lambda scaled: divide(scaled, F.sqrt(_dot(scaled, scaled))),
    )
