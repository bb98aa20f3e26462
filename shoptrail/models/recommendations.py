"""Recommend products that a user has not clicked, based on their popularity with similar users.

Each category has an audience of the users who clicked in it, and a global audience contains all users. A product's
popularity in an audience is the share of members who clicked it. Its score for a user is its maximum popularity
across that user's audiences, each weighted by the user's interest in the audience.

All members of an audience rank its products in the same order, so only the first few unseen products can reach a
user's top N. Candidates therefore come from a short list of each audience's top products. Users with too few unseen
products on that list, such as crawlers, are scored against all of the audience's products, so the result is exact.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, explode_outer, expr

from shoptrail.operators.skew import (
    find_hot_keys,
    lookup_join,
    add_salt,
    salted_join,
    top_n_per_group,
)
from shoptrail.runtime import (
    get_shuffle_partitions,
    small_tasks,
    compute_task_count,
    materialize_to_parquet,
)

# Pseudo-count added to each audience's size to discount scores from small audiences.
AUDIENCE_PRIOR = 10
# Sentinel id for the audience of all users. No normalised action has this category id.
GLOBAL_AUDIENCE_ID = -1
# Extra top products kept per audience beyond the requested size. Affects performance only, never the result.
SPARE_LEADERS = 250
PAIRS_PER_TASK = 2_000_000


def recommend(actions: DataFrame, size: int = 10) -> DataFrame:
    """Return (user_id, rn, product_id, score) for up to ``size`` top unseen products per user with product clicks.

    A user's interest in a category is the number of distinct products they clicked in it, and their interest in the
    global audience is 1. Ties are broken by the smaller product id.
    """
    spark = actions.sparkSession
    max_rank = size + SPARE_LEADERS
    clicks = actions.where(
        "user_id IS NOT NULL AND click_product_id IS NOT NULL"
    ).selectExpr(
        "user_id", "click_product_id AS product_id", "click_category_id AS audience"
    )
    with small_tasks(spark):
        clicks = materialize_to_parquet(clicks.distinct(), "clicks")
        user_products = materialize_to_parquet(
            clicks.select("user_id", "product_id").distinct(), "clicked"
        )
        users = materialize_to_parquet(
            _compute_user_interests(clicks, user_products), "interests"
        )
        totals = users.selectExpr(
            "sum(size(interests))", "sum(size(interests) * products)"
        ).first()
        num_memberships, num_pairs = (total or 0 for total in totals)
        clicker_counts = _count_audience_clickers(
            user_products, users, _num_partitions(spark, num_pairs)
        )
        audiences = materialize_to_parquet(
            _rank_audience_products(clicker_counts, users, max_rank), "audiences"
        )
        users = materialize_to_parquet(
            _with_seen_top_products(users, user_products, audiences), "interests"
        )
        heavy_user_candidates = _select_unseen_candidates(
            users.where(f"size(seen) > {SPARE_LEADERS}"), audiences, size
        )
        fallback_users = heavy_user_candidates.where(
            f"size(new) < {size} AND size(leaders) = {max_rank}"
        )
        fallback_users = materialize_to_parquet(
            fallback_users.select("user_id", "audience", "interest", "weight"),
            "wanting",
        )

    # Repartition by user before exploding the candidates, and reduce them to the top N before the next shuffle.
    partitioned_users = users.repartition(
        _num_partitions(spark, num_memberships * size), "user_id"
    )
    top_candidates = (
        _select_unseen_candidates(partitioned_users, audiences, size)
        .withColumn("product_id", explode_outer("new"))
        .where("product_id IS NOT NULL")
        .withColumn(
            "fans",
            expr("element_at(leader_fans, int(array_position(leaders, product_id)))"),
        )
    )
    fallback_scores = _score_candidates(
        lookup_join(clicker_counts, fallback_users, "audience", "product_id")
    ).join(user_products, user_products.columns, "left_anti")
    combined = _select_top_recommendations(
        _score_candidates(top_candidates), size
    ).union(_select_top_recommendations(fallback_scores, size))
    return _select_top_recommendations(
        combined.groupBy("user_id", "product_id").agg(expr("max(score) AS score")), size
    )


def _num_partitions(spark: SparkSession, num_pairs: int) -> int:
    return max(
        get_shuffle_partitions(spark),
        compute_task_count(spark, num_pairs, PAIRS_PER_TASK),
    )


def _compute_user_interests(clicks: DataFrame, user_products: DataFrame) -> DataFrame:
    """Return each user's number of clicked ``products`` and their ``interests`` as an array of (audience, interest)."""
    category_interests = (
        clicks.where("audience IS NOT NULL")
        .groupBy("user_id", "audience")
        .agg(expr("count(*) AS interest"))
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(audience, interest))) AS interests"))
    )
    global_interest = (
        f"array(struct({GLOBAL_AUDIENCE_ID}L AS audience, 1L AS interest))"
    )
    users = (
        user_products.groupBy("user_id")
        .agg(expr("count(*) AS products"))
        .join(category_interests, "user_id", "left")
    )
    return users.withColumn(
        "interests",
        expr(f"coalesce(concat({global_interest}, interests), {global_interest})"),
    )


def _count_audience_clickers(
    user_products: DataFrame, users: DataFrame, num_partitions: int
) -> DataFrame:
    """Return (product_id, audience, fans), where ``fans`` is the number of members who clicked the product.

    Clicks are shuffled by product with the user's audiences as one array, then exploded and counted per partition.
    Only hot products, which are salted across several partitions, need a second aggregation.
    """
    user_audiences = users.selectExpr("user_id", "interests.audience AS audiences")
    audience_clicks = salted_join(
        user_products,
        user_audiences,
        "user_id",
        find_hot_keys(users, "user_id", "products"),
        "product_id",
    )
    hot_products = materialize_to_parquet(
        find_hot_keys(
            user_products.groupBy("product_id").count(), "product_id", "count"
        ),
        "hot-products",
    )
    counts = (
        add_salt(audience_clicks, hot_products, "product_id", "user_id")
        .repartition(num_partitions, "product_id", "salt")
        .selectExpr("product_id", "salt", "explode(audiences) AS audience")
        .groupBy("product_id", "salt", "audience")
        .agg(expr("count(*) AS fans"))
    )
    counts = materialize_to_parquet(counts.drop("salt"), "fans")
    partial_counts = counts.join(broadcast(hot_products), "product_id", "left_semi")
    merged_counts = materialize_to_parquet(
        partial_counts.groupBy("product_id", "audience").agg(expr("sum(fans) AS fans")),
        "fans",
    )
    return counts.join(broadcast(hot_products), "product_id", "left_anti").unionByName(
        merged_counts
    )


def _rank_audience_products(
    clicker_counts: DataFrame, users: DataFrame, max_rank: int
) -> DataFrame:
    """Return each audience's top ``max_rank`` products as ``leaders``, their ``leader_fans``, and its ``weight``."""
    # Use a histogram to find the minimum count among the top products, which keeps the long tail out of the sort.
    thresholds = (
        clicker_counts.groupBy("audience", "fans")
        .agg(expr("count(*) AS tied"))
        .selectExpr(
            "*",
            "sum(tied) OVER (PARTITION BY audience ORDER BY fans DESC) - tied AS ahead",
        )
        .where(f"ahead < {max_rank}")
        .groupBy("audience")
        .agg(expr("min(fans) AS fewest"))
    )
    candidates = lookup_join(
        clicker_counts,
        materialize_to_parquet(thresholds, "floors"),
        "audience",
        "product_id",
    ).where("fans >= fewest")
    memberships = users.selectExpr("explode(interests.audience) AS audience")
    return (
        top_n_per_group(
            candidates, ["audience"], [desc("fans"), "product_id"], max_rank
        )
        .groupBy("audience")
        .agg(expr("sort_array(collect_list(struct(rn, product_id, fans))) AS places"))
        .join(
            memberships.groupBy("audience").agg(
                expr(f"count(*) + {AUDIENCE_PRIOR} AS weight")
            ),
            "audience",
        )
        .selectExpr(
            "audience",
            "weight",
            "places.product_id AS leaders",
            "places.fans AS leader_fans",
        )
    )


def _with_seen_top_products(
    users: DataFrame, user_products: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Add ``seen``, the products a user clicked that are among the top products of any audience."""
    top_products = materialize_to_parquet(
        audiences.selectExpr("explode(leaders) AS product_id").distinct(), "leaders"
    )
    seen = lookup_join(
        user_products, top_products, "product_id", "user_id", "left_semi"
    )
    seen_by_user = seen.groupBy("user_id").agg(expr("collect_list(product_id) AS seen"))
    return users.join(seen_by_user, "user_id", "left").withColumn(
        "seen", expr("coalesce(seen, array())")
    )


def _select_unseen_candidates(
    users: DataFrame, audiences: DataFrame, size: int
) -> DataFrame:
    """Return one row per audience membership, with the top ``size`` products the user has not clicked as ``new``."""
    memberships = users.selectExpr("user_id", "seen", "inline(interests)")
    joined = lookup_join(
        memberships, audiences, "audience", "user_id", entries=size + SPARE_LEADERS
    )
    unseen_expr = f"array_except(slice(leaders, 1, size(seen) + {size}), seen)"
    return joined.withColumn("new", expr(f"slice({unseen_expr}, 1, {size})"))


def _score_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("user_id", "product_id").agg(
        expr("max(interest * fans / weight) AS score")
    )


def _select_top_recommendations(scores: DataFrame, size: int) -> DataFrame:
    ranked = top_n_per_group(scores, ["user_id"], [desc("score"), "product_id"], size)
    return ranked.select("user_id", "rn", "product_id", "score")
