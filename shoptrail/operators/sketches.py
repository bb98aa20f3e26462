"""Approximate aggregations using fixed-size sketches, for metrics whose exact value requires shuffling every id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    theta_sketch_agg,
)

from shoptrail.functions import clock

# Sketches of 2^14 entries have a standard error of about 0.8%.
PRECISION_BITS = 14
QUANTILE_ACCURACY = 10_000
SKETCH_MERGE_TASKS = 64


def daily_visitor_sketches(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the action count and HyperLogLog sketches of users and sessions per area and date."""
    return (
        actions.join(cities, "city_id")
        .groupBy("area", "date")
        .agg(
            expr("count(*) AS actions"),
            hll_sketch_agg("user_id", PRECISION_BITS).alias("users"),
            hll_sketch_agg("session_id", PRECISION_BITS).alias("sessions"),
        )
    )


def roll_up_visitors(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `daily_visitor_sketches` into daily, weekly and overall user and session estimates per area."""
    periods_expr = "stack(3, 'day', string(date), 'week', string(trunc(date, 'week')), 'all', 'all') AS (grain, period)"
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("area", "grain", "period")
        .agg(
            expr("sum(actions) AS actions"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in ("users", "sessions")
            ),
        )
    )


def ad_reach(clicks: DataFrame) -> DataFrame:
    """Count clicks and estimate daily and cumulative distinct users per ad and event date."""
    daily_sketches = clicks.groupBy("adid", "date").agg(
        expr("count(*) AS clicks"),
        hll_sketch_agg("userid", PRECISION_BITS).alias("clickers"),
    )
    return daily_sketches.selectExpr(
        "adid",
        "date",
        "clicks",
        "hll_sketch_estimate(clickers) AS day_reach",
        "hll_sketch_estimate(hll_union_agg(clickers) OVER (PARTITION BY adid ORDER BY date)) AS total_reach",
    )


def audience_overlap(clicks: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the ``top_n`` most clicked ads.

    Theta sketches support intersection, so only the top ads' sketches are compared, never individual users.
    """
    audiences = clicks.groupBy("adid").agg(
        expr("count(*) AS clicks"),
        theta_sketch_agg("userid", PRECISION_BITS).alias("clickers"),
    )
    top_ads = audiences.orderBy(desc("clicks"), "adid").limit(top_n)
    ad_pairs = (
        top_ads.selectExpr("collect_list(struct(adid, clickers)) AS ads")
        .selectExpr("ads", "explode(ads) AS a")
        .selectExpr("a", "explode(filter(ads, ad -> ad.adid > a.adid)) AS b")
    )
    return ad_pairs.selectExpr(
        "a.adid AS adid_a",
        "b.adid AS adid_b",
        f"theta_sketch_estimate(theta_union(a.clickers, b.clickers, {PRECISION_BITS})) AS either_users",
        "least(theta_sketch_estimate(theta_intersection(a.clickers, b.clickers)), either_users) AS both_users",
    )


def session_quantiles(
    summaries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of visit length and step length by session start date."""
    quantiles = [percentile / 100 for percentile in percentiles]
    measures = ["visit_length", "step_length"]
    daily_stats = summaries.groupBy(clock.day("start_time").alias("day")).agg(
        expr("count(*) AS sessions"),
        *(
            percentile_approx(measure, quantiles, QUANTILE_ACCURACY).alias(measure)
            for measure in measures
        ),
    )
    return (
        daily_stats.unpivot(["day", "sessions"], measures, "measure", "estimate")
        .withColumn("percentile", lit(list(percentiles)))
        .selectExpr(
            "day", "measure", "sessions", "inline(arrays_zip(percentile, estimate))"
        )
        .select("day", "measure", "percentile", "sessions", "estimate")
    )


def frequent_products(actions: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find products with at least ``1 / inverse_support`` of all clicks, using a frequent-items sketch.

    The sketch never undercounts and overcounts by less than half the threshold, so there are no false
    negatives and no product below half the threshold is returned. Sketch size is independent of catalog size.
    """
    max_items_tracked = 8 * inverse_support
    clicks = actions.where("click_product_id IS NOT NULL")
    # Two-level aggregation: several tasks each merge a subset of the map-side sketches before the final merge.
    partial_sketches = (
        clicks.selectExpr(
            "click_product_id",
            f"pmod(spark_partition_id(), {SKETCH_MERGE_TASKS}) AS merger",
        )
        .groupBy("merger")
        .agg(
            expr("count(*) AS clicks"),
            expr(
                f"approx_top_k_accumulate(click_product_id, {max_items_tracked}) AS sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows, because Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr("sum(clicks) AS total_clicks"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (product_id, clicks)",
        "total_clicks",
    )
    return estimates.where(f"clicks * {inverse_support} >= total_clicks")
