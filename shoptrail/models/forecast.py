"""Forecast each ad's clicks for every hour of a day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, datediff, expr, least, lit

from shoptrail.functions import clock
from shoptrail.operators.skew import lookup_join
from shoptrail.runtime import checkpoint

DAYS_PER_WEEK = 7
# Prior strength: at this many expected clicks, an ad's own hourly history and the site-wide profile get equal weight.
PRIOR_CLICKS = 20


def forecast_hourly_clicks(clicks: DataFrame, day: date) -> DataFrame:
    """Return (adid, hour, forecast) for ``day``, using clicks whose event and arrival times are both before it.

    Earlier days are weighted by `_compute_day_weights`. Hourly counts of low-volume ads are noisy, so they are
    shrunk towards the ad's daily baseline distributed over the site-wide hourly profile.
    """
    available_clicks = clicks.where(
        (clock.day("ts") < day) & (clock.day("arrived_at") < day)
    )
    age_days = datediff(lit(day), clock.day("ts"))
    history = checkpoint(
        available_clicks.groupBy(
            "adid", age_days.alias("age"), clock.hour("ts").alias("hour")
        ).count()
    )
    weighted = lookup_join(
        history, checkpoint(_compute_day_weights(history)), "age", "adid"
    )

    # At most 24 rows, so the unpartitioned window and the broadcast are safe.
    hourly_profile = _compute_baseline_clicks(weighted, ["hour"], "of_hour").selectExpr(
        "hour", "of_hour / sum(of_hour) OVER () AS share"
    )
    return (
        _compute_baseline_clicks(weighted, ["adid"], "of_ad")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .join(broadcast(hourly_profile), "hour", "left")
        .join(
            _compute_baseline_clicks(weighted, ["adid", "hour"], "own"),
            ["adid", "hour"],
            "left",
        )
        .selectExpr(
            "*",
            "of_ad * coalesce(share, 0) AS pooled",
            f"pooled / (pooled + {PRIOR_CLICKS}) AS trust",
        )
        .selectExpr(
            "adid",
            "hour",
            "trust * coalesce(own, 0) + (1 - trust) * pooled AS forecast",
        )
    )


def _compute_day_weights(history: DataFrame) -> DataFrame:
    """Return (age, weight) with weights summing to 1. Weights decay with age, counted in weeks for the same weekday.

    Days whose total deviates from the weighted median are down-weighted, limiting the effect of sales and outages.
    """
    daily_totals = history.groupBy("age").agg(expr("sum(count) AS total"))
    daily_totals = daily_totals.selectExpr(
        "*", f"if(age % {DAYS_PER_WEEK} = 0, {DAYS_PER_WEEK}, 1) / age AS recency"
    )
    median_total = daily_totals.selectExpr(
        "percentile(total, 0.5, bigint(ceil(recency * 1e6)))"
    ).scalar()
    similarity = least(col("total") / median_total, median_total / col("total"))
    raw_weights = checkpoint(
        daily_totals.select("age", (col("recency") * similarity**2).alias("weight"))
    )
    return raw_weights.withColumn(
        "weight", col("weight") / raw_weights.selectExpr("sum(weight)").scalar()
    )


def _compute_baseline_clicks(
    weighted: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Estimate baseline daily clicks per key. Averaging square roots keeps a single spike from dominating."""
    daily = weighted.groupBy(*keys, "age", "weight").agg(expr("sum(count) AS clicks"))
    return daily.groupBy(*keys).agg(
        expr(f"pow(sum(weight * sqrt(clicks)), 2) AS {output_col}")
    )


def compare_with_actual(clicks: DataFrame, day: date) -> DataFrame:
    """Join `forecast_hourly_clicks` with the ``actual`` clicks per hour, including late arrivals."""
    actual = (
        clicks.where(clock.day("ts") == day)
        .groupBy("adid", clock.hour("ts").alias("hour"))
        .count()
    )
    comparison = forecast_hourly_clicks(clicks, day).join(
        actual, ["adid", "hour"], "left"
    )
    return comparison.selectExpr(
        "adid", "hour", "coalesce(count, 0) AS actual", "forecast"
    )
