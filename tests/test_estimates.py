"""Tests that sketch estimates stay within their documented error bounds of the exact results."""

from collections import Counter
from itertools import combinations

import pytest

from shoptrail.operators import sketches
from shoptrail.queries import estimates
from tests.builders import collect_sorted_rows
from tests.plain_sql import fetch_rows


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


def assert_estimates_close(approx_rows, exact_rows):
    exact_rows = sorted(exact_rows)
    assert [row[:-2] for row in approx_rows] == [row[:-2] for row in exact_rows]
    errors = [
        (abs(approx[i] - exact[i]), exact[i])
        for approx, exact in zip(approx_rows, exact_rows, strict=True)
        for i in (-2, -1)
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_visitors_by_day_week_and_overall(spark, data_dir):
    exact_sql = """SELECT area, grain, period, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([date::VARCHAR, date_trunc('week', date)::DATE::VARCHAR, 'all']) AS period
            FROM actions JOIN city_info USING (city_id)
        ) GROUP BY ALL"""
    assert_estimates_close(
        collect_sorted_rows(estimates.approx_visitors_rollup(spark, data_dir)),
        fetch_rows(data_dir, exact_sql),
    )


def test_daily_and_cumulative_reach(spark, data_dir):
    exact_sql = """SELECT adid, date, count(*), count(DISTINCT userid),
            sum(count(DISTINCT userid) FILTER (date = first_date)) OVER (PARTITION BY adid ORDER BY date)::BIGINT
        FROM (SELECT *, min(date) OVER (PARTITION BY adid, userid) AS first_date FROM clicks) GROUP BY adid, date"""
    assert_estimates_close(
        collect_sorted_rows(estimates.approx_ad_reach(spark, data_dir)),
        fetch_rows(data_dir, exact_sql),
    )


def test_audience_overlap_of_top_ads(spark, data_dir):
    top_ads_sql = "SELECT adid, list(userid) FROM clicks GROUP BY adid ORDER BY count(*) DESC, adid LIMIT 20"
    audiences = {ad: set(users) for ad, users in fetch_rows(data_dir, top_ads_sql)}
    approx_rows = collect_sorted_rows(
        estimates.approx_ad_audience_overlap(spark, data_dir)
    )
    assert [row[:2] for row in approx_rows] == list(combinations(sorted(audiences), 2))
    for ad_a, ad_b, approx_union, approx_intersection in approx_rows:
        exact_union = len(audiences[ad_a] | audiences[ad_b])
        exact_intersection = len(audiences[ad_a] & audiences[ad_b])
        assert max(
            abs(approx_union - exact_union),
            abs(approx_intersection - exact_intersection),
        ) <= max(0.08 * exact_union, 3)
        assert 0 <= approx_intersection <= approx_union


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    lengths_sql = """SELECT start_time::DATE, name, list(value ORDER BY value)
        FROM (UNPIVOT whole_session ON visit_length, step_length) GROUP BY ALL"""
    exact_values = {
        (day, measure): values
        for day, measure, values in fetch_rows(data_dir, lengths_sql)
    }
    approx_rows = collect_sorted_rows(
        estimates.approx_session_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in approx_rows] == [
        (*key, percentile)
        for key in sorted(exact_values)
        for percentile in (50, 90, 99)
    ]
    for day, measure, percentile, session_count, estimate in approx_rows:
        assert session_count == len(exact_values[day, measure])
        ranks = [
            rank
            for rank, value in enumerate(exact_values[day, measure], 1)
            if value == estimate
        ]
        assert any(
            abs(rank - session_count * percentile / 100) <= 0.005 * session_count + 1
            for rank in ranks
        )


def assert_heavy_hitters(approx_rows, exact_counts: Counter, one_in: int):
    total = exact_counts.total()
    approx_counts = {product: clicks for product, clicks, _ in approx_rows}
    assert {row[2] for row in approx_rows} == {total}
    assert {
        product for product, clicks in exact_counts.items() if clicks * one_in >= total
    } <= set(approx_counts)
    for product, clicks in approx_counts.items():
        assert (
            abs(clicks - exact_counts[product])
            <= total / (2 * one_in)
            <= exact_counts[product]
        )


def test_frequent_products(spark, data_dir):
    counts_sql = "SELECT click_product_id, count(*) FROM actions WHERE click_product_id IS NOT NULL GROUP BY ALL"
    approx_rows = collect_sorted_rows(
        estimates.approx_frequent_products(spark, data_dir)
    )
    assert_heavy_hitters(
        approx_rows, Counter(dict(fetch_rows(data_dir, counts_sql))), one_in=1000
    )


@pytest.mark.parametrize("partitions", [1, 100])
@pytest.mark.parametrize(
    "place", ["id", "id * 7919 % 1000000"], ids=["heavy first", "scattered"]
)
def test_frequent_products_when_cardinality_far_exceeds_sketch_size(
    spark, place, partitions
):
    # Ten products each have exactly 0.1% of the clicks, ten have just under half that, and the rest have one click.
    product_expr = "CASE WHEN n < 10000 THEN n % 10 WHEN n < 14990 THEN 10 + n % 10 ELSE n END AS click_product_id"
    clicks_df = (
        spark.range(0, 1_000_000, 1, partitions)
        .selectExpr(f"{place} AS n")
        .selectExpr(product_expr)
    )
    exact_counts = Counter(clicks_df.toArrow()[0].to_pylist())
    assert_heavy_hitters(
        collect_sorted_rows(sketches.frequent_products(clicks_df)),
        exact_counts,
        one_in=1000,
    )
