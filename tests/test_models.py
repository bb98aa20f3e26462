"""Test that models beat simple baselines on held-out data, avoid leakage, and handle edge-case or empty input."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shoptrail.models import (
    anomalies,
    classifiers,
    clusters,
    forecast,
    next_page,
    recommendations,
)
from shoptrail.operators import skew
from shoptrail.operators.ad_log import parse_valid_clicks
from shoptrail.queries import learning
from shoptrail.queries.definitions import load_sql_queries
from shoptrail.sources.tables import FolderTables
from tests.builders import (
    action,
    make_df,
    record,
    collect_sorted_rows,
    table,
    typed_actions,
    write_input_tables,
)
from tests.plain_sql import fetch_rows
from tests.task_counts import measured

SECONDS_PER_DAY = 86400
EXAMPLES_SQL = """SELECT start_time >= DATE '2019-12-25' AS held_out, lag(page_id) OVER in_order AS previous_page, page_id,
        lead(page_id) OVER in_order AS next_page
    FROM actions JOIN whole_session USING (session_id)
    WINDOW in_order AS (PARTITION BY session_id ORDER BY action_time, page_id)
    QUALIFY previous_page IS NOT NULL AND next_page IS NOT NULL"""


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def compute_auc(labelled_scores) -> float:
    """Return ROC AUC: the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    negatives = np.sort([score for label, score in labelled_scores if not label])
    positives = [score for label, score in labelled_scores if label]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def fetch_clicked_products(data_dir, date_operator: str) -> dict[int, set[int]]:
    clicks_sql = f"""SELECT user_id, list(click_product_id) FROM actions
        WHERE user_id IS NOT NULL AND click_product_id IS NOT NULL AND date {date_operator} DATE '2019-12-25' GROUP BY ALL"""
    return {user: set(products) for user, products in fetch_rows(data_dir, clicks_sql)}


def test_propensity_model_scores_paying_sessions_higher(spark, large_dir):
    scored_rows = collect_sorted_rows(
        learning.purchase_propensity_model(spark, large_dir)
    )
    held_out_sql = """SELECT session_id, bool_or(is_payment) FROM actions
        GROUP BY ALL HAVING min(action_time) >= DATE '2019-12-25'"""
    assert [row[:2] for row in scored_rows] == sorted(
        fetch_rows(large_dir, held_out_sql)
    )
    assert all(0 <= score <= 1 for *_, score in scored_rows)
    assert compute_auc([row[1:] for row in scored_rows]) >= 0.6


def test_abuse_model_scores_banned_users_higher(spark, large_dir):
    scored_rows = collect_sorted_rows(learning.ad_abuse_model(spark, large_dir))
    users_sql = """SELECT userid, count(*), userid IN (SELECT userid FROM prior_blacklist), userid % 5 = 0
        FROM clicks GROUP BY userid"""
    assert [row[:4] for row in scored_rows] == sorted(fetch_rows(large_dir, users_sql))
    assert (
        compute_auc(
            [
                (banned, score)
                for _, _, banned, held_out, score in scored_rows
                if held_out
            ]
        )
        >= 0.8
    )


def test_held_out_labels_do_not_affect_scores(spark, odd_dir, tmp_path):
    clicks_df = FolderTables(spark, odd_dir).clicks()
    is_held_out = expr("userid % 5 = 0")
    scores = []
    for name, blacklist_filter in {
        "some": "userid % 7 = 0",
        "more": "userid % 7 = 0 OR userid % 5 = 0",
    }.items():
        scored_df = classifiers.score_click_abuse(
            clicks_df,
            clicks_df.where(blacklist_filter),
            is_held_out,
            str(tmp_path / name),
        )
        scores.append(collect_sorted_rows(scored_df, "userid", "score"))
    np.testing.assert_allclose(*scores, rtol=1e-9)


def test_next_page_accuracy_is_comparable_to_first_order_baseline(spark, large_dir):
    training_counts = defaultdict(Counter)
    held_out_counts = Counter()
    for is_held_out, previous, current, following in fetch_rows(
        large_dir, EXAMPLES_SQL
    ):
        if is_held_out:
            held_out_counts[previous, current, following] += 1
        else:
            training_counts[current][following] += 1
    most_common_next = {
        page: min(counts, key=lambda target: (-counts[target], target))
        for page, counts in training_counts.items()
    }
    baseline_hits = sum(
        cases
        for (_, current, following), cases in held_out_counts.items()
        if most_common_next.get(current) == following
    )
    assert (
        sum(
            hits
            for *_, hits in collect_sorted_rows(
                learning.next_page_model(spark, large_dir)
            )
        )
        >= 0.95 * baseline_hits
    )


def test_next_page_counts_every_held_out_case(spark, odd_dir):
    held_out_counts = Counter(
        case[1:] for case in fetch_rows(odd_dir, EXAMPLES_SQL) if case[0]
    )
    result = collect_sorted_rows(learning.next_page_model(spark, odd_dir))
    assert {row[:2]: row[2] for row in result} == Counter(
        case[:2] for case in held_out_counts.elements()
    )
    assert all(
        hits == held_out_counts[previous, current, predicted]
        for previous, current, _, predicted, hits in result
    )


def test_next_page_uses_frequent_contexts_and_backs_off_for_rare_or_unseen_ones(spark):
    cases = [(1, 2, 3, 900), (7, 2, 8, 300), (6, 2, 9, 1), (1, 4, 5, 10)]
    training_df = make_df(
        spark,
        "previous_page bigint, current_page bigint, next_page bigint, cases bigint",
        cases,
    )
    contexts_df = make_df(
        spark,
        "previous_page bigint, current_page bigint",
        [(0, 0), (0, 4), (6, 2), (7, 2)],
    )
    assert collect_sorted_rows(next_page.predict(training_df, contexts_df)) == [
        (0, 0, 3),
        (0, 4, 5),
        (6, 2, 3),
        (7, 2, 8),
    ]


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    training_clicks = fetch_clicked_products(large_dir, "<")
    held_out_clicks = fetch_clicked_products(large_dir, ">=")
    user_counts = Counter(
        product for products in training_clicks.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = [
        (user, product)
        for user, clicked in training_clicks.items()
        for product in [
            product
            for product in popular_products[: len(clicked) + 10]
            if product not in clicked
        ][:10]
    ]
    result = collect_sorted_rows(
        learning.product_recommendations(spark, large_dir), "user_id", "product_id"
    )
    hits = [
        sum(product in held_out_clicks.get(user, ()) for user, product in recs)
        for recs in (result, baseline)
    ]
    assert len(result) == len(baseline)
    assert hits[0] > hits[1]


def test_recommends_ten_unclicked_products_per_user_or_all_available(spark, odd_dir):
    training_clicks = fetch_clicked_products(odd_dir, "<")
    recs_by_user = defaultdict(list)
    for user, *rec in collect_sorted_rows(
        learning.product_recommendations(spark, odd_dir)
    ):
        recs_by_user[user].append(rec)
    assert set(recs_by_user) <= set(training_clicks)
    for user, clicked in training_clicks.items():
        candidates = set().union(*training_clicks.values()) - clicked
        ranks, products, scores = (
            zip(*recs_by_user[user], strict=True)
            if recs_by_user[user]
            else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(candidates.intersection(products)) == len(products)
        assert list(scores) == sorted(scores, reverse=True)


def test_forecast_beats_previous_day_baseline(spark, large_dir):
    hourly_clicks_sql = (
        "SELECT adid, hour(ts), count(*) FROM clicks WHERE {} GROUP BY ALL"
    )
    actual, previous_day = (
        Counter(
            {
                (ad, hour): clicks
                for ad, hour, clicks in fetch_rows(
                    large_dir, hourly_clicks_sql.format(predicate)
                )
            }
        )
        for predicate in (
            "date = '20191215'",
            "date = '20191214' AND arrived_at < '2019-12-15'",
        )
    )
    result = collect_sorted_rows(learning.ad_click_forecast(spark, large_dir))
    assert all(
        clicks == actual[ad, hour] and predicted >= 0
        for ad, hour, clicks, predicted in result
    )
    absolute_error = sum(abs(clicks - predicted) for _, _, clicks, predicted in result)
    assert absolute_error < sum(
        abs(clicks - previous_day[ad, hour]) for ad, hour, clicks, _ in result
    )


def test_forecast_ignores_clicks_arriving_after_cutoff(spark, odd_dir):
    clicks_df = FolderTables(spark, odd_dir).clicks()
    forecast_date = date(2019, 12, 12)
    before_cutoff_df = clicks_df.where(
        "arrived_at < TIMESTAMP '2019-12-12 00:00:00Z' AND date < '20191212'"
    )
    forecasts = [
        collect_sorted_rows(forecast.forecast_hourly_clicks(df, forecast_date))
        for df in (clicks_df, before_cutoff_df)
    ]
    assert len(forecasts[0]) == 24 * before_cutoff_df.select("adid").distinct().count()
    np.testing.assert_allclose(*forecasts)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_user_segments_have_low_within_cluster_variance(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    result = collect_sorted_rows(learning.user_segments(spark, data_dir))
    counts_sql = """SELECT user_id, count(DISTINCT session_id), count(*) FILTER (is_search), count(*) FILTER (is_click),
        count(*) FILTER (is_order), count(*) FILTER (is_payment) FROM actions WHERE user_id IS NOT NULL GROUP BY ALL"""
    assert [row[:6] for row in result] == sorted(fetch_rows(data_dir, counts_sql))

    features, segments = np.log1p([row[1:6] for row in result]), np.array(
        [row[6] for row in result]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()


def test_sessions_with_same_path_share_cluster_labeled_with_that_path(spark):
    paths = {"buy": (1, 2, 3, 4), "help": (9, 8, 7)}
    rows = [
        action(f"{name}-{index}", second, page)
        for name, path in paths.items()
        for index in range(20)
        for second, page in enumerate(path if index else path[:-1])
    ]
    result = collect_sorted_rows(
        clusters.cluster_journeys(typed_actions(spark, rows), clusters=2),
        "session_id",
        "typical_journey",
    )
    journey_counts = Counter(
        (session.split("-")[0], journey) for session, journey in result
    )
    assert journey_counts == {("buy", "1_2_3_4"): 20, ("help", "9_8_7"): 20}


def test_every_session_is_clustered_and_scored(spark, odd_dir):
    sessions = sorted(
        fetch_rows(odd_dir, "SELECT session_id, step_length FROM whole_session")
    )
    clustered_df = learning.session_journey_clusters(spark, odd_dir).where(
        "typical_journey IS NOT NULL"
    )
    scored_df = learning.session_anomaly_scores(spark, odd_dir).where(
        "score >= 0 AND NOT isnan(score)"
    )
    assert (
        collect_sorted_rows(clustered_df, "session_id", "actions")
        == collect_sorted_rows(scored_df, "session_id", "actions")
        == sessions
    )


def test_synthetic_scrapers_below_crawler_thresholds_score_in_top_percentile(
    spark, data_root
):
    scraper_rows = [action("reloader", 20 * step, 2) for step in range(250)]
    scraper_rows += [
        action("stuck search", 3 * step, step % 7, search_keyword="velko")
        for step in range(80)
    ]
    actions_df = (
        FolderTables(spark, f"{data_root}/sf0.01")
        .actions()
        .unionByName(typed_actions(spark, scraper_rows))
    )
    ranked_sessions = [
        session
        for _, session in collect_sorted_rows(
            anomalies.anomaly_scores(actions_df), "score", "session_id"
        )
    ]
    assert {"reloader", "stuck search"} <= set(
        ranked_sessions[-len(ranked_sessions) // 100 :]
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(5)
    clicks = {
        (rng.randrange(80), int(rng.paretovariate(0.4)) % 300) for _ in range(2500)
    }
    clicks |= {(99, product) for product in range(290)}
    category_by_product = {product: product % 23 or None for product in range(300)}
    clicked_by_user = defaultdict(set)
    audience_weights = defaultdict(lambda: Counter(["all"]))
    for user, product in clicks:
        clicked_by_user[user].add(product)
        audience_weights[user].update(filter(None, [category_by_product[product]]))
    user_counts = Counter(
        (audience, product)
        for user, product in clicks
        for audience in audience_weights[user]
    )
    audience_sizes = Counter(
        audience for user in clicked_by_user for audience in audience_weights[user]
    )

    def compute_score(user, product):
        prior = recommendations.AUDIENCE_PRIOR
        return max(
            weight * user_counts[audience, product] / (audience_sizes[audience] + prior)
            for audience, weight in audience_weights[user].items()
        )

    expected = []
    for user in sorted(clicked_by_user):
        top_products = sorted(
            (-compute_score(user, product), product)
            for product in set().union(*clicked_by_user.values())
            - clicked_by_user[user]
        )[:10]
        expected += [
            (user, rank, product, -negated_score)
            for rank, (negated_score, product) in enumerate(top_products, 1)
        ]
    rows = [
        action(
            user_id=user, click_product_id=n, click_category_id=category_by_product[n]
        )
        for user, n in clicks
    ]
    assert (
        collect_sorted_rows(recommendations.recommend(typed_actions(spark, rows)))
        == expected
    )


def test_recommendations_bound_shuffle_size_and_are_independent_of_spare_candidates_and_salting(
    spark, monkeypatch
):
    rng = Random(6)
    clicks = [
        (user, product) for user in range(30) for product in rng.sample(range(600), 200)
    ]
    rows = [
        action(user_id=user, click_product_id=n, click_category_id=n % 150)
        for user, n in clicks
    ]
    with measured(spark) as metrics:
        result = collect_sorted_rows(
            recommendations.recommend(typed_actions(spark, rows))
        )
    assert len(result) == 300
    assert sum(map(sum, metrics.shuffled_rows)) < 40 * len(clicks)

    monkeypatch.setattr(recommendations, "SPARE_LEADERS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    assert (
        collect_sorted_rows(recommendations.recommend(typed_actions(spark, rows)))
        == result
    )


def test_long_typical_journey_is_not_truncated(spark):
    rows = [
        action(str(session), page, page)
        for session in range(5)
        for page in range(1, 121)
    ]
    journeys_df = (
        clusters.cluster_journeys(typed_actions(spark, rows), clusters=2)
        .select("typical_journey")
        .distinct()
    )
    assert collect_sorted_rows(journeys_df) == [("_".join(map(str, range(1, 121))),)]


def test_click_older_than_one_week_affects_forecast(spark):
    recent_clicks = [
        record(-days_ago * SECONDS_PER_DAY + 3600 * hour)
        for days_ago in range(1, 8)
        for hour in (0, 0, 1)
    ]
    log_dfs = (
        table(spark, "ad_click_log", rows)
        for rows in (
            recent_clicks,
            [*recent_clicks, record(-30 * SECONDS_PER_DAY + 7200)],
        )
    )
    forecast_dfs = (
        forecast.forecast_hourly_clicks(parse_valid_clicks(log_df), date(2019, 12, 10))
        for log_df in log_dfs
    )
    without_old_click, with_old_click = (
        dict(collect_sorted_rows(df, "hour", "forecast")) for df in forecast_dfs
    )
    assert (
        without_old_click[10],
        without_old_click[11],
        without_old_click[12],
    ) == pytest.approx((2, 1, 0))
    assert with_old_click[12] > 0


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (learning.purchase_propensity_model, ("session_id", "score")),
        (learning.next_page_model, ("previous_page", "current_page", "predicted_page")),
        (learning.product_recommendations, ()),
    ],
)
def test_held_out_session_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, query, columns
):
    def build_session(user, start, last_page, product, has_payment):
        outcome_fields = {
            "click_product_id": product,
            "pay_product_ids": "1" if has_payment else None,
        }
        steps = enumerate([(1 + user % 2, {}), (3, {}), (last_page, outcome_fields)])
        return [
            action(f"{user}-{start}", start + n, page, user_id=user, **fields)
            for n, (page, fields) in steps
        ]

    training_rows = [
        row
        for user in range(30)
        for row in build_session(user, 0, 4, user % 5, user % 2)
    ]
    results = []
    for name, outcome in {"usual": (4, 1, False), "contrary": (9, 77, True)}.items():
        held_out_rows = [
            row
            for user in range(400)
            for row in build_session(user, 16 * SECONDS_PER_DAY, *outcome)
        ]
        predictions_df = query(
            spark,
            write_input_tables(
                tmp_path / name, user_visit_action=training_rows + held_out_rows
            ),
        )
        results.append(collect_sorted_rows(predictions_df, *columns))
    assert results[0] and results[0] == [pytest.approx(row) for row in results[1]]
