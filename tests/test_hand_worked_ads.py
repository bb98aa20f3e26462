"""Test ad log queries against hand-computed values, with rows on both sides of each boundary."""

from shoptrail.queries import ads, merges, streams
from tests.builders import BASE_TIME, action, record

SECONDS_PER_DAY = 86400


def clicks(count, *args, **kwargs):
    return [record(*args, **kwargs) for _ in range(count)]


def prior(user_id, ad_id, click_count, date="20191210"):
    return {"date": date, "userid": user_id, "adid": ad_id, "clickcount": click_count}


def test_ban_requires_exceeding_threshold_and_applies_from_next_slot(answer):
    click_log = [
        *clicks(5, 0),
        record(5),
        record(9.999),
        record(10, ad=2),
        *clicks(5, 0, 2),
        record(0, 3),
        record(0, 4),
    ]
    initial_state = {
        "prior_blacklist": [{"userid": 3}],
        "prior_user_click_count": [prior(4, 1, 100), prior(2, 2, 500)],
    }
    assert answer(
        ads.ad_ban_threshold_sweep, ad_click_log=click_log, **initial_state
    ) == [
        (5, 2, 13, 2),
        *((threshold, 1, 14, 1) for threshold in (10, 25, 50, 100)),
        (200, 0, 14, 1),
    ]


def test_payment_attribution_uses_one_hour_window_and_breaks_ties_by_lowest_ad_id(
    answer,
):
    click_log = [
        record(-3600, 1, 1),
        record(-3600.001, 2, 2),
        record(0.001, 2, 2),
        record(0, 3, 4),
        record(0, 3, 3),
    ]
    payments = [action(user_id=user, pay_category_ids="1") for user in (1, 2, 3, 3)]
    assert answer(
        ads.ad_payment_attribution, ad_click_log=click_log, user_visit_action=payments
    ) == [
        (1, 1, 1, 1, 1.0),
        (2, 2, 0, 0, 0.0),
        (3, 1, 2, 1, 2.0),
        (4, 1, 0, 0, 0.0),
    ]


def test_restatement_retracts_all_accepted_clicks_from_banned_users(answer):
    click_log = [
        record(0, 1, 2),
        *clicks(101, 5, 1),
        record(10, 1, 3),
        *clicks(100, 5, 2),
    ]
    assert [
        row[3:] for row in answer(merges.ad_stat_restated, ad_click_log=click_log)
    ] == [(1, 201, 101, 100), (2, 1, 1, 0)]


def test_order_matches_from_0_to_30_minutes_after_click(answer):
    click_log = [
        record(offset, ad=ad) for ad, offset in enumerate((-1800.001, -1800, 0, 0.001))
    ] + [record(0, 2)]
    orders = [
        action(order_product_ids="1"),
        action(page=2, order_category_ids="1"),
        action("browsing"),
    ]
    result = answer(
        streams.stream_ad_order_matches,
        ad_click_log=click_log,
        user_visit_action=orders,
    )
    assert [row[1:] for row in result] == [
        ("s", BASE_TIME, 1, 1, 1_800_000),
        ("s", BASE_TIME, 1, 2, 0),
    ]


def test_count_lookup_matches_full_key_and_flags_only_totals_above_100(answer):
    large_user_id = 2**59 + 1
    prior_counts = [
        prior(1, 1, 99),
        prior(large_user_id, 1, 99),
        prior(2, 2, 500),
        prior(2, 1, 500, "20191209"),
    ]
    prior_counts += [prior(3, 1, 2**63 - 1)]
    click_log = [record(0, 1), *clicks(2, 0, large_user_id), record(0, 2), record(0, 3)]
    result = answer(
        merges.database_count_lookup,
        ad_click_log=click_log,
        prior_user_click_count=prior_counts,
    )
    assert [row[1:] for row in result] == [
        (1, 1, True, 99, 1, False),
        (2, 1, False, 0, 1, False),
        (3, 1, True, 2**63 - 1, 1, True),
        (large_user_id, 1, True, 99, 2, True),
    ]
