"""Test parsing of actions, ad log lines and requests. The malformed values are synthetic."""

from datetime import UTC, date, datetime

import pytest

from shoptrail.operators.actions import rejected_actions
from shoptrail.operators.ad_log import (
    validate_records,
    rejected_records,
    parse_valid_clicks,
    with_time_keys,
)
from shoptrail.operators.areas import select_product_sellers
from shoptrail.queries.defaults import NARROW_COHORT
from shoptrail.request import Cohort, InvalidRequestError, ReportRequest, parse_request
from shoptrail.sources.streams import parse_kafka_messages
from tests.builders import (
    BASE_TIME,
    action,
    make_df,
    record,
    collect_sorted_rows,
    table,
    typed_actions,
)


def test_unpadded_hour_parses_as_utc_even_in_local_dst_gap(spark):
    actions_df = typed_actions(
        spark, [action(date="2019-03-11", action_time="2019-03-10 2:05:09")]
    )
    assert collect_sorted_rows(actions_df, "date", "action_time") == [
        (date(2019, 3, 11), datetime(2019, 3, 10, 2, 5, 9, tzinfo=UTC))
    ]


def test_missing_values_become_null_and_lists_drop_invalid_ids(spark):
    raw_row = action(
        user_id=-1,
        search_keyword="",
        click_product_id=-2,
        order_product_ids=" 007,,x,7,1 2,\t3,4\n",
    )
    columns = (
        "user_id",
        "search_keyword",
        "click_product_id",
        "order_product_ids",
        "pay_product_ids",
    )
    assert collect_sorted_rows(typed_actions(spark, [raw_row]), *columns) == [
        (None, None, -2, [7, 7], [])
    ]


def test_rejected_action_reports_first_failed_check(spark):
    rows = [
        action("", page=1, date="never"),
        action(page=2, date="2019-11-31", action_time=None),
        action(page=3, date="2019-12"),
        action(page=4, action_time="2019-12-10T10:00:00"),
        action(page=5),
    ]
    rejected_df = rejected_actions(table(spark, "user_visit_action", rows))
    expected_reasons = [
        (1, "missing_session"),
        (2, "bad_date"),
        (3, "bad_date"),
        (4, "bad_time"),
    ]
    assert collect_sorted_rows(rejected_df, "page_id", "reason") == expected_reasons
    assert collect_sorted_rows(typed_actions(spark, rows), "page_id") == [(5,)]


def test_every_ad_record_is_parsed_as_click_or_rejected(spark):
    expected_reasons = {
        "": "empty",
        "1 p c 1": "field_count",
        "99999999999999999 p c 1 1": "bad_time",
        "1 p  1 1": "empty_place",
        "1 p c ١ x": "bad_user",
        "1 p c 1 1\r": "bad_ad",
    }
    valid_line = "9999999999999 07 c 999999999999999999 007"
    records_df = table(
        spark,
        "ad_click_log",
        [{**record(), "log_line": line} for line in [*expected_reasons, valid_line]],
    )
    assert (
        dict(collect_sorted_rows(rejected_records(records_df), "log_line", "reason"))
        == expected_reasons
    )
    assert dict(
        collect_sorted_rows(validate_records(records_df), "log_line", "reason")
    ) == {**expected_reasons, None: None}
    click_rows = collect_sorted_rows(
        with_time_keys(parse_valid_clicks(records_df)),
        "province",
        "userid",
        "adid",
        "date_hour",
        "minute_key",
    )
    assert click_rows == [("07", 10**18 - 1, 7, "2286-11-20_17", "228611201746")]


def test_kafka_messages_parse_to_records_with_unique_ids(spark):
    messages = [(0, 5, BASE_TIME, "1 省 c 1 1".encode()), (1, 5, BASE_TIME, None)]
    records_df = parse_kafka_messages(
        make_df(
            spark,
            "partition int, offset bigint, timestamp timestamp, value binary",
            messages,
        )
    )
    assert collect_sorted_rows(records_df) == [
        (5, BASE_TIME, "1 省 c 1 1"),
        (2**48 + 5, BASE_TIME, None),
    ]


def test_seller_type_reads_only_top_level_key_of_valid_json(spark):
    expected_sellers = {
        '{"product_status": 0}': "Self",
        '{"product_status":\n"0"}': "Self",
        '{"origin": {"product_status": 0}, "product_status": 2}': "Third Party",
        '{"Product_Status": 0}': None,
        '{"product_status": 0, "brand": ': None,
        '{"product_status": null}': None,
    }
    products_df = table(
        spark,
        "product_info",
        [{"product_name": text, "extend_info": text} for text in expected_sellers],
    )
    assert (
        dict(
            collect_sorted_rows(
                select_product_sellers(products_df), "product_name", "product_status"
            )
        )
        == expected_sellers
    )


def test_parse_request_accepts_unquoted_keys(spark):
    params = '{startDate: "2019-12-01", endDate: "2019-12-31", startAge: 0, endAge: "50", sex: "", cities: null}'
    assert parse_request(spark, params) == ReportRequest(
        date(2019, 12, 1), date(2019, 12, 31), Cohort(0, 50)
    )


def test_request_round_trips_through_json(spark):
    request = ReportRequest(
        date(2019, 12, 1), date(2019, 12, 1), NARROW_COHORT, (1, 2, 1)
    )
    assert parse_request(spark, request.to_json()) == request


@pytest.mark.parametrize(
    ("params", "fault"),
    [
        (None, "bad_json"),
        ('{"startDate": "2019-12-01"', "bad_json"),
        ('{"startDate": "2019-12-01"}', "bad_dates"),
        ('{"startDate": "2019-12-02", "endDate": "2019-12-01"}', "bad_dates"),
        (
            '{"startDate": "2019-12-01", "endDate": "2019-12-02", "endAge": -1}',
            "bad_age",
        ),
        (
            '{"startDate": "2019-12-01", "endDate": "2019-12-02", "targetPageFlow": "1, 2"}',
            "bad_ids",
        ),
    ],
)
def test_parse_request_rejects_invalid_requests(spark, params, fault):
    with pytest.raises(InvalidRequestError, match=fault):
        parse_request(spark, params)
