"""Definitions of the tables maintained by the ad streaming jobs."""

from dataclasses import replace

from shoptrail.operators.ad_totals import CITY_KEY, PROVINCE_DAY_KEY, TREND_KEY
from shoptrail.operators.bans import USER_KEY
from shoptrail.sinks.layout import TableLayout
from shoptrail.sinks.merging import (
    AddCounts,
    InsertIfAbsent,
    Upsert,
    ReplaceGroups,
    TableSpec,
)

CLICK_SCHEMA = "ts timestamp, province string, city string, userid bigint, adid bigint"

AD_BLACKLIST = TableSpec(
    "ad_blacklist",
    "userid bigint, banned_at timestamp",
    InsertIfAbsent("userid"),
    sorted_by="userid",
)
AD_USER_CLICK_COUNT = TableSpec(
    "ad_user_click_count",
    "date string, userid bigint, adid bigint, clickCount bigint",
    AddCounts(*USER_KEY),
    partition="date",
)
AD_STAT = TableSpec(
    "ad_stat",
    "date string, province string, city string, adid bigint, clickCount bigint",
    AddCounts(*CITY_KEY),
    partition="date",
)
AD_PROVINCE_TOP3 = TableSpec(
    "ad_province_top3",
    "date string, province string, adid bigint, clickCount bigint",
    ReplaceGroups(*PROVINCE_DAY_KEY),
    partition="date",
)
AD_CLICK_TREND = TableSpec(
    "ad_click_trend",
    "date string, hour string, minute string, adid bigint, clickCount bigint",
    AddCounts(*TREND_KEY),
    partition="date",
)
AD_LAST_HOUR = TableSpec(
    "ad_last_hour_trend", AD_CLICK_TREND.schema, Upsert(*TREND_KEY)
)

# Upsert variants for writers that emit running totals instead of increments.
AD_STAT_TOTALS = replace(AD_STAT, rule=Upsert(*CITY_KEY))
AD_CLICK_TREND_TOTALS = replace(AD_CLICK_TREND, rule=Upsert(*TREND_KEY))

ACCEPTED_CLICKS = TableLayout(
    "accepted_clicks", f"record_id bigint, arrived_at timestamp, {CLICK_SCHEMA}"
)
OUT_OF_ORDER_CLICKS = TableLayout("out_of_order_clicks", ACCEPTED_CLICKS.schema)
OPENING_COUNTS = TableLayout("opening_counts", AD_USER_CLICK_COUNT.schema)
AD_STAT_CHANGES = TableLayout(
    "ad_stat_changes",
    "date string, province string, city string, adid bigint, slot_start timestamp, added bigint, clickCount bigint",
)
REJECTED_RECORDS = TableLayout(
    "rejected_records",
    "record_id bigint, arrived_at timestamp, log_line string, reason string",
)
