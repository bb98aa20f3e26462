"""Ad click aggregations: daily totals per city, top ads per province, and the per-minute trend."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shoptrail.functions import clock
from shoptrail.operators.ad_log import with_time_keys
from shoptrail.operators.skew import top_n_per_group

CITY_KEY = ("date", "province", "city", "adid")
PROVINCE_DAY_KEY = ("date", "province")
TREND_KEY = ("date", "hour", "minute", "adid")
TOP_ADS = 3
TREND_MINUTES = 60


def city_totals(clicks: DataFrame) -> DataFrame:
    """Return the ``clickCount`` per event day, province, city and ad."""
    return clicks.groupBy(*CITY_KEY).agg(expr("count(*) AS clickCount"))


def province_leaders(totals: DataFrame, size: int = TOP_ADS) -> DataFrame:
    """Return the most clicked ads per day and province from `city_totals`, breaking ties by the smaller ad id."""
    province_totals = totals.groupBy(*PROVINCE_DAY_KEY, "adid").agg(
        expr("sum(clickCount) AS clickCount")
    )
    return top_n_per_group(
        province_totals, PROVINCE_DAY_KEY, [desc("clickCount"), "adid"], size
    ).drop("rn")


def count_clicks_by_minute(clicks: DataFrame) -> DataFrame:
    """Return the ``clickCount`` per ad and event minute, keyed by ``minute_start``."""
    minute_start = clock.period_start("ts", clock.MINUTE).alias("minute_start")
    return clicks.groupBy("adid", minute_start).agg(expr("count(*) AS clickCount"))


def minute_trend(clicks: DataFrame) -> DataFrame:
    """Return the ``clickCount`` per ad and event minute, keyed by separate date, hour and minute columns."""
    return (
        with_time_keys(clicks).groupBy(*TREND_KEY).agg(expr("count(*) AS clickCount"))
    )


def recent_minute_keys(now: int, minutes: int = TREND_MINUTES) -> list[str]:
    """Return yyyyMMddHHmm keys for the latest minutes, ending with the minute containing ``now`` (epoch seconds)."""
    timestamps = range(now - (minutes - 1) * clock.MINUTE, now + 1, clock.MINUTE)
    return [datetime.fromtimestamp(ts, UTC).strftime("%Y%m%d%H%M") for ts in timestamps]


def filter_recent_trend(
    trend: DataFrame, now: int, minutes: int = TREND_MINUTES
) -> DataFrame:
    """Filter `minute_trend` rows to the minutes in `recent_minute_keys`, keeping each minute's full count."""
    minute_keys = recent_minute_keys(now, minutes)
    return trend.where(
        f"concat(date, hour, minute) BETWEEN '{minute_keys[0]}' AND '{minute_keys[-1]}'"
    )
