"""Schemas and keys of the batch jobs' output tables."""

from shoptrail.operators.sessions import BUCKET_COLUMNS
from shoptrail.schemas import INPUT_SCHEMAS
from shoptrail.sinks.results import ResultSpec

_CATEGORY_COUNTS_DDL = (
    "categoryid bigint, clickCount bigint, orderCount bigint, payCount bigint"
)
_RAW_ACTION_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}"
    for field in INPUT_SCHEMAS["user_visit_action"]
)

SESSION_STAT_RATIO = ResultSpec(
    "session_stat_ratio",
    "taskid string, session_count bigint, "
    + ", ".join(f"{name}_ratio double" for name in BUCKET_COLUMNS),
)
SESSION_RANDOM_EXTRACT = ResultSpec(
    "session_random_extract",
    "taskid string, date_hour string, draw int, sessionid string, startTime string,"
    " searchKeywords string, clickCategoryIds string",
    keys=("date_hour", "draw"),
)
TOP10_CATEGORY = ResultSpec(
    "top10_category", f"taskid string, {_CATEGORY_COUNTS_DDL}", keys=("categoryid",)
)
TOP10_SESSION = ResultSpec(
    "top10_session",
    "taskid string, categoryid bigint, orderRn bigint, sessionid string, clickCount bigint",
    keys=("categoryid", "orderRn"),
)
PAGE_SPLIT_RATIO = ResultSpec(
    "page_split_ratio",
    "taskId string, step int, pageSplit string, ratio double",
    keys=("step",),
)
AREA_TOP3_PRODUCT = ResultSpec(
    "area_top3_product",
    "taskid string, area string, area_level string, city_info string, pid bigint, product_name string,"
    " product_status string, click_count bigint, rn int",
    keys=("area", "rn"),
)
CATEGORY_RANKING = ResultSpec(
    "category_ranking", f"taskid string, rn int, {_CATEGORY_COUNTS_DDL}", keys=("rn",)
)
PAGE_CONVERSION = ResultSpec(
    "page_conversion",
    "taskid string, step int, pageSplit string, transitions bigint, ratio double",
    keys=("step",),
)

REJECTED_ACTIONS = ResultSpec(
    "rejected_actions", f"taskid string, {_RAW_ACTION_DDL}, reason string"
)
REJECTED_TASKS = ResultSpec(
    "rejected_tasks", "report string, taskid string, status string", keys=("taskid",)
)
