"""Normalisation, validation and data quality checks for the raw action log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from shoptrail.functions import clock
from shoptrail.functions.labels import join_with_commas
from shoptrail.functions.parsing import (
    is_valid_date,
    is_valid_timestamp,
    parse_ids,
    parse_utc_timestamp,
)

OPTIONAL_ID_COLUMNS = ("user_id", "click_category_id", "click_product_id", "city_id")
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

# Salt expression for the actions of a hot session. The partition id also spreads identical rows and, unlike a
# random number, is stable across task retries.
ACTION_SALT_EXPR = "action_time, spark_partition_id()"

# Predicates on normalised actions. An action may match several types, or none.
IS_SEARCH = "(search_keyword IS NOT NULL)"
IS_CLICK = "(click_category_id IS NOT NULL OR click_product_id IS NOT NULL)"
IS_ORDER = "(size(order_category_ids) > 0 OR size(order_product_ids) > 0)"
IS_PAYMENT = "(size(pay_category_ids) > 0 OR size(pay_product_ids) > 0)"
ACTION_TYPES = {
    "searches": IS_SEARCH,
    "clicks": IS_CLICK,
    "orders": IS_ORDER,
    "payments": IS_PAYMENT,
}


def action_type_counts() -> list[Column]:
    """Return aggregate expressions that count searches, clicks, orders and payments."""
    return [
        expr(f"count_if({predicate}) AS {name}")
        for name, predicate in ACTION_TYPES.items()
    ]


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Filter the action log to valid rows and parse their columns. Supports batch and streaming input.

    A row is valid if it has a session id, a valid date and a valid timestamp. Ids of -1 and empty keywords
    become null. Id lists become non-null arrays. Duplicate rows and other columns are preserved.
    """
    # Fast path: the date is almost always a prefix of the validated timestamp, which avoids a regex match.
    has_valid_date = expr(
        "octet_length(date) = 10 AND startswith(action_time, date)"
    ) | is_valid_date("date")
    return raw.where(
        expr("session_id != ''") & is_valid_timestamp("action_time") & has_valid_date
    ).withColumns(
        {
            "date": expr("try_cast(date AS date)"),
            "action_time": parse_utc_timestamp("action_time"),
            "search_keyword": expr("nullif(search_keyword, '')"),
            **{name: expr(f"nullif({name}, -1)") for name in OPTIONAL_ID_COLUMNS},
            **{name: parse_ids(name) for name in ID_LIST_COLUMNS},
        }
    )


def rejected_actions(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `normalize_actions` drops, with the first failed check as ``reason``."""
    reason = (
        when(expr("coalesce(session_id, '') = ''"), "missing_session")
        .when(~is_valid_date("date"), "bad_date")
        .when(~is_valid_timestamp("action_time"), "bad_time")
    )
    return raw.withColumn("reason", reason).where("reason IS NOT NULL")


def serialize_id_lists(actions: DataFrame) -> DataFrame:
    """Convert the id arrays of normalised actions to comma-separated strings for export."""
    return actions.withColumns(
        {name: join_with_commas(name) for name in ID_LIST_COLUMNS}
    )


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows, adding each row's number of occurrences as ``copies``."""
    return raw.groupBy(*raw.columns).agg(expr("count(*) AS copies"))


def audit_quality(
    raw: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count the valid actions per date that are duplicated, late, anonymous or reference an unknown id."""
    deduplicated = normalize_actions(count_duplicates(raw)).withColumn(
        "happened", clock.day("action_time")
    )
    quality_counts = deduplicated.groupBy("date").agg(
        expr("sum(copies) AS actions"),
        expr("sum(copies - 1) AS repeats"),
        expr("sum(if(happened < date, copies, 0)) AS late"),
        expr("sum(if(user_id IS NULL, copies, 0)) AS guests"),
    )

    # Pre-aggregate ids by day to avoid skew: a hot id contributes only one row per day to the join.
    referenced_ids = normalize_actions(raw).selectExpr(
        "date",
        "stack(3, 'users', user_id, 'products', click_product_id, 'cities', city_id) AS (kind, id)",
    )
    known_ids = (
        users.selectExpr("'users' AS kind", "user_id AS id")
        .union(products.selectExpr("'products'", "product_id"))
        .union(cities.selectExpr("'cities'", "city_id"))
    )
    dimensions = ("users", "products", "cities")
    unknown_counts = (
        referenced_ids.where("id IS NOT NULL")
        .groupBy("date", "kind", "id")
        .agg(expr("count(*) AS actions"))
        .join(known_ids, ["kind", "id"], "left_anti")
        .groupBy("date")
        .agg(
            *(
                expr(
                    f"sum(if(kind = '{dimension}', actions, 0)) AS unknown_{dimension}"
                )
                for dimension in dimensions
            )
        )
    )
    return quality_counts.join(unknown_counts, "date", "left").fillna(0)
