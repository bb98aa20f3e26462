"""Product click and search aggregations by sales area. Actions from unknown cities are dropped.

No join hints are used: Spark broadcasts the city table automatically based on its size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shoptrail.functions import labels
from shoptrail.operators.actions import IS_SEARCH
from shoptrail.operators.skew import top_n_per_group

TOP_PRODUCTS = 3


def select_product_clicks(actions: DataFrame) -> DataFrame:
    """Return (city_id, pid) for every product click."""
    return actions.where("click_product_id IS NOT NULL").selectExpr(
        "city_id", "click_product_id AS pid"
    )


def count_city_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the ``click_count`` per city and product, with the city's name and area."""
    counts = (
        select_product_clicks(actions)
        .groupBy("city_id", "pid")
        .agg(expr("count(*) AS click_count"))
    )
    return counts.join(cities, "city_id")


def count_area_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the ``click_count`` per area and product, with the contributing cities as ``city_info``."""
    return (
        count_city_product_clicks(actions, cities)
        .groupBy("area", "pid")
        .agg(
            labels.collect_city_labels("city_id", "city_name").alias("city_info"),
            expr("sum(click_count) AS click_count"),
        )
    )


def with_area_level(
    df: DataFrame, levels: Mapping[str, str] = labels.AREA_LEVELS
) -> DataFrame:
    """Add ``area_level``, the tier of each row's ``area``."""
    return df.withColumn("area_level", labels.area_level("area", levels))


def select_product_sellers(products: DataFrame) -> DataFrame:
    """Return (pid, product_name, product_status) from the catalog, where the status is the seller type."""
    status = labels.seller_type("extend_info").alias("product_status")
    return products.select(expr("product_id AS pid"), "product_name", status)


def build_area_product_details(
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    levels: Mapping[str, str] = labels.AREA_LEVELS,
) -> DataFrame:
    """Enrich `count_area_product_clicks` with area tier, product name and seller type, dropping unknown products."""
    details = with_area_level(count_area_product_clicks(actions, cities), levels).join(
        select_product_sellers(products), "pid"
    )
    return details.select(
        "area",
        "pid",
        "area_level",
        "city_info",
        "click_count",
        "product_name",
        "product_status",
    )


def get_top_products(details: DataFrame, size: int = TOP_PRODUCTS) -> DataFrame:
    """Return each area's most clicked products from `build_area_product_details`, breaking ties by the smaller id."""
    return top_n_per_group(
        details, ["area"], [desc("click_count"), "pid"], size
    ).select(
        "area",
        "area_level",
        "city_info",
        "pid",
        "product_name",
        "product_status",
        "click_count",
        "rn",
    )


def rollup_seller_clicks(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up clicks on first-party and third-party products by city, area, tier and overall."""
    clicks = with_area_level(count_city_product_clicks(actions, cities)).join(
        select_product_sellers(products), "pid"
    )
    rollup_levels = (
        "'city', string(city_id), 'area', area, 'tier', area_level, 'all', 'all'"
    )
    seller_predicates = {
        "self_clicks": f"product_status = '{labels.OWN_PRODUCT}'",
        "third_party_clicks": f"product_status = '{labels.THIRD_PARTY_PRODUCT}'",
        "unknown_clicks": "product_status IS NULL",
    }
    return (
        clicks.selectExpr(
            "pid",
            "product_status",
            "click_count",
            f"stack(4, {rollup_levels}) AS (level, place)",
        )
        .groupBy("level", "place")
        .agg(
            expr("sum(click_count) AS clicks"),
            *(
                expr(f"sum(if({predicate}, click_count, 0)) AS {name}")
                for name, predicate in seller_predicates.items()
            ),
            expr("count(DISTINCT pid) AS products"),
        )
    )


def get_top_keywords(
    actions: DataFrame, cities: DataFrame, size: int = 10
) -> DataFrame:
    """Return each area's top keywords, ranked by distinct sessions so that one crawler cannot inflate a keyword."""
    searches = actions.where(IS_SEARCH).withColumn(
        "keyword", labels.normalize_keyword("search_keyword")
    )
    counts = (
        searches.where("keyword != ''")
        .join(cities, "city_id")
        .groupBy("area", "keyword")
        .agg(
            expr("count(DISTINCT session_id) AS sessions"), expr("count(*) AS searches")
        )
    )
    ranked = top_n_per_group(
        counts, ["area"], [desc("sessions"), desc("searches"), "keyword"], size
    )
    return ranked.select("area", "rn", "keyword", "sessions", "searches")
