"""Business labels and string formatting for result tables."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from shoptrail.functions.parsing import parse_json_fields

# Commercial tier of each sales area; unlisted areas default to the lowest tier.
AREA_LEVELS = {
    "华北": "A_level",
    "华东": "A_level",
    "华中": "B_level",
    "华南": "B_level",
    "西南": "C_level",
    "西北": "C_level",
}
LOWEST_AREA_LEVEL = "D_level"

OWN_PRODUCT = "Self"
THIRD_PARTY_PRODUCT = "Third Party"


def area_level(area_col: str, levels: Mapping[str, str] = AREA_LEVELS) -> Column:
    """Map a sales area to its tier."""
    cases = [when(col(area_col) == name, level) for name, level in levels.items()]
    return coalesce(*cases, lit(LOWEST_AREA_LEVEL))


def seller_type(extend_info_col: str) -> Column:
    """Label a product as first-party for status 0, otherwise third-party; null if the status cannot be parsed."""
    status = parse_json_fields(extend_info_col, ["product_status"])["product_status"]
    return when(status == "0", OWN_PRODUCT).when(
        status.isNotNull(), THIRD_PARTY_PRODUCT
    )


def age_band(age_col: str) -> Column:
    """Bucket an age into its reporting band; null and negative ages map to 'unknown'."""
    return expr(
        f"CASE WHEN {age_col} > 50 THEN '51+' WHEN {age_col} >= 35 THEN '35-50' WHEN {age_col} >= 20 THEN '20-34'"
        f" WHEN {age_col} >= 0 THEN '0-19' ELSE 'unknown' END"
    )


def normalize_keyword(keyword_col: str) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim. Other characters are unchanged."""
    lowercased = translate(
        keyword_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return trim(regexp_replace(lowercased, " {2,}", " "))


def join_with_commas(array_col: str) -> Column:
    """Join an array into a comma-separated string; null if the array is empty."""
    return expr(
        f"if(size({array_col}) > 0, array_join(cast({array_col} AS array<string>), ','), NULL)"
    )


def collect_city_labels(id_col: str, name_col: str) -> Column:
    """Aggregate a group's distinct 'id:name' labels into a lexicographically sorted, comma-separated string."""
    return expr(
        f"array_join(sort_array(collect_set(concat(string({id_col}), ':', {name_col}))), ',')"
    )
