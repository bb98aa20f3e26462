"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT, LONG = StringType(), LongType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "user_visit_action": _table(
        date=TEXT,
        user_id=LONG,
        session_id=TEXT,
        page_id=LONG,
        action_time=TEXT,
        search_keyword=TEXT,
        click_category_id=LONG,
        click_product_id=LONG,
        order_category_ids=TEXT,
        order_product_ids=TEXT,
        pay_category_ids=TEXT,
        pay_product_ids=TEXT,
        city_id=LONG,
    ),
    "user_info": _table(
        user_id=LONG,
        username=TEXT,
        name=TEXT,
        age=IntegerType(),
        professional=TEXT,
        city=TEXT,
        sex=TEXT,
    ),
    "product_info": _table(product_id=LONG, product_name=TEXT, extend_info=TEXT),
    "city_info": _table(city_id=LONG, city_name=TEXT, area=TEXT),
    "ad_click_log": _table(record_id=LONG, arrived_at=TimestampType(), log_line=TEXT),
    "prior_blacklist": _table(userid=LONG),
    "prior_user_click_count": _table(
        date=TEXT, userid=LONG, adid=LONG, clickcount=LONG
    ),
    "analysis_task": _table(taskid=TEXT, task_params=TEXT),
}

# Schema of the action log after validation and type casting.
TYPED_ACTIONS_SCHEMA = (
    "date date, user_id bigint, session_id string, page_id bigint, action_time timestamp,"
    " search_keyword string, click_category_id bigint, click_product_id bigint,"
    " order_category_ids array<bigint>, order_product_ids array<bigint>,"
    " pay_category_ids array<bigint>, pay_product_ids array<bigint>, city_id bigint"
)


class SchemaMismatchError(ValueError):
    """Raised when an input table is missing, lacks a declared column or has a column of the wrong type."""


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise `SchemaMismatchError` if an input does not match its declared schema. Extra columns are ignored."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in INPUT_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
