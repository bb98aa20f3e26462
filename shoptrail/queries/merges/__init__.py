"""Incremental loads: each query writes a table, merges later data into it, and reports how each row changed."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from shoptrail.operators import ad_totals, bans, sessions
from shoptrail.operators.actions import normalize_actions
from shoptrail.queries.defaults import SALE_DAY, open_database
from shoptrail.runtime import checkpoint, new_work_folder
from shoptrail.sinks.merging import Delivery, InsertIfAbsent, TableSpec
from shoptrail.sinks.parquet_tables import MAX_STREAM_LAYERS, ParquetTable
from shoptrail.sources.tables import FolderTables
from shoptrail.streaming import ad_tables
from shoptrail.streaming.action_tables import SESSION_SUMMARIES

EARLY_ARRIVAL_PREDICATE = f"arrived_at < TIMESTAMP '{SALE_DAY} 12:00:00Z'"
OPENING = Delivery("opening-state")
FIRST_LOAD = Delivery("load", 1)
SECOND_LOAD = Delivery("load", 2)
BANNED_USERS = TableSpec(
    "banned_users", "userid bigint, is_new boolean", InsertIfAbsent("userid")
)


def _create_table(spark: SparkSession, spec: TableSpec) -> ParquetTable:
    return ParquetTable(
        spark, new_work_folder(spark, spec.name), spec, MAX_STREAM_LAYERS
    )


def merge_add_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two batches of clicks to the prior per-user counts, replaying the second to demonstrate idempotency."""
    tables = FolderTables(spark, data_dir)
    table = _create_table(spark, ad_tables.AD_USER_CLICK_COUNT)
    clicks = tables.clicks()
    table.merge(bans.opening_counts(tables.read("prior_user_click_count")), OPENING)
    before = table.read().withColumnRenamed("clickCount", "prior")
    table.merge(
        bans.count_user_clicks(clicks.where(EARLY_ARRIVAL_PREDICATE)), FIRST_LOAD
    )
    for _ in range(2):
        table.merge(
            bans.count_user_clicks(clicks.where(f"NOT {EARLY_ARRIVAL_PREDICATE}")),
            SECOND_LOAD,
        )

    change_expr = "CASE WHEN prior IS NULL THEN 'inserted' WHEN clickCount > prior THEN 'added' ELSE 'kept' END AS change"
    return (
        table.read()
        .join(before, list(bans.USER_KEY), "left")
        .selectExpr("* EXCEPT (prior)", change_expr)
    )


def merge_overwrite_ad_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial per-city totals, then upsert the running totals of keys with new clicks."""
    clicks = FolderTables(spark, data_dir).clicks()
    table = _create_table(spark, ad_tables.AD_STAT_TOTALS)
    key_cols = list(ad_totals.CITY_KEY)
    table.merge(
        ad_totals.city_totals(clicks.where(EARLY_ARRIVAL_PREDICATE)), FIRST_LOAD
    )
    before = table.read().withColumnRenamed("clickCount", "previous_count")
    updates = ad_totals.city_totals(
        clicks.where(f"NOT {EARLY_ARRIVAL_PREDICATE}")
    ).join(before, key_cols, "left")
    table.merge(
        updates.selectExpr(
            *key_cols, "clickCount + coalesce(previous_count, 0) AS clickCount"
        ),
        SECOND_LOAD,
    )

    change_expr = "if(previous_count IS NULL, 'inserted', if(clickCount > previous_count, 'overwritten', 'kept')) AS change"
    return table.read().join(before, key_cols, "left").selectExpr("*", change_expr)


def merge_replace_province_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial top three ads per day and province, then fully replace each group with new clicks."""
    clicks = FolderTables(spark, data_dir).clicks()
    table = _create_table(spark, ad_tables.AD_PROVINCE_TOP3)
    group_cols = list(ad_totals.PROVINCE_DAY_KEY)
    counts = clicks.groupBy(
        *group_cols, "adid", expr(f"{EARLY_ARRIVAL_PREDICATE} AS early")
    ).agg(expr("count(*) AS clickCount"))
    counts = checkpoint(counts)
    table.merge(ad_totals.province_leaders(counts.where("early")), FIRST_LOAD)
    before = table.read().selectExpr(*group_cols, "adid", "true AS led_before")
    updated_groups = (
        counts.where("NOT early")
        .selectExpr(*group_cols, "true AS delivered")
        .distinct()
    )
    table.merge(
        ad_totals.province_leaders(counts).join(
            updated_groups, group_cols, "left_semi"
        ),
        SECOND_LOAD,
    )

    change_expr = "CASE WHEN delivered IS NULL THEN 'kept' WHEN led_before THEN 'stayed' ELSE 'entered' END AS change"
    joined = (
        table.read()
        .join(updated_groups, group_cols, "left")
        .join(before, [*group_cols, "adid"], "left")
    )
    return joined.selectExpr(*table.spec.columns, change_expr)


def merge_new_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the full click log for users over the ban threshold and insert those not already in the blacklist."""
    tables = FolderTables(spark, data_dir)
    table = _create_table(spark, BANNED_USERS)
    table.merge(
        tables.read("prior_blacklist").withColumn("is_new", lit(False)), OPENING
    )
    violations = bans.count_user_clicks(tables.clicks()).where(
        f"clickCount > {bans.BAN_THRESHOLD}"
    )
    table.merge(violations.withColumn("is_new", lit(True)), FIRST_LOAD)
    return table.read()


def ad_stat_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reported per-city totals, then restate them for billing by subtracting abusers' pre-ban clicks."""
    tables = FolderTables(spark, data_dir)
    table = _create_table(spark, ad_tables.AD_STAT)
    clicks = tables.clicks()
    key_cols = list(ad_totals.CITY_KEY)
    prior_blacklist = tables.read("prior_blacklist")
    prior_counts = tables.read("prior_user_click_count")
    blacklist = checkpoint(
        bans.build_final_blacklist(clicks, prior_blacklist, prior_counts)
    )
    accepted = bans.accepted_clicks(clicks, blacklist).groupBy(*key_cols)
    totals = checkpoint(
        accepted.agg(
            expr("count(*) AS clickCount"), expr("count(banned_at) AS abusive")
        )
    )
    table.merge(totals, FIRST_LOAD)
    reported = table.read().withColumnRenamed("clickCount", "reported")
    table.merge(
        totals.where("abusive > 0").selectExpr(*key_cols, "-abusive AS clickCount"),
        Delivery("restatement"),
    )
    restated = reported.join(table.read(), key_cols)
    return restated.selectExpr(
        *key_cols, "reported", "reported - clickCount AS revoked", "clickCount"
    )


def session_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write session summaries for the earlier days, then merge in the later days without reprocessing history."""
    raw_actions = FolderTables(spark, data_dir).read("user_visit_action")
    table = _create_table(spark, SESSION_SUMMARIES)
    table.merge(
        sessions.summarize_sessions(
            normalize_actions(raw_actions.where(f"date < '{SALE_DAY}'"))
        ),
        FIRST_LOAD,
    )
    before = table.read().selectExpr("session_id", "step_length AS earlier_steps")
    table.merge(
        sessions.summarize_sessions(
            normalize_actions(raw_actions.where(f"date >= '{SALE_DAY}'"))
        ),
        SECOND_LOAD,
    )

    change_expr = "if(earlier_steps IS NULL, 'inserted', if(step_length > earlier_steps, 'merged', 'kept')) AS change"
    joined = sessions.format_lists_as_text(table.read()).join(
        before, "session_id", "left"
    )
    return joined.selectExpr(*table.spec.columns, change_expr)


def database_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check new clicks against the ban threshold, looking up stored counts in the database for matching keys only."""
    spec = replace(
        ad_tables.AD_USER_CLICK_COUNT, name=f"user_counts_{uuid.uuid4().hex[:12]}"
    )
    tables = FolderTables(spark, data_dir)
    table = open_database(spark).table(spec)
    key_cols = list(bans.USER_KEY)
    table.merge(bans.opening_counts(tables.read("prior_user_click_count")), OPENING)
    new_counts = checkpoint(
        bans.count_user_clicks(tables.clicks()).withColumnRenamed(
            "clickCount", "new_clicks"
        )
    )
    return new_counts.join(
        table.read(matching=new_counts.select(*key_cols)), key_cols, "left"
    ).selectExpr(
        *key_cols,
        "clickCount IS NOT NULL AS found",
        "coalesce(clickCount, 0) AS stored_count",
        "new_clicks",
        f"stored_count > {bans.BAN_THRESHOLD} - new_clicks AS over_limit",
    )
