import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shoptrail.models import anomalies, classifiers, recommendations
from shoptrail.operators import pages, products, sessions, skew
from shoptrail.queries.definitions import discover_queries, load_sql_queries
from shoptrail.runtime import checkpoint
from tests.builders import action, make_df, collect_sorted_rows, table, typed_actions
from tests.plain_sql import assert_tables_equal, run_statement
from tests.task_counts import measured


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 300,000 rows, half of which have key 0."""
    return spark.range(300_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 10 END AS key"
    )


def test_add_salt_splits_only_hot_keys_into_even_buckets(lopsided):
    hot_keys = skew.find_hot_keys(lopsided.groupBy("key").count(), "key", "count")
    bucket_sizes = collect_sorted_rows(
        skew.add_salt(lopsided, hot_keys, "key", "id").groupBy("key", "salt").count()
    )
    assert {key for key, salt, _ in bucket_sizes if salt} == {0}
    assert max(size for _, _, size in bucket_sizes) < 1.1 * skew.ROWS_PER_SALT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_regular_join(
    spark, lopsided, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(0, "hot"), (0, "twice"), (3, "cold"), (4, "unused")],
    )
    actual_df = skew.lookup_join(lopsided, lookup_df, "key", "id", how)
    expected_df = lopsided.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    checksum_exprs = ("count(*)", f"sum(hash({', '.join(expected_df.columns)}))")
    assert (
        actual_df.selectExpr(*checksum_exprs).first()
        == expected_df.selectExpr(*checksum_exprs).first()
    )


def test_top_n_is_exact_above_map_side_rank_limit(lopsided):
    size = skew.MAP_SIDE_RANK_LIMIT + 5
    top_n_df = skew.top_n_per_group(lopsided, ["key"], [desc("id")], size).where(
        "key = 0"
    )
    assert collect_sorted_rows(top_n_df, "rn", "id") == [
        (rank, 300_000 - 2 * rank) for rank in range(1, size + 1)
    ]


def test_global_row_number_is_consecutive_across_partitions(spark):
    df = spark.range(400_000).selectExpr("id", "md5(string(id)) AS filler")
    assert (
        skew.add_global_row_number(df, [desc("id")]).where("rn = 400000 - id").count()
        == 400_000
    )


def test_duplicate_actions_are_collapsed_before_ordering(spark):
    views = pages.page_views(
        typed_actions(spark, [action(page=1)] * 1000 + [action(second=1, page=2)])
    )
    assert views.count() == 2
    assert collect_sorted_rows(
        pages.build_page_transitions(views), "from_page", "to_page", "moves"
    ) == [(1, 1, 999), (1, 2, 1), (2, None, 1)]


@pytest.mark.parametrize(
    "name", ["cohort_actions", "ad_stat_restated", "session_report_job"]
)
def test_queries_with_salted_joins_match_reference_sql(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_tables_equal(
        discover_queries()[name](spark, odd_dir),
        run_statement(odd_dir, load_sql_queries()[name]),
    )


def test_aqe_splits_skewed_partition_in_user_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    summaries = session.range(0, 90_000, 1, 8).selectExpr(
        "md5(string(id)) AS session_id", "id * (id % 3) AS user_id"
    )
    users = session.range(90_000).selectExpr(
        "id AS user_id", *(f"0 AS {name}" for name in sessions.USER_ATTRIBUTES)
    )
    joined_df = sessions.join_user_attributes(summaries, users)
    joined_df.toArrow()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "operator",
    [
        products.ordered_together,
        lambda actions: recommendations.recommend(actions, size=2),
        anomalies.anomaly_scores,
        lambda actions: classifiers.build_session_features(
            actions, table(actions.sparkSession, "user_info", [{"user_id": 1}])
        ),
    ],
    ids=["baskets", "recommendations", "anomalies", "openings"],
)
def test_shuffle_stays_balanced_with_hot_page_hot_product_and_null_users(
    spark, monkeypatch, operator
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 500)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    column_exprs = {
        "session_id": "string(id)",
        "user_id": "if(id % 2 = 0, NULL, id)",
        "page_id": "if(id % 4 < 3, 1, id)",
        "click_product_id": "if(id % 4 < 2, 1, id % 5000)",
        "click_category_id": "1L",
        "order_product_ids": "if(id < 2, sequence(1L, 20L), array(1L, 100 + id % 9000, 10000 + id % 7000))",
    }
    base_df = typed_actions(session, [action()]).withColumn(
        "id", F.expr("explode(sequence(0L, 39999L))")
    )
    actions = checkpoint(
        base_df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
    )
    with measured(session) as metrics:
        operator(actions).write.format("noop").mode("append").save()
    large_stages = [
        task_rows for task_rows in metrics.shuffled_rows if sum(task_rows) >= 15_000
    ]
    assert large_stages and all(
        max(task_rows) < 0.3 * sum(task_rows) for task_rows in large_stages
    )
