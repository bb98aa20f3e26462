"""K-means clustering of users by behaviour and of sessions by navigation path."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit, sort_array

from shoptrail.models.scaling import standardize_features
from shoptrail.operators import pages
from shoptrail.operators.actions import ACTION_TYPES
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.operators.users import user_activity
from shoptrail.runtime import checkpoint, run_concurrently

BEHAVIOUR_FEATURES = ("sessions", *ACTION_TYPES)
KMEANS_RESTARTS = 4
NUM_TRANSITION_FEATURES = 1 << 12
# A transition is typical of a cluster if its session count is at least this fraction of the top transition's.
MIN_TRANSITION_SHARE = 0.3


def segment_users(actions: DataFrame, segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each user's `BEHAVIOUR_FEATURES` and a ``segment`` from k-means on the standardised log counts.

    Users with identical counts are fitted as one weighted point. The lowest-cost of several random restarts is used.
    """
    users = checkpoint(user_activity(actions).select("user_id", *BEHAVIOUR_FEATURES))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    scaled = standardize_features(
        users, {name: f"log1p({name})" for name in BEHAVIOUR_FEATURES}
    )
    features = array_to_vector(array(*scaled.values()))
    points = checkpoint(
        users.groupBy(*BEHAVIOUR_FEATURES)
        .count()
        .orderBy(*BEHAVIOUR_FEATURES)
        .withColumn("features", features)
    )
    seeds = range(seed, seed + KMEANS_RESTARTS)
    estimators = [
        KMeans(k=segments, seed=run_seed, weightCol="count", maxIter=40, tol=0.01)
        for run_seed in seeds
    ]
    models = run_concurrently(
        actions.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(users.withColumn("features", features)).selectExpr(
        *users.columns, "prediction AS segment"
    )


def cluster_journeys(actions: DataFrame, clusters: int = 8, seed: int = 0) -> DataFrame:
    """Assign each session a ``cluster``, along with the cluster's size, mean action count and ``typical_journey``.

    Each session's set of page transitions is hashed into a fixed-size vector and L2-normalised, so sessions
    that share transitions are close regardless of their length.
    """
    transitions = checkpoint(
        pages.sum_transitions(
            pages.build_page_transitions(pages.page_views(actions)), by=["session_id"]
        )
    )
    sessions = checkpoint(
        transitions.groupBy("session_id").agg(
            expr("sum(moves) AS actions"),
            expr(
                f"collect_set(pmod(xxhash64(from_page, to_page), {4 * NUM_TRANSITION_FEATURES})) AS route"
            ),
        )
    )
    # Spark's k-means fails on high-dimensional vectors that are all identical.
    if sessions.select(sort_array("route")).distinct().limit(2).count() < 2:
        assignments = sessions.withColumn("cluster", lit(0))
    else:
        stages = [
            HashingTF(
                inputCol="route",
                outputCol="taken",
                numFeatures=NUM_TRANSITION_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="taken", outputCol="features"),
            KMeans(
                k=clusters, seed=seed, predictionCol="cluster", maxIter=15, tol=0.01
            ),
        ]
        assignments = Pipeline(stages=stages).fit(sessions).transform(sessions)
    assignments = checkpoint(assignments.select("session_id", "actions", "cluster"))

    hot_keys = find_hot_keys(assignments, "session_id", "actions")
    clustered_transitions = salted_join(
        transitions, assignments, "session_id", hot_keys, "from_page, to_page"
    )
    summaries = (
        assignments.groupBy("cluster")
        .agg(
            expr("count(*) AS cluster_sessions"),
            expr("avg(actions) AS cluster_avg_actions"),
        )
        .join(_build_typical_journeys(clustered_transitions), "cluster")
    )
    # Safe to broadcast: one row per cluster.
    return assignments.join(broadcast(summaries), "cluster").select(
        "session_id", "actions", *summaries.columns
    )


def _build_typical_journeys(transitions: DataFrame) -> DataFrame:
    """Greedily extend each cluster's top transition at both ends with typical transitions until none adds a new page.

    Typical transitions are distinct page pairs, so the collected list is bounded by site size, not by log volume.
    """
    session_counts = transitions.groupBy("cluster", "from_page", "to_page").agg(
        expr("count(*) AS sessions")
    )
    # Safe to broadcast: one row per cluster.
    max_counts = broadcast(
        session_counts.groupBy("cluster").agg(expr("max(sessions) AS peak"))
    )
    typical_transitions = (
        session_counts.join(max_counts, "cluster")
        .where(f"sessions >= {MIN_TRANSITION_SHARE} * peak")
        .groupBy("cluster")
        .agg(
            expr(
                "sort_array(collect_list(struct(-sessions AS rarity, from_page, to_page))) AS moves"
            )
        )
    )
    extended_path_expr = """get(array_compact(transform(moves, move -> CASE
        WHEN move.from_page = element_at(path, -1) AND NOT array_contains(path, move.to_page)
            THEN array_append(path, move.to_page)
        WHEN move.to_page = path[0] AND NOT array_contains(path, move.from_page)
            THEN array_prepend(path, move.from_page)
    END)), 0)"""
    pages_expr = "array_union(moves.from_page, moves.to_page)"
    path_expr = f"aggregate({pages_expr}, array(moves[0].from_page), (path, _) -> coalesce({extended_path_expr}, path))"
    return typical_transitions.selectExpr(
        "cluster",
        f"array_join(cast({path_expr} AS array<string>), '_') AS typical_journey",
    )
