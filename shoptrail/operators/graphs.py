"""Graph algorithms on the action log: products linked by clicks, accounts by sessions, and pages by transitions.

The iterative steps run eagerly and truncate their lineage by writing intermediate results to the shared directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shoptrail.functions import clock
from shoptrail.operators.actions import IS_PAYMENT
from shoptrail.operators.equations import solve_linear_system
from shoptrail.operators.skew import find_hot_keys, lookup_join, salted_join
from shoptrail.operators.timelines import with_lead_lag
from shoptrail.runtime import checkpoint, tasks_sized_for, materialize_to_parquet

DAMPING = 0.85
# Damping bounds a score's error to a small multiple of the residual, so a looser tolerance than the default suffices.
RANK_TOLERANCE = 1e-10
BUSY_HOUR_CLICKS = 200_000


def product_click_rank(
    actions: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute PageRank of clicked products, where each click links to the session's next click on another product."""
    order = ["action_time", "page_id", "product_id"]
    clicks = actions.where("click_product_id IS NOT NULL").withColumnRenamed(
        "click_product_id", "product_id"
    )
    clicks = materialize_to_parquet(clicks.select("session_id", *order), "clicks")
    with tasks_sized_for(clicks):
        click_edges = materialize_to_parquet(_build_click_edges(clicks, order), "links")
    nodes = checkpoint(
        click_edges.groupBy("node").agg(expr("sum(weight) AS out_weight"))
    )
    edges = lookup_join(
        click_edges.where("target IS NOT NULL"), nodes, "node", "target"
    )
    edges = materialize_to_parquet(
        edges.selectExpr(
            "node", "target", f"{damping}D * weight / out_weight AS share"
        ),
        "edges",
    )
    # Teleport and dangling-node mass is spread uniformly, so any constant base gives the same normalized scores.
    scores = solve_linear_system(
        nodes.selectExpr("node", "1D AS base"), edges, tolerance
    )
    normalized_score = col("value") / scores.selectExpr("sum(value)").scalar()
    return nodes.join(scores, "node").select(
        expr("node AS product_id"), "out_weight", normalized_score.alias("score")
    )


def _build_click_edges(clicks: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return (node, target, weight) edges. A null target keeps products without any edges in the graph."""
    # Deduplication does not collapse clicks on different products, so a skewed hour is first split into seconds.
    # That costs an extra shuffle and sort of all clicks, so it is skipped when the log has no such hour.
    hourly_counts = clicks.groupBy(
        "session_id", clock.tick("action_time", clock.HOUR)
    ).count()
    bucket_seconds = (
        (clock.HOUR,)
        if hourly_counts.where(f"count > {BUSY_HOUR_CLICKS}").isEmpty()
        else (1, clock.HOUR)
    )
    with_next_product = with_lead_lag(
        clicks.distinct(),
        ["session_id"],
        order,
        {"next_product": ("product_id", 1)},
        bucket_seconds,
    )
    return with_next_product.groupBy(
        expr("product_id AS node"), expr("nullif(next_product, product_id) AS target")
    ).agg(expr("count(nullif(next_product, product_id)) AS weight"))


def find_linked_accounts(actions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Group users connected by shared sessions, returning each user's group id, size and banned member count.

    The group id is the smallest user id in the connected component.
    """
    session_users = checkpoint(
        actions.where("user_id IS NOT NULL").select("session_id", "user_id").distinct()
    )
    # Linking each user to the session's smallest user id gives the same components as linking all pairs.
    shared_sessions = session_users.groupBy("session_id").agg(
        expr("min(user_id) AS low"), expr("count(*) AS users")
    )
    shared_sessions = shared_sessions.where("users > 1")
    edges = salted_join(
        session_users,
        shared_sessions,
        "session_id",
        find_hot_keys(shared_sessions, "session_id", "users"),
        "user_id",
    )
    components = connected_components(edges.selectExpr("user_id AS high", "low"))

    members = (
        session_users.select("user_id")
        .distinct()
        .join(components.selectExpr("high AS user_id", "low"), "user_id", "left")
        .join(
            blacklist.selectExpr("userid AS user_id", "true AS banned").distinct(),
            "user_id",
            "left",
        )
        .selectExpr("user_id", "coalesce(low, user_id) AS group_id", "banned")
    )
    members = checkpoint(members)
    group_stats = members.groupBy("group_id").agg(
        expr("count(*) AS group_size"), expr("count(banned) AS banned_members")
    )
    members_with_stats = salted_join(
        members,
        group_stats,
        "group_id",
        find_hot_keys(group_stats, "group_id", "group_size"),
        "user_id",
    )
    return members_with_stats.select(
        "user_id", "group_id", "group_size", "banned_members"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (high, low) edges to one edge from each non-root node to its root, the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a chain takes a logarithmic number of iterations.
    """
    while True:
        edges = materialize_to_parquet(edges.where("high != low").distinct(), "links")
        nodes = checkpoint(
            edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
            .groupBy("node")
            .agg(expr("least(node, min(other)) AS lowest"), expr("count(*) AS degree"))
        )
        if nodes.where("lowest < node AND degree > 1").isEmpty():
            return edges

        edges_by_low = edges.withColumnRenamed("low", "node")
        large_star_edges = salted_join(
            edges_by_low, nodes, "node", find_hot_keys(nodes, "node", "degree"), "high"
        )
        edges = checkpoint(
            large_star_edges.selectExpr("high", "lowest AS low").distinct()
        )

        min_neighbors = edges.groupBy("high").agg(
            expr("min(low) AS lowest"), expr("count(*) AS degree")
        )
        edges = salted_join(
            edges,
            min_neighbors,
            "high",
            find_hot_keys(min_neighbors, "high", "degree"),
            "low",
        ).selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def payment_probability(actions: DataFrame) -> DataFrame:
    """Compute each page's transition count and the probability that a random walk from it ends in a payment.

    Sessions are truncated at their first payment. The log is aggregated to transition counts per page pair, which
    define one linear equation per page. Reloads only delay the walk, so they are excluded from the equations.
    """
    transitions = checkpoint(_count_transitions_until_payment(actions))
    page_totals = checkpoint(
        transitions.groupBy("page_id").agg(
            expr("sum(times) AS moves"),
            expr("sum(if(pays, times, 0)) AS payments"),
            expr("sum(if(to_page = page_id, 0, times)) AS departures"),
        )
    )
    outgoing_transitions = lookup_join(
        transitions.where("to_page != page_id"), page_totals, "page_id", "to_page"
    )
    probabilities = solve_linear_system(
        page_totals.selectExpr("page_id AS node", "payments / departures AS base"),
        outgoing_transitions.selectExpr(
            "to_page AS node", "page_id AS target", "times / departures AS share"
        ),
    )
    probabilities = probabilities.selectExpr(
        "node AS page_id", "greatest(0D, least(1D, value)) AS probability"
    )
    return page_totals.join(probabilities, "page_id").select(
        "page_id", "moves", "probability"
    )


def _count_transitions_until_payment(actions: DataFrame) -> DataFrame:
    """Return (page_id, to_page, pays, times) transition counts. A null ``to_page`` marks the end of a walk."""
    order = ["action_time", "page_id", "pays"]
    sort_key = f"struct({', '.join(order)})"
    views = actions.groupBy(
        "session_id", "action_time", "page_id", expr(f"{IS_PAYMENT} AS pays")
    ).agg(expr("count(*) AS views"))
    sessions = checkpoint(
        actions.selectExpr("*", f"{IS_PAYMENT} AS pays")
        .groupBy("session_id")
        .agg(
            expr(f"min(if(pays, {sort_key}, NULL)) AS first_payment"),
            expr("count(*) AS size"),
        )
    )
    with_next_page = with_lead_lag(
        views, ["session_id"], order, {"next_page": ("page_id", 1)}
    )
    views_until_payment = salted_join(
        with_next_page,
        sessions,
        "session_id",
        find_hot_keys(sessions, "session_id", "size"),
        sort_key,
    ).where(f"first_payment IS NULL OR {sort_key} <= first_payment")
    transitions_expr = "stack(2, page_id, if(pays, 0L, views - 1), if(pays, NULL, next_page), 1L) AS (to_page, times)"
    return (
        views_until_payment.selectExpr("page_id", "pays", transitions_expr)
        .where("times > 0")
        .groupBy("page_id", "to_page", "pays")
        .agg(expr("sum(times) AS times"))
    )
