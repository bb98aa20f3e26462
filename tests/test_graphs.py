"""Tests that compare the graph operators with reference computations on complete sessions."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from shoptrail.operators import equations, graphs, skew
from shoptrail.queries import pages, shoppers
from shoptrail.runtime import cached, checkpoint
from tests.builders import action, collect_sorted_rows, table, typed_actions
from tests.plain_sql import fetch_rows
from tests.task_counts import measured


@pytest.fixture(autouse=True)
def salt_small_keys(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)


def test_click_rank_matches_stationary_distribution(spark, odd_dir):
    sessions = fetch_rows(
        odd_dir,
        """SELECT list(click_product_id ORDER BY action_time, page_id, click_product_id)
        FROM actions WHERE click_product_id IS NOT NULL GROUP BY session_id""",
    )
    products = sorted({product for (clicks,) in sessions for product in clicks})
    weights = np.zeros((len(products), len(products)))
    for (clicks,) in sessions:
        for source, target in pairwise(map(products.index, clicks)):
            weights[source, target] += source != target
    out_weights = weights.sum(axis=1)
    damped_links = 0.85 * weights / np.maximum(out_weights, 1)[:, None]
    transition_matrix = damped_links + (
        1 - damped_links.sum(axis=1, keepdims=True)
    ) / len(products)

    actual = collect_sorted_rows(shoppers.product_click_rank(spark, odd_dir))
    assert [row[:2] for row in actual] == list(zip(products, out_weights, strict=True))
    np.testing.assert_allclose(
        [row[2] for row in actual],
        np.linalg.matrix_power(transition_matrix, 1024)[0],
        rtol=1e-8,
    )


def test_dangling_nodes_redistribute_rank_uniformly(spark):
    clicks = [("a", 1), ("a", 2), ("b", 3), ("b", 3)]
    rows = [
        action(session, second, click_product_id=product)
        for second, (session, product) in enumerate(clicks)
    ]
    ranks = collect_sorted_rows(graphs.product_click_rank(typed_actions(spark, rows)))
    np.testing.assert_allclose(
        ranks, [(1, 1, 1 / 3.85), (2, 0, 1.85 / 3.85), (3, 0, 1 / 3.85)], rtol=1e-8
    )


def test_links_accounts_through_long_chains_and_sessions_with_many_users(spark):
    chain_users = Random(3).sample(range(100, 140), 40)
    kiosk_users = range(200, 260)
    rows = [
        action(f"link-{link}", user_id=user)
        for link in pairwise(chain_users)
        for user in link
    ]
    rows += [action("kiosk", user_id=user) for user in kiosk_users]
    rows += [
        action("kiosk", user_id=-1),
        action("alone", user_id=-1),
        action("alone", user_id=2**40),
    ]
    blacklist_df = table(
        spark, "prior_blacklist", [{"userid": user} for user in (139, 139, 120, 5)]
    )
    assert collect_sorted_rows(
        graphs.find_linked_accounts(typed_actions(spark, rows * 2), blacklist_df)
    ) == [
        *((user, 100, 40, 2) for user in sorted(chain_users)),
        *((user, 200, 60, 0) for user in kiosk_users),
        (2**40, 2**40, 1, 0),
    ]


def test_linked_accounts_match_reference_connected_components(spark, odd_dir):
    components = []
    for (users,) in fetch_rows(
        odd_dir,
        "SELECT list(user_id) FROM actions WHERE user_id IS NOT NULL GROUP BY session_id",
    ):
        merged = set(users).union(
            *(component for component in components if not component.isdisjoint(users))
        )
        components = [
            component for component in components if component.isdisjoint(users)
        ] + [merged]
    banned_users = {
        user for (user,) in fetch_rows(odd_dir, "SELECT userid FROM prior_blacklist")
    }
    expected = sorted(
        (user, min(component), len(component), len(component & banned_users))
        for component in components
        for user in component
    )
    assert collect_sorted_rows(shoppers.linked_accounts(spark, odd_dir)) == expected


def test_payment_probability_matches_fixed_point_iteration(spark, odd_dir):
    transitions = defaultdict(Counter)
    sessions_sql = "SELECT list([page_id, is_payment::INT] ORDER BY action_time, page_id, is_payment) FROM actions"
    for (steps,) in fetch_rows(odd_dir, f"{sessions_sql} GROUP BY session_id"):
        for (page, is_payment), (next_page, _) in pairwise([*steps, ("left", 0)]):
            transitions[page]["paid" if is_payment else next_page] += 1
            if is_payment:
                break
    probabilities = defaultdict(float, paid=1.0)
    for _ in range(2000):
        for page, targets in transitions.items():
            probabilities[page] = (
                sum(probabilities[target] * count for target, count in targets.items())
                / targets.total()
            )
    expected = [
        (page, targets.total(), probabilities[page])
        for page, targets in sorted(transitions.items())
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(pages.page_payment_probability(spark, odd_dir)),
        expected,
        rtol=1e-9,
    )


def test_paths_end_at_first_payment_and_non_converting_pages_are_exactly_zero(spark):
    rows = [
        action("a", 0, 1),
        action("a", 1, 2),
        *[action("a", 1, 2, pay_product_ids="5")] * 2,
        action("a", 2, 9),
    ]
    rows += [action("b", 0, 1), action("b", 1, 3), action("c", 0, 2)]
    actual = collect_sorted_rows(graphs.payment_probability(typed_actions(spark, rows)))
    np.testing.assert_allclose(
        actual, [(1, 2, 0.25), (2, 3, 0.5), (3, 1, 0.0)], rtol=1e-8
    )


def test_payment_probability_converges_with_many_pages_self_loops_and_cycles(spark):
    rows = [
        action(str(page), step, visited_page)
        for page in range(10, 1011)
        for step, visited_page in enumerate((page, 1 + page % 2))
    ]
    rows += [action("reloader", second, 5) for second in range(5000)]
    rows += [action("reloader", 5000, 5, pay_product_ids="1")]
    rows += [action("loop", second, 6 + second % 2) for second in range(5000)]
    rows += [action("loop", 5000, 1, pay_product_ids="1")]
    actual = dict(
        collect_sorted_rows(
            graphs.payment_probability(typed_actions(spark, rows)),
            "page_id",
            "probability",
        )
    )
    expected = {page: 0.0 if page % 2 else 1 / 502 for page in range(10, 1011)}
    assert actual == pytest.approx(
        {**expected, 1: 1 / 502, 2: 0.0, 5: 1.0, 6: 1 / 502, 7: 1 / 502},
        rel=1e-8,
        abs=0,
    )


def build_chain_graph(spark, length):
    nodes_df = spark.range(length).selectExpr("id AS node", "double(id = 0) AS base")
    return nodes_df, checkpoint(
        spark.range(length - 1).selectExpr(
            "id AS node", "id + 1 AS target", "1D AS share"
        )
    )


def test_solver_raises_if_not_converged_within_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(equations, "MAX_RESTARTS", 1)
    monkeypatch.setattr(equations, "STEPS_PER_RESTART", 2)
    with pytest.raises(equations.ConvergenceError):
        equations.solve_linear_system(*build_chain_graph(spark, 30))


def test_propagation_does_not_reshuffle_edges(spark):
    nodes_df, edges_df = build_chain_graph(spark, 50_000)
    state_df = nodes_df.limit(3).selectExpr(
        "*", "int(NULL) AS salts", "base AS value", "array(base) AS basis"
    )
    hot_keys_df = skew.find_hot_keys(edges_df.groupBy("node").count(), "node", "count")
    with cached(equations.build_adjacency_lists(edges_df, hot_keys_df)) as adjacency_df:
        adjacency_df.count()
        with measured(spark) as row_counts:
            assert collect_sorted_rows(
                equations.propagate_along_edges(state_df, adjacency_df),
                "node",
                "received",
            ) == [(0, 0), (1, 1), (2, 0)]
    assert sum(map(sum, row_counts.shuffled_rows)) < 100


def test_propagation_shuffles_few_rows_per_node_regardless_of_partition_count(spark):
    session, num_nodes = spark.newSession(), 1000
    session.conf.set("spark.sql.shuffle.partitions", "400")
    edges_df = session.range(num_nodes * num_nodes).selectExpr(
        f"id DIV {num_nodes} AS node", f"id % {num_nodes} AS target", "1D AS share"
    )
    state_df = session.range(num_nodes).selectExpr(
        "id AS node", "int(NULL) AS salts", "1D AS base", "1D AS value"
    )
    hot_keys_df = checkpoint(
        skew.find_hot_keys(edges_df.limit(0).groupBy("node").count(), "node", "count")
    )
    with cached(equations.build_adjacency_lists(edges_df, hot_keys_df)) as adjacency_df:
        adjacency_df.count()
        with measured(session) as row_counts:
            propagated_df = equations.propagate_along_edges(
                state_df.selectExpr("*", "array(value) AS basis"), adjacency_df
            )
            assert (
                collect_sorted_rows(propagated_df, "received")
                == [(num_nodes,)] * num_nodes
            )
    assert (
        sum(map(sum, row_counts.shuffled_rows))
        <= (spark.sparkContext.defaultParallelism + 3) * num_nodes
    )


def test_per_second_sort_is_used_only_for_skewed_hours_and_gives_same_ranks(
    spark, monkeypatch
):
    clicks_df = typed_actions(
        spark, [action(second=n // 3, click_product_id=n % 3) for n in range(6000)]
    )
    with measured(spark) as row_counts:
        baseline_ranks = collect_sorted_rows(graphs.product_click_rank(clicks_df))
    assert sum(map(sum, row_counts.shuffled_rows)) < 4 * 6000
    monkeypatch.setattr(graphs, "BUSY_HOUR_CLICKS", 100)
    np.testing.assert_allclose(
        collect_sorted_rows(graphs.product_click_rank(clicks_df)),
        baseline_ranks,
        rtol=1e-8,
    )
