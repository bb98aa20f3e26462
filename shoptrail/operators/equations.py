"""Distributed solver for sparse linear systems over the nodes of a graph, used at every input size.

The method is restarted GMRES (Saad and Schultz, 1986). Fixed-point iteration needs as many iterations as a random
walk has steps, which can be thousands when a client keeps reloading; GMRES eliminates such a slowly converging
component in one or two. Vectors stay in DataFrames, and only their inner products are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, array_append, broadcast, col, expr

from shoptrail.operators.skew import replicate_per_salt, find_hot_keys, add_salt
from shoptrail.runtime import cached, checkpoint, compute_task_count

TOLERANCE = 1e-13
MAX_RESTARTS = 25
STEPS_PER_RESTART = 40
# Floating-point error prevents a single GMRES cycle from reducing the residual by more than this factor.
RESIDUAL_REDUCTION_PER_RESTART = 1e-7
# Contributions are aggregated map-side per target, so a few large tasks shuffle far less data than many small ones.
EDGES_PER_TASK = 4_000_000


class ConvergenceError(ArithmeticError):
    """The solver did not converge within `MAX_RESTARTS`."""


def solve_linear_system(
    nodes: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Solve for (node, value), where each value is the node's ``base`` plus the ``share``-weighted sum of its sources.

    ``nodes`` holds (node, base), and ``edges`` is a materialized table of (node, target, share) between them.
    The final residual norm is at most ``tolerance`` times the solution norm. A node that is unreachable from
    any nonzero base gets exactly 0.
    """
    hot_keys = checkpoint(find_hot_keys(edges.groupBy("node").count(), "node", "count"))
    state = nodes.join(broadcast(hot_keys), "node", "left").selectExpr(
        "node", "salts", "base", "base AS value"
    )
    with cached(build_adjacency_lists(edges, hot_keys)) as adjacency_lists:
        # Materialize the cache, because Spark only knows its partitioning once it is populated.
        adjacency_lists.count()
        for _ in range(MAX_RESTARTS):
            state = checkpoint(
                propagate_along_edges(
                    state.withColumn("basis", array("value")), adjacency_lists
                )
            )
            state = state.withColumn("residual", expr("base + received - value"))
            residual_norm, solution_norm = state.selectExpr(
                "sqrt(sum(residual * residual))", "sqrt(sum(value * value))"
            ).first()
            if not residual_norm or residual_norm <= tolerance * solution_norm:
                return state.select("node", "value")
            state = _run_gmres_cycle(
                state,
                adjacency_lists,
                residual_norm,
                goal=max(
                    residual_norm * RESIDUAL_REDUCTION_PER_RESTART,
                    tolerance * solution_norm / 2,
                ),
            )
    raise ConvergenceError(
        f"the residual is still {residual_norm:.3g} after {MAX_RESTARTS * STEPS_PER_RESTART} steps"
    )


def build_adjacency_lists(edges: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Build one adjacency list per node, or several bounded ones for a hot key, partitioned once for all joins."""
    num_partitions = compute_task_count(
        edges.sparkSession, edges.count(), EDGES_PER_TASK
    )
    salted = add_salt(edges, hot_keys, "node", "target").repartition(
        num_partitions, "node", "salt"
    )
    return salted.groupBy("node", "salt").agg(
        expr("collect_list(struct(target, share)) AS targets")
    )


def propagate_along_edges(state: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Multiply the last ``basis`` vector by the edge weight matrix and add the result as the ``received`` column."""
    state = state.select("node", "salts", "base", "value", "basis")
    source_values = replicate_per_salt(
        state.selectExpr("node", "salts", "element_at(basis, -1) AS sent")
    )
    incoming_sums = (
        adjacency_lists.join(source_values.hint("shuffle_hash"), ["node", "salt"])
        .selectExpr("sent", "inline(targets)")
        .groupBy(expr("target AS node"))
        .agg(expr("sum(sent * share) AS received"))
    )
    return state.join(incoming_sums.hint("shuffle_hash"), "node", "left").fillna(
        {"received": 0.0}
    )


def _run_gmres_cycle(
    state: DataFrame, adjacency_lists: DataFrame, residual_norm: float, goal: float
) -> DataFrame:
    """Build an orthonormal Krylov basis from the residual and apply the least-squares correction to ``value``."""
    state = state.withColumn("basis", array(col("residual") / residual_norm))
    hessenberg = np.eye(STEPS_PER_RESTART + 1, STEPS_PER_RESTART)
    rhs = residual_norm * np.eye(STEPS_PER_RESTART + 1)[0]
    for basis_size in range(1, STEPS_PER_RESTART + 1):
        # Observe the inner products while checkpointing to avoid a second pass over the data.
        observation = Observation()
        projection_sql = "".join(
            f"sum(basis[{i}] * received), " for i in range(basis_size)
        )
        inner_products = expr(
            f"array({projection_sql}sum(received * received)) AS sums"
        )
        state = checkpoint(
            propagate_along_edges(state, adjacency_lists).observe(
                observation, inner_products
            )
        )
        *projections, squared_norm = observation.get["sums"]
        orthogonal_norm = np.sqrt(
            max(squared_norm - np.dot(projections, projections), 0)
        )

        hessenberg[: basis_size + 1, basis_size - 1] -= [*projections, orthogonal_norm]
        weights = np.linalg.lstsq(hessenberg[:, :basis_size], rhs)[0]
        if np.linalg.norm(
            hessenberg[:, :basis_size] @ weights - rhs
        ) <= goal or orthogonal_norm <= RESIDUAL_REDUCTION_PER_RESTART * np.sqrt(
            squared_norm
        ):
            break
        next_vector = _combine_basis_vectors(
            np.negative(projections) / orthogonal_norm
        ) + col("received") * float(1 / orthogonal_norm)
        state = state.withColumn("basis", array_append("basis", next_vector))
    return state.withColumn("value", col("value") + _combine_basis_vectors(weights))


def _combine_basis_vectors(weights: Sequence[float]) -> Column:
    """Return the linear combination of the ``basis`` vectors with the given weights.

    The sum is unrolled because Spark generates code for plain arithmetic but interprets higher-order array functions.
    """
    return expr(
        " + ".join(
            f"{float(weight)!r}D * basis[{i}]" for i, weight in enumerate(weights)
        )
    )
