"""Page transition, engagement and funnel metrics. A session's actions are ordered by time, then page id."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, expr

from shoptrail.operators.skew import top_n_global
from shoptrail.operators.timelines import count_funnel_steps, with_lead_lag

VIEW_ORDER = ("action_time", "page_id")
MAX_DWELL_SECONDS = 1800


def page_views(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate actions to one row per session, second and page, with their count as ``views``."""
    return actions.groupBy(*by, "session_id", *VIEW_ORDER).agg(
        expr("count(*) AS views")
    )


def build_page_transitions(views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert `page_views` output to transitions: (session_id, action_time, from_page, to_page, moves).

    Reloads are self-transitions, and a session's last action has a null ``to_page``, so every action counts
    as exactly one transition. The session is ordered independently within each ``by`` group.
    """
    with_next_page = with_lead_lag(
        views, [*by, "session_id"], VIEW_ORDER, {"next_page": ("page_id", 1)}
    )
    leaves_page_expr = "if(next_page = page_id, 0L, 1L)"
    return with_next_page.selectExpr(
        *by,
        "session_id",
        "action_time",
        "page_id AS from_page",
        f"stack(2, page_id, views - {leaves_page_expr}, next_page, {leaves_page_expr}) AS (to_page, moves)",
    ).where("moves > 0")


def sum_transitions(transitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum transition counts by page pair and the ``by`` columns."""
    return transitions.groupBy(*by, "from_page", "to_page").agg(
        expr("sum(moves) AS moves")
    )


def filter_path_transitions(transitions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Keep only the transitions between consecutive pages of ``path``."""
    predicate = " OR ".join(
        f"from_page = {source} AND to_page = {target}"
        for source, target in pairwise(path)
    )
    return transitions.where(predicate or "false")


def count_entry_page_views(actions: DataFrame, path: Sequence[int]) -> DataFrame:
    """Return a single row with the number of actions, not sessions, on the first page of ``path``."""
    return actions.where(f"page_id = {path[0]}").selectExpr(
        f"{path[0]}L AS page_id", "count(*) AS views"
    )


def path_conversion(
    transitions: DataFrame, path: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return (step, pageSplit, transitions, ratio) for each adjacent pair in ``path``, per ``by`` group.

    The first step's ratio is relative to the actions on the path's first page, and each later ratio to the
    previous step. Steps are counted independently, so a ratio may exceed 1; division by zero gives null.
    """
    if len(path) < 2:
        raise ValueError("a page path needs at least two pages")
    conditions = [f"from_page = {path[0]}"]
    stack_rows = []
    for step, (source, target) in enumerate(pairwise(path), 1):
        conditions.append(f"from_page = {source} AND to_page = {target}")
        stack_rows.append(
            f"{step}, '{source}_{target}', count_{step}, try_divide(count_{step}, count_{step - 1})"
        )
    counts = transitions.groupBy(*by).agg(
        *(
            expr(f"coalesce(sum(if({condition}, moves, 0)), 0) AS count_{step}")
            for step, condition in enumerate(conditions)
        )
    )
    return counts.selectExpr(
        *by,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (step, pageSplit, transitions, ratio)",
    )


def transition_counts(actions: DataFrame) -> DataFrame:
    """Count transitions and distinct sessions per page pair, with the pair's share of the source page's transitions."""
    transitions = build_page_transitions(page_views(actions)).where(
        "to_page IS NOT NULL"
    )
    counts = transitions.groupBy("from_page", "to_page").agg(
        expr("sum(moves) AS transitions"),
        expr("count(DISTINCT session_id) AS sessions"),
    )
    return counts.selectExpr(
        "*", "transitions / sum(transitions) OVER (PARTITION BY from_page) AS share"
    )


def page_engagement_stats(
    actions: DataFrame, max_dwell: int = MAX_DWELL_SECONDS
) -> DataFrame:
    """Compute views, entries, exits, bounces and average dwell time per page.

    A dwell time over ``max_dwell`` seconds is treated as an abandoned tab and excluded from the average.
    """
    lead_lag_specs = {
        "previous_time": ("action_time", -1),
        "next_time": ("action_time", 1),
    }
    with_adjacent_times = with_lead_lag(
        page_views(actions), ["session_id"], VIEW_ORDER, lead_lag_specs
    )
    with_dwell = with_adjacent_times.selectExpr(
        "*", "unix_seconds(next_time) - unix_seconds(action_time) AS dwell"
    )
    # Views aggregated into one row share the same second, so all but the last have a dwell time of zero.
    dwell_count_expr = f"sum(views - 1) + count_if(dwell <= {max_dwell})"
    return with_dwell.groupBy("page_id").agg(
        expr("sum(views) AS views"),
        expr("count_if(previous_time IS NULL) AS entries"),
        expr("count_if(next_time IS NULL) AS exits"),
        expr(
            "count_if(previous_time IS NULL AND next_time IS NULL AND views = 1) AS bounces"
        ),
        expr(
            f"try_divide(sum(if(dwell <= {max_dwell}, dwell, 0)), {dwell_count_expr}) AS avg_dwell_seconds"
        ),
    )


def top_paths(actions: DataFrame, length: int = 4, size: int = 100) -> DataFrame:
    """Return the top paths of ``length`` pages by session count, with reloads collapsed."""
    views = actions.select("session_id", *VIEW_ORDER).distinct()
    with_previous_page = with_lead_lag(
        views, ["session_id"], VIEW_ORDER, {"previous_page": ("page_id", -1)}
    )
    page_changes = with_previous_page.where("NOT page_id <=> previous_page").drop(
        "previous_page"
    )
    lead_specs = {f"page_{offset}": ("page_id", offset) for offset in range(1, length)}
    paths = with_lead_lag(page_changes, ["session_id"], VIEW_ORDER, lead_specs).where(
        f"page_{length - 1} IS NOT NULL"
    )
    counts = (
        paths.groupBy("page_id", *lead_specs)
        .agg(
            expr("count(DISTINCT session_id) AS sessions"),
            expr("count(*) AS occurrences"),
        )
        .withColumn("path", concat_ws("_", "page_id", *lead_specs))
    )
    ranked = top_n_global(counts, [desc("sessions"), desc("occurrences"), "path"], size)
    return ranked.select("rn", "path", "sessions", "occurrences")


def ordered_funnel(actions: DataFrame, path: Sequence[int]) -> DataFrame:
    """For each k, count the sessions that visit the first k pages of ``path`` in order, allowing pages in between."""
    progress = count_funnel_steps(
        actions.where(col("page_id").isin(*path)), "session_id", *VIEW_ORDER, path
    )
    counts = progress.selectExpr(
        "bigint(NULL) AS count_0",
        *(f"count_if(reached >= {k}) AS count_{k}" for k in range(1, len(path) + 1)),
    )
    stack_args = ", ".join(
        f"{k}, {page}L, count_{k}, try_divide(count_{k}, count_{k - 1}), try_divide(count_{k}, count_1)"
        for k, page in enumerate(path, 1)
    )
    return counts.selectExpr(
        f"stack({len(path)}, {stack_args}) AS (step, page_id, sessions, of_previous, of_first)"
    )
