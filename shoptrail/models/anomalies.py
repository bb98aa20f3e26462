"""Compute session anomaly scores to detect scrapers and broken clients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, ln

from shoptrail.models.scaling import standardize_features
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.traffic import peak_actions
from shoptrail.runtime import checkpoint

# Ratios are smoothed with a pseudocount in the denominator, so very short sessions are not outliers by chance.
SIGNALS = {
    "volume": "ln(actions)",
    "pace": "log1p(try_divide(seconds, actions - 1))",
    "burst": "ln(peak_actions)",
    "page_repetition": "(top_page_views - 1) / (actions + 5)",
    "page_rarity": "rarity / (actions + 5)",
    "search_share": "searches / (actions + 5)",
    "search_repetition": "log1p(searches - keywords)",
    "keyword_length": "ln(longest_keyword)",
}


def anomaly_scores(actions: DataFrame) -> DataFrame:
    """Return each session's anomaly ``score`` and its ``main_signal``, the signal that contributes most.

    The score is the root mean square of the standardized `SIGNALS`. A typical session scores about 1.
    """
    sessions = checkpoint(_compute_session_metrics(actions))
    z_scores = standardize_features(sessions, SIGNALS)
    standardized = sessions.select(
        "session_id",
        "user_id",
        "actions",
        *(z.alias(name) for name, z in z_scores.items()),
    )
    sum_of_squares = " + ".join(f"{name} * {name}" for name in SIGNALS)
    signal_structs = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in SIGNALS
    )
    return standardized.selectExpr(
        "session_id",
        "user_id",
        "actions",
        f"sqrt(({sum_of_squares}) / {len(SIGNALS)}) AS score",
        f"greatest({signal_structs}).name AS main_signal",
    )


def _compute_session_metrics(actions: DataFrame) -> DataFrame:
    base_metrics = actions.groupBy("session_id").agg(
        expr("min(user_id) AS user_id"),
        expr("count(*) AS actions"),
        expr(
            "unix_seconds(max(action_time)) - unix_seconds(min(action_time)) AS seconds"
        ),
        expr("count(search_keyword) AS searches"),
        expr("count(DISTINCT search_keyword) AS keywords"),
        expr("max(length(search_keyword)) AS longest_keyword"),
    )
    session_page_views = checkpoint(
        actions.groupBy("session_id", "page_id").agg(expr("count(*) AS views"))
    )
    page_traffic = session_page_views.groupBy("page_id").agg(
        expr("sum(views) AS page_views")
    )
    mean_log_views = page_traffic.selectExpr(
        "sum(page_views * ln(page_views)) / sum(page_views)"
    ).scalar()
    page_surprisal = checkpoint(
        page_traffic.select(
            "page_id", (mean_log_views - ln("page_views")).alias("surprise")
        )
    )
    browsing_metrics = (
        lookup_join(session_page_views, page_surprisal, "page_id", "session_id")
        .groupBy("session_id")
        .agg(
            expr("max(views) AS top_page_views"),
            expr("sum(views * surprise) AS rarity"),
        )
    )
    return base_metrics.join(browsing_metrics, "session_id").join(
        peak_actions(actions), "session_id"
    )
