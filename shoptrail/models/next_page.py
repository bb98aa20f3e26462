"""Predict a visitor's next page from the previous two."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shoptrail.functions import clock
from shoptrail.operators.pages import VIEW_ORDER, page_views
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.operators.timelines import with_lead_lag
from shoptrail.runtime import checkpoint

CONTEXT_COLUMNS = ["previous_page", "current_page"]
# A page pair needs about this many observations to outweigh the first-order estimate for its current page.
SMOOTHING = 200


def count_page_trigrams(actions: DataFrame, first_held_out_day: date) -> DataFrame:
    """Count page trigrams, marking those from sessions starting on or after ``first_held_out_day`` as held out."""
    offsets = {"before": ("page_id", -1), "after": ("page_id", 1)}
    views = with_lead_lag(page_views(actions), ["session_id"], VIEW_ORDER, offsets)
    # Expand each merged view into trigrams for its first action, its last action and any reloads in between.
    trigrams = views.selectExpr(
        "session_id",
        "action_time",
        "page_id AS current_page",
        "stack(3, before, if(views > 1, page_id, after), 1L, page_id, after, least(views - 1, 1L),"
        " page_id, page_id, views - 2) AS (previous_page, next_page, cases)",
    ).where("cases > 0 AND previous_page IS NOT NULL AND next_page IS NOT NULL")
    sessions = checkpoint(
        actions.groupBy("session_id").agg(
            (clock.day("min(action_time)") >= first_held_out_day).alias("held_out"),
            expr("count(*) AS size"),
        )
    )
    hot_keys = find_hot_keys(sessions, "session_id", "size")
    labelled = salted_join(
        trigrams, sessions, "session_id", hot_keys, "action_time, current_page"
    )
    return labelled.groupBy("held_out", *CONTEXT_COLUMNS, "next_page").agg(
        expr("sum(cases) AS cases")
    )


def predict(
    training: DataFrame, contexts: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add a ``predicted_page`` to each row of ``contexts``.

    The model is a second-order Markov chain smoothed towards the first-order one. An unseen pair backs off
    to its current page, and an unseen page to the most common next page overall.
    """
    bigrams = training.groupBy("current_page", "next_page").agg(
        expr("sum(cases) AS seen")
    )
    bigrams = bigrams.selectExpr(
        "*", "seen / sum(seen) OVER (PARTITION BY current_page) AS share"
    )
    trigrams = training.join(bigrams, ["current_page", "next_page"])
    best_by_pair = trigrams.groupBy(*CONTEXT_COLUMNS).agg(
        expr(
            f"min(struct(-(cases + {smoothing}D * share) AS cost, next_page)) AS pair_choice"
        )
    )
    best_by_page = bigrams.groupBy("current_page").agg(
        expr(f"min(struct(-{smoothing}D * share AS cost, next_page)) AS page_choice")
    )
    unigrams = bigrams.groupBy("next_page").agg(expr("sum(seen) AS seen"))
    most_common = unigrams.selectExpr(
        "min_by(next_page, struct(-seen, next_page))"
    ).scalar()
    candidates = contexts.join(best_by_pair, CONTEXT_COLUMNS, "left").join(
        best_by_page, "current_page", "left"
    )
    prediction = coalesce(
        expr("least(pair_choice, page_choice).next_page"), most_common
    )
    return candidates.select(*contexts.columns, prediction.alias("predicted_page"))


def evaluate(actions: DataFrame, first_held_out_day: date) -> DataFrame:
    """Train on earlier sessions, then count held-out observations and correct predictions per page pair."""
    trigram_counts = checkpoint(count_page_trigrams(actions, first_held_out_day))
    predictions = predict(
        trigram_counts.where("NOT held_out"), trigram_counts.where("held_out")
    )
    return predictions.groupBy(*CONTEXT_COLUMNS).agg(
        expr("sum(cases) AS cases"),
        expr("min(predicted_page) AS predicted_page"),
        expr("sum(if(next_page = predicted_page, cases, 0)) AS hits"),
    )
