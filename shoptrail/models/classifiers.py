"""Binary classifiers for session purchase propensity and ad click abuse."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from shoptrail.functions import clock
from shoptrail.operators.actions import IS_PAYMENT
from shoptrail.operators.skew import lookup_join
from shoptrail.runtime import checkpoint

NUM_HASHED_FEATURES = 1 << 12
PROPENSITY_FEATURES = ("entry_page", "start_hour", "age_decade", "professional", "sex")

# Per-user click features. Abusive users concentrate their clicks in a few ads, hours and minutes.
ABUSE_FEATURES = {
    "volume": "ln(clicks)",
    "ad_variety": "ads / clicks",
    "place_variety": "places / clicks",
    "minute_variety": "minutes / clicks",
    "hour_variety": "hours / clicks",
    "active_hours": "ln(hours)",
    "ad_range": "ln(ads)",
}


def train_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit a logistic regression on hashed features and save it to ``model_path``, which must not exist yet.

    String features are treated as categorical and nulls are ignored, so any new row can be scored.
    """
    # Add one all-null example per class so the fit is defined even if the data is empty or has a single class.
    prior = examples.sparkSession.sql("VALUES 0D, 1D AS prior(label)")
    training = examples.selectExpr(
        *feature_cols, f"double({label_col}) AS label"
    ).unionByName(prior, allowMissingColumns=True)
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(regParam=0.02, maxIter=30, tol=1e-5),
    ]
    Pipeline(stages=stages).fit(training).save(model_path)


def add_scores(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``score`` column with the positive-class probability from the model saved at ``model_path``."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("score"))


def build_session_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each session's start time, ``paid`` label and the `PROPENSITY_FEATURES` known at session start."""
    sessions = actions.groupBy("session_id").agg(
        F.expr("min(user_id) AS user_id"),
        F.expr("min(action_time) AS start_time"),
        F.expr("string(min(struct(action_time, page_id)).page_id) AS entry_page"),
        F.expr(f"bool_or({IS_PAYMENT}) AS paid"),
    )
    user_attributes = users.selectExpr(
        "user_id", "string(floor(age / 10)) AS age_decade", "professional", "sex"
    )
    sessions_with_hour = checkpoint(
        sessions.withColumn("start_hour", clock.format_hour("start_time"))
    )
    enriched = lookup_join(
        sessions_with_hour, user_attributes, "user_id", "session_id", "left"
    )
    return enriched.select("session_id", "start_time", "paid", *PROPENSITY_FEATURES)


def score_purchase_propensity(
    actions: DataFrame, users: DataFrame, first_scored_day: date, model_path: str
) -> DataFrame:
    """Train on sessions that start before ``first_scored_day``, save the model, and score the remaining sessions."""
    session_features = checkpoint(build_session_features(actions, users))
    is_training = clock.day("start_time") < first_scored_day
    train_classifier(
        session_features.where(is_training), PROPENSITY_FEATURES, "paid", model_path
    )
    return add_scores(session_features.where(~is_training), model_path).select(
        "session_id", "paid", "score"
    )


def build_abuse_features(clicks: DataFrame) -> DataFrame:
    """Return the number of ``clicks`` and the `ABUSE_FEATURES` for each user who clicked an ad."""
    counts = clicks.groupBy("userid").agg(
        F.expr("count(*) AS clicks"),
        F.expr("count(DISTINCT adid) AS ads"),
        F.expr("count(DISTINCT province, city) AS places"),
        count_distinct(clock.tick("ts", clock.MINUTE)).alias("minutes"),
        count_distinct(clock.tick("ts", clock.HOUR)).alias("hours"),
    )
    return counts.selectExpr(
        "userid",
        "clicks",
        *(f"{expr} AS {name}" for name, expr in ABUSE_FEATURES.items()),
    )


def score_click_abuse(
    clicks: DataFrame, blacklist: DataFrame, held_out: Column, model_path: str
) -> DataFrame:
    """Train a classifier with blacklisted users as positives, save it, and score every user who clicked an ad.

    Users for whom ``held_out`` is true are excluded from training, so they can be used for evaluation.
    """
    banned_users = blacklist.selectExpr("userid", "true AS banned").distinct()
    labelled = (
        build_abuse_features(clicks)
        .join(banned_users, "userid", "left")
        .fillna({"banned": False})
    )
    examples = checkpoint(labelled.withColumn("held_out", held_out))
    train_classifier(
        examples.where("NOT held_out"), list(ABUSE_FEATURES), "banned", model_path
    )
    return add_scores(examples, model_path).select(
        "userid", "clicks", "banned", "held_out", "score"
    )
