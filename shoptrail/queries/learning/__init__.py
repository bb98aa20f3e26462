"""Machine learning queries. Predictive models are fit on a training split and evaluated on a holdout set."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.models import (
    anomalies,
    classifiers,
    clusters,
    forecast,
    next_page,
    recommendations,
)
from shoptrail.queries.defaults import HOLDOUT_START_DAY, FORECAST_DAY
from shoptrail.request import DateRange
from shoptrail.runtime import new_work_folder
from shoptrail.sources.tables import FolderTables


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout session's predicted purchase probability as of session start, with the actual outcome."""
    tables = FolderTables(spark, data_dir)
    model_path = new_work_folder(spark, "propensity-model")
    return classifiers.score_purchase_propensity(
        tables.actions(), tables.read("user_info"), HOLDOUT_START_DAY, model_path
    )


def ad_abuse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user with ad clicks by similarity to previously banned users, holding out 20% of the labels."""
    tables = FolderTables(spark, data_dir)
    model_path = new_work_folder(spark, "abuse-model")
    return classifiers.score_click_abuse(
        tables.clicks(),
        tables.read("prior_blacklist"),
        expr("userid % 5 = 0"),
        model_path,
    )


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next page for each two-page sequence and report accuracy on holdout sessions."""
    return next_page.evaluate(
        FolderTables(spark, data_dir).actions(), HOLDOUT_START_DAY
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, training on clicks before the holdout period."""
    training_days = DateRange(date.min, HOLDOUT_START_DAY - timedelta(days=1))
    return recommendations.recommend(
        FolderTables(spark, data_dir).actions(training_days)
    )


def ad_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly clicks per ad for the forecast day."""
    return forecast.compare_with_actual(
        FolderTables(spark, data_dir).clicks(), FORECAST_DAY
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six behavioral segments that can be used as cohorts."""
    return clusters.segment_users(FolderTables(spark, data_dir).actions())


def session_journey_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sessions by navigation path, with a representative journey for each cluster."""
    return clusters.cluster_journeys(FolderTables(spark, data_dir).actions())


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions on action rate, pages and searches to detect anomalies that fixed thresholds miss."""
    return anomalies.anomaly_scores(FolderTables(spark, data_dir).actions())
