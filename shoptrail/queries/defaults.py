"""Default settings for the predefined queries: December 2019, ages 20 to 50, and the checkout path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.sessions import select_cohort
from shoptrail.plans.workspace import Workspace
from shoptrail.request import Cohort, ReportRequest
from shoptrail.runtime import get_shared_folder, new_work_folder
from shoptrail.sinks.database import Database
from shoptrail.sources.streams import read_table_stream, read_kafka_stream
from shoptrail.sources.tables import FolderTables

DEFAULT_REQUEST = ReportRequest(
    date(2019, 12, 1),
    date(2019, 12, 31),
    Cohort(20, 50),
    page_path=(1, 2, 3, 4, 5, 6, 7),
)
TASK_ID = "task-1"
WAREHOUSE_DATABASE = "shoptrail"

NARROW_COHORT = Cohort(
    start_age=20,
    end_age=50,
    professionals=("clerk", "student", "teacher", "driver", "nurse", "engineer"),
    cities=("Velmora", "Tarnwick", "Oshulin", "Brenzau", "岚汐城", "Quorrin"),
    sex="female",
    keywords=("velko", "velkorin", "岚纹", "zunpel", "澄砾灯"),
    category_ids=(1, 2, 4, 5, 8),
)

# Cutoff for incremental loads: the first batch is the data before this day, or before noon on this day.
SALE_DAY = date(2019, 12, 12)
HOLDOUT_START_DAY = date(2019, 12, 25)
FORECAST_DAY = date(2019, 12, 15)
REPLAY_SLICES = 2

# Spark config keys for an external database and Kafka topic. If unset, local fallbacks are used.
JDBC_URL_SETTING = "spark.shoptrail.jdbc.url"
KAFKA_SERVERS_SETTING = "spark.shoptrail.kafka.servers"
KAFKA_TOPIC_SETTING = "spark.shoptrail.kafka.topic"
KAFKA_OFFSETS_SETTING = "spark.shoptrail.kafka.startingOffsets"
# Where live queries checkpoint their progress between calls, and how many seconds each call runs.
LIVE_FOLDER_SETTING = "spark.shoptrail.live.folder"
LIVE_SECONDS_SETTING = "spark.shoptrail.live.seconds"
DEFAULT_TOPIC_SECONDS = 60


def open_database(spark: SparkSession, fallback_name: str | None = None) -> Database:
    """Open the configured database, or fall back to an in-process one (local mode only; new unless named)."""
    url = spark.conf.get(JDBC_URL_SETTING, None)
    return Database(spark, url) if url else Database.in_process(spark, fallback_name)


def read_live_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the configured Kafka topic (from the latest offset by default), or fall back to the stored ad log."""
    topic = spark.conf.get(KAFKA_TOPIC_SETTING, None)
    if topic:
        options = {"startingOffsets": spark.conf.get(KAFKA_OFFSETS_SETTING, "latest")}
        return read_kafka_stream(
            spark, spark.conf.get(KAFKA_SERVERS_SETTING), topic, options
        )
    # Existing files may be out of order, so they must be read in a single micro-batch.
    return read_table_stream(spark, data_dir, "ad_click_log", batch_bytes=None)


def get_live_folder(spark: SparkSession, job_name: str) -> str:
    """Return the directory a live query resumes from, or a new one per call if no topic or folder is configured."""
    topic = spark.conf.get(KAFKA_TOPIC_SETTING, None)
    base_dir = spark.conf.get(LIVE_FOLDER_SETTING, None) or (
        topic and f"{get_shared_folder(spark)}/topic-{topic}"
    )
    return f"{base_dir}/{job_name}" if base_dir else new_work_folder(spark, job_name)


def get_live_seconds(spark: SparkSession) -> float:
    """Return a live query's run time in seconds: by default 60 for Kafka, or 0 (until caught up) for a stored log."""
    default = DEFAULT_TOPIC_SECONDS if spark.conf.get(KAFKA_TOPIC_SETTING, None) else 0
    return float(spark.conf.get(LIVE_SECONDS_SETTING, str(default)))


def create_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace that reads from ``data_dir`` and writes to a new work directory."""
    return Workspace.in_folders(spark, data_dir, new_work_folder(spark, "reports"))


def load_cohort_and_actions(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_REQUEST.cohort
) -> tuple[DataFrame, DataFrame]:
    """Return the cohort's sessions and all valid actions within the session date range of `DEFAULT_REQUEST`."""
    tables = FolderTables(spark, data_dir)
    actions = tables.actions(DEFAULT_REQUEST.session_days)
    return select_cohort(actions, tables.read("user_info"), cohort), actions


def with_task_id(df: DataFrame) -> DataFrame:
    """Prepend a ``taskid`` column set to `TASK_ID`."""
    return df.selectExpr(f"'{TASK_ID}' AS taskid", "*")
