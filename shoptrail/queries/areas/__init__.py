"""Product, seller and search queries by sales area."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.labels import collect_city_labels
from shoptrail.operators import areas
from shoptrail.plans import reports, result_tables
from shoptrail.queries.defaults import DEFAULT_REQUEST, TASK_ID, create_workspace
from shoptrail.sources.tables import FolderTables


def area_top3_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the area report and return its stored results."""
    workspace = create_workspace(spark, data_dir)
    task_id = reports.run_area_report(workspace, DEFAULT_REQUEST.to_json(), TASK_ID)
    return workspace.results.read(result_tables.AREA_TOP3_PRODUCT, task_id)


def area_top3_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by clicks in each area."""
    return areas.get_top_products(area_product_details(spark, data_dir))


def area_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per area and catalog product, with area tier, cities, product name and seller type."""
    tables = FolderTables(spark, data_dir)
    cities = tables.read("city_info")
    products = tables.read("product_info")
    return areas.build_area_product_details(
        tables.actions(DEFAULT_REQUEST.days), cities, products
    )


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts and source cities per area and product, including products missing from the catalog."""
    tables = FolderTables(spark, data_dir)
    return areas.count_area_product_clicks(
        tables.actions(DEFAULT_REQUEST.days), tables.read("city_info")
    )


def product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and product of each product click."""
    return areas.select_product_clicks(
        FolderTables(spark, data_dir).actions(DEFAULT_REQUEST.days)
    )


def clicks_with_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per known city and product, with the city's name and area."""
    tables = FolderTables(spark, data_dir)
    return areas.count_city_product_clicks(
        tables.actions(DEFAULT_REQUEST.days), tables.read("city_info")
    )


def area_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per known city and product, with the commercial tier of the city's area."""
    return areas.with_area_level(clicks_with_area(spark, data_dir))


def group_concat_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct cities in which each product was clicked."""
    return (
        clicks_with_area(spark, data_dir)
        .groupBy("pid")
        .agg(collect_city_labels("city_id", "city_name").alias("city_info"))
    )


def product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's seller type: first-party or third-party."""
    return areas.select_product_sellers(
        FolderTables(spark, data_dir).read("product_info")
    )


def area_seller_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clicks on first-party and third-party products by city, area and tier, with a grand total."""
    tables = FolderTables(spark, data_dir)
    return areas.rollup_seller_clicks(
        tables.actions(), tables.read("city_info"), tables.read("product_info")
    )


def top_keywords_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten search keywords by session count in each area."""
    tables = FolderTables(spark, data_dir)
    return areas.get_top_keywords(tables.actions(), tables.read("city_info"))
