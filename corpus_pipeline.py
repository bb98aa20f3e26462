"""From raw documents to packed training sequences: filter by quality, deduplicate, mask personal data, pack.

Every stage takes (spark, docs, sf_dir), and all but the last preserve the input schema. Each stage's output is
materialized to Parquet on shared storage, so losing an executor only recomputes part of one stage.

    spark-submit corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from shoptrail.llm import jaccard, personal_data, quality
from shoptrail.llm.queries import build_packing_report, read_table
from shoptrail.runtime import build_session, materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled subset of ``docs`` and drop the rows it rejects.

    Null text is scored as an empty string. If there are no usable labels, no rows are dropped.
    """
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_min_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Rows with no words or a null id are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with tags and recompute ``n_chars`` where the text changed. No rows are dropped."""
    masked_df = personal_data.mask_personal_data(
        docs.select("text", struct("*").alias("given"))
    )
    row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = expr("if(text <=> given.text, given.n_chars, length(text))")
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return masked_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk a sequence and an offset within it. Null text is treated as empty."""
    return build_packing_report(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table and return the packed chunks. Empty input gives empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
