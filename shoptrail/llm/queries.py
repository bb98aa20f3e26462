"""Predefined corpus queries. Each takes a session and a directory of ``<table>.parquet``, and reads full tables.

When an operator returns texts, spans or ids, its query reports their counts and digests.
"""

from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, sha2, size, transform

from shoptrail.llm import (
    bpe,
    credentials,
    embedding_dedup,
    jaccard,
    packing,
    personal_data,
    quality,
    top_k,
)
from shoptrail.llm.archive_reader import read_archives
from shoptrail.llm.archive_writer import write_archives
from shoptrail.llm.vocabulary import Vocabulary
from shoptrail.llm.warc_records import PAGE_URN_PREFIX
from shoptrail.runtime import new_work_folder

QUANTIZATION_SCALE = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, embeddings or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reference_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Read a query's brute-force (all-pairs) DuckDB reference SQL, stored next to this module."""
    return Path(__file__).with_name(f"{query.__name__}.sql").read_text("utf-8")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's high-confidence secrets by kind, and all spans, including linked credential parts."""
    detections = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections,
        [detector.kind for detector in credentials.DETECTORS if not detector.weak],
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product after quantization."""
    vectors = top_k.quantize(
        read_table(spark, data_dir, "embeddings"), QUANTIZATION_SCALE
    )
    return top_k.find_top_inner_products(
        vectors.where(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0"), vectors, NUM_NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels that are not held out, and report each document's quality score and predicted label."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        documents, read_table(spark, data_dir, "labels")
    )
    predicted = (col("score") >= quality.MIN_SCORE).cast("int")
    return quality.score_documents(documents, model).select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and report the placement of each document chunk."""
    return build_packing_report(read_table(spark, data_dir, "documents"))


def build_packing_report(documents: DataFrame) -> DataFrame:
    """Report each chunk's position in its document, the CRC-32 of its token ids, and its sequence and offset."""
    chunks = packing.chunk_documents(documents, Vocabulary.load())
    return packing.pack_chunks(
        chunks.selectExpr("* EXCEPT (tokens)", "crc32(tokens) AS ids_crc32")
    )


def bpe_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, and digests of its token ids and of the text decoded from them."""
    vocabulary = Vocabulary.load()
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts of emails, IP addresses, cards and phone numbers, and all personal data spans."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(
        detections,
        [
            recognizer.kind
            for recognizer in personal_data.RECOGNIZERS
            if recognizer.base
        ],
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count, near-duplicate group and number of direct matches."""
    return jaccard.find_similar_documents(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's near-duplicate count, its group, and whether it is the group's representative."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages with payload deduplication, and list the records in the resulting packages."""
    packages = write_archives(
        read_table(spark, data_dir, "pages"), new_work_folder(spark, "archives")
    )
    return read_archives(packages).selectExpr(
        f"bigint(replace(record_id, '{PAGE_URN_PREFIX}')) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"bigint(replace(refers_to, '{PAGE_URN_PREFIX}')) AS refers_to",
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarise (doc_id, spans) as a count per base kind, a digest of the base spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", labels)

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
