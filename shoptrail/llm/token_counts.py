"""Count tokens per document in flat token files, which contain token ids and separators but no index.

Files are read in fixed-size blocks, regardless of file size and document boundaries. Each block reports only its
separator positions. A prefix scan over the per-block summaries then gives each block the number of preceding
documents and the end position of the last one, which resolves documents that span blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from shoptrail.llm.storage import open_random_access
from shoptrail.llm.tasks import Batches, map_batches, repartition_for_compute
from shoptrail.runtime import materialize_to_parquet

BLOCK_TOKENS = 1 << 21


def count_document_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return (path, ordinal, start, n_tokens, terminated) for each document in ``files``, a table of (path, size).

    ``token_type`` is a NumPy dtype. ``ordinal`` is the document's zero-based index in its file, and ``start`` is
    its offset in tokens. ``n_tokens`` excludes the separator, so two consecutive separators delimit an empty
    document. Tokens after a file's last separator form a document with ``terminated`` set to false. Empty files
    and rows with nulls are skipped, duplicate rows are read once, and a file that ends mid-token raises an error.
    """
    token_dtype = np.dtype(token_type)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"{token_type} cannot hold the separator {separator}")
    block_bytes = block_tokens * token_dtype.itemsize
    blocks = (
        files.selectExpr("path", "bigint(size) AS size")
        .where("path IS NOT NULL AND size > 0")
        .distinct()
        .selectExpr("*", f"explode(sequence(0L, size - 1, {block_bytes}L)) AS offset")
    )

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_pylist():
                yield _scan_block(
                    **block,
                    block_bytes=block_bytes,
                    tokens=token_dtype,
                    separator=separator,
                )

    schema = "path string, offset long, ends array<long>, documents long, last_end long, is_cut_off boolean"
    scanned = materialize_to_parquet(
        map_batches(
            repartition_for_compute(blocks, "path", "offset"), scan_blocks, schema
        ),
        "separators",
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned.select(
        "path",
        "offset",
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    spans = "transform(ends, (end, i) -> struct(if(i = 0, end_before, ends[i - 1]) + 1 AS start, end AS end))"
    return (
        scanned.join(prefix_stats, ["path", "offset"])
        .selectExpr(
            "path",
            "documents",
            "documents_before",
            "is_cut_off",
            f"posexplode({spans}) AS (place, span)",
        )
        .selectExpr(
            "path",
            "documents_before + place AS ordinal",
            "span.start",
            "span.end - span.start AS n_tokens",
            "NOT (is_cut_off AND place = documents - 1) AS terminated",
        )
    )


def summarize_by_file(counts: DataFrame) -> DataFrame:
    """Return document count, token count and maximum document length per file, plus a grand total with a null path."""
    return counts.rollup("path").agg(
        expr("count(*) AS n_documents"),
        expr("sum(n_tokens) AS n_tokens"),
        expr("max(n_tokens) AS longest"),
    )


def _scan_block(
    path: str,
    size: int,
    offset: int,
    block_bytes: int,
    tokens: np.dtype,
    separator: int,
) -> pa.RecordBatch:
    read_size = min(block_bytes, size - offset)
    with open_random_access(path) as file:
        data = file.read_at(read_size, offset)
    if len(data) != read_size or size % tokens.itemsize:
        raise ValueError(
            f"{path} is cut short or does not hold whole tokens of {tokens.itemsize} bytes"
        )
    token_ids = np.frombuffer(data, tokens)
    ends = np.flatnonzero(token_ids == separator) + offset // tokens.itemsize
    is_unterminated = bool(offset + read_size == size and token_ids[-1] != separator)
    if is_unterminated:
        ends = np.append(ends, size // tokens.itemsize)
    return pa.record_batch(
        {
            "path": [path],
            "offset": [offset],
            "ends": pa.array([ends], pa.list_(pa.int64())),
            "documents": [len(ends)],
            "last_end": [ends.max(initial=-1)],
            "is_cut_off": [is_unterminated],
        }
    )
