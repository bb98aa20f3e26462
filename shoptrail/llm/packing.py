"""Pack tokenized documents into fixed-length training sequences.

The whole corpus is treated as one bin packing problem. Spark builds a histogram of chunk lengths, `packing_plan`
solves it, and each chunk is assigned a position from its rank by length. A very common length does not become a
hot key, because the ranks come from a range-partitioned sort.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, struct

from shoptrail.llm.columns import select_id_and_text
from shoptrail.llm.packing_plan import plan_sequences
from shoptrail.llm.tasks import (
    flatten_lists,
    map_text_batches,
    concat_ranges,
    sizes_to_offsets,
)
from shoptrail.llm.vocabulary import Vocabulary
from shoptrail.operators.skew import add_global_row_number
from shoptrail.runtime import materialize_to_parquet

CAPACITY = 1024
END_OF_DOCUMENT = 2
TOKEN_DTYPE = np.dtype("<u4")

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``eod_token_id`` and split it into (doc_id, piece, start, length, tokens) chunks.

    Only documents longer than ``capacity`` are split, and every chunk except the first is then full. ``tokens``
    holds little-endian unsigned 32-bit ids. A null or empty text yields only ``eod_token_id``. Duplicate rows and
    rows with a null id are treated as ordinary documents; other columns are ignored.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def chunk_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = flatten_lists(
            broadcast_vocabulary.value.encode(rows["text"])
        )
        tokens = np.insert(token_ids, offsets[1:], eod_token_id).astype(TOKEN_DTYPE)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(rows)), chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        end = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        length = np.minimum(end, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(length) * TOKEN_DTYPE.itemsize),
            pa.py_buffer(tokens),
        ]
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "tokens": pa.Array.from_buffers(
                    pa.large_binary(), len(chunk_idx), buffers
                ).cast(pa.binary()),
            }
        )

    return map_text_batches(
        select_id_and_text(documents),
        chunk_batch,
        "doc_id long, piece int, start long, length long, tokens binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each (doc_id, piece, length, ...) row a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Dominating sets are packed first and the remainder by best-fit decreasing. Chunks of equal length are placed in
    (doc_id, piece) order, and duplicate rows each get their own position. All columns are carried through one
    materialization and one sort; existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives
    an empty result.
    """
    chunks = materialize_to_parquet(chunks.drop("sequence_id", "offset"), "pieces")
    # There are only capacity valid lengths, so one extra row is enough for the planner to reject invalid input.
    histogram = dict(
        chunks.groupBy("length").agg(count("*")).limit(capacity + 1).collect()
    )
    slots = chunks.sparkSession.createDataFrame(_build_slot_table(histogram, capacity))

    ranked = add_global_row_number(
        chunks.select(struct("*").alias("row")),
        ["row.length", "row.doc_id", "row.piece"],
        "rank",
    )
    join_condition = expr(
        "row.length = length AND rank BETWEEN first_rank AND last_rank"
    )
    return ranked.join(broadcast(slots), join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks, which must include ``tokens``, into (sequence_id, doc_ids, lengths, tokens)."""
    grouped = packed_chunks.groupBy("sequence_id").agg(
        expr(
            "sort_array(collect_list(struct(offset, doc_id, length, tokens))) AS pieces"
        )
    )
    return grouped.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        "aggregate(pieces.tokens, X'', (joined, tokens) -> concat(joined, tokens)) AS tokens",
    )


def _build_slot_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table with one row per run of each packing pattern and the rank range of its chunks.

    Regardless of corpus size, there are a few patterns per length and at most sqrt(2 * capacity) lengths in each.
    """
    lengths = sorted(filter(None, histogram))
    next_rank = dict(
        zip(
            lengths,
            (sizes_to_offsets([histogram[length] for length in lengths]) + 1).tolist(),
        )
    )
    slots, first_sequence = [], 0
    for runs, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length] - 1,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
