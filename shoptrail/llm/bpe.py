"""Distributed BPE encoding by tree concatenation, and decoding.

A long text is recursively bisected into short leaves, ignoring word boundaries. The leaves are encoded in parallel
and then merged bottom-up: a window around each boundary is re-encoded, and is widened until the token ids at both
of its ends match the existing encodings of the two sides.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length
from xxhash import xxh3_128_hexdigest

from shoptrail.llm.columns import select_id_and_text
from shoptrail.llm.tasks import (
    Batches,
    flatten_lists,
    map_batches,
    map_groups,
    map_text_batches,
    find_run_offsets,
)
from shoptrail.llm.vocabulary import Vocabulary

LEAF_BYTES = 32_768
# Number of tokens that must match at each end of the initial window. A token is at least one byte, and the
# pre-tokenizer regex inspects at most four characters around a split, so tokens beyond this margin are unaffected.
BOUNDARY_MATCH_TOKENS = 16
IDS_PER_SLICE = 1 << 20
# Duplicates of a long row are emitted in batches of this size to spread them across tasks.
REPEATS_PER_BATCH = 256

_LEAF_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "tree": pa.string(), "leaf": pa.int32(), "text": pa.string()}
)


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return (doc_id, ids) for every row, with the same token ids as encoding the whole text in one call.

    A text of at most ``leaf_bytes`` is a single leaf and is encoded without a shuffle. Null and empty texts produce
    no token ids. Duplicate rows and rows with a null id each produce an output row; other columns are ignored.
    Duplicates of a long row are counted before the shuffle and encoded only once.
    """
    if leaf_bytes < 8:
        raise ValueError("a leaf must have room for two characters of four bytes")
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "ids", broadcast_vocab.value.encode(batch["text"])
        )

    def assemble_trees(leaves: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        for start, end in pairwise(offsets):
            yield _assemble_tree(
                leaves.slice(start, end - start), broadcast_vocab.value
            )

    texts_df = select_id_and_text(docs_df)
    is_leaf = octet_length("text") <= leaf_bytes
    key_schema = "doc_id long, tree string, leaf int"
    output_schema = "doc_id long, ids array<int>"
    leaves_df = map_text_batches(
        texts_df.where(~is_leaf),
        lambda batch: _split_into_leaves(batch, leaf_bytes),
        f"{key_schema}, text string",
    )
    leaf_counts_df = leaves_df.groupBy(*leaves_df.columns).agg(
        expr("count(*) AS repeats")
    )
    batched_leaves_df = (
        map_text_batches(
            leaf_counts_df, encode_batch, f"{key_schema}, repeats long, ids array<int>"
        )
        .withColumn(
            "lot", expr(f"explode(sequence(0L, repeats - 1, {REPEATS_PER_BATCH}L))")
        )
        .withColumn("repeats", expr(f"least(repeats - lot, {REPEATS_PER_BATCH})"))
    )
    trees_df = map_groups(
        batched_leaves_df,
        ["tree", "lot"],
        assemble_trees,
        f"{output_schema}, repeats long",
        order=["leaf"],
    )
    long_docs_df = trees_df.selectExpr("*", "explode(sequence(1L, repeats))").select(
        "doc_id", "ids"
    )
    return map_text_batches(
        texts_df.where(is_leaf), encode_batch, output_schema
    ).unionByName(long_docs_df)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode every (doc_id, ids) row to (doc_id, ids, text). Special tokens are included in the text.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            end_offsets = np.cumsum(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), dtype=np.int64
            )
            for start, end in pairwise(find_run_offsets(end_offsets // IDS_PER_SLICE)):
                batch_slice = batch.slice(start, end - start)
                yield batch_slice.append_column(
                    "text", broadcast_vocab.value.decode(batch_slice["ids"])
                )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return map_batches(
        ids_df, decode_batches, "doc_id long, ids array<int>, text string"
    )


def bisect_utf8(content: bytes, leaf_bytes: int) -> Iterator[bytes]:
    """Recursively bisect UTF-8 text at character boundaries until every chunk is at most ``leaf_bytes``."""
    if len(content) <= leaf_bytes:
        yield content
        return
    middle = len(content) // 2
    while _is_continuation_byte(content[middle]):
        middle -= 1
    yield from bisect_utf8(content[:middle], leaf_bytes)
    yield from bisect_utf8(content[middle:], leaf_bytes)


def merge_encoded_leaves(
    leaves: Sequence[np.ndarray], vocabulary: Vocabulary
) -> np.ndarray:
    """Merge the token ids of consecutive leaves into the token ids of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return _merge_at_boundary(
        merge_encoded_leaves(leaves[:middle], vocabulary),
        merge_encoded_leaves(leaves[middle:], vocabulary),
        vocabulary,
    )


def _merge_at_boundary(
    left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Concatenate two token sequences, re-encoding a window around their boundary.

    A sequence is a valid BPE encoding if and only if every adjacent token pair is. Once the window matches both
    sides at its ends, every adjacent pair comes from one of three valid encodings: left, window or right.
    """
    token_bytes = vocabulary.spellings
    margin = max(BOUNDARY_MATCH_TOKENS, vocabulary.longest_added_token)
    while True:
        start, end = max(len(left) - 2 * margin, 0), min(2 * margin, len(right))
        while _is_continuation_byte(token_bytes[left[start]][0]):
            start -= 1
        while end < len(right) and _is_continuation_byte(token_bytes[right[end]][0]):
            end += 1
        text = b"".join(
            token_bytes[token] for token in (*left[start:], *right[:end])
        ).decode()
        window = vocabulary.encode_one(text)
        left_matches = start == 0 or np.array_equal(
            window[:margin], left[start : start + margin]
        )
        right_matches = end == len(right) or np.array_equal(
            window[-margin:], right[end - margin : end]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], window, right[end:]])
        margin *= 2


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _split_into_leaves(batch: pa.RecordBatch, leaf_bytes: int) -> pa.RecordBatch:
    """Split each text into leaves. Tree ids use a content hash, not row position, so task retries are deterministic."""
    leaves = []
    for doc_id, content in zip(
        batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()
    ):
        tree_id = f"{doc_id}:{xxh3_128_hexdigest(content)}"
        for leaf_index, chunk in enumerate(bisect_utf8(content, leaf_bytes)):
            leaves.append(
                {"doc_id": doc_id, "tree": tree_id, "leaf": leaf_index, "text": chunk}
            )
    return pa.RecordBatch.from_pylist(leaves, _LEAF_SCHEMA)


def _assemble_tree(leaves: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    ids, offsets = flatten_lists(leaves["ids"])
    merged_ids = pa.array(
        [merge_encoded_leaves(np.split(ids, offsets[1:-1]), vocabulary)],
        pa.list_(pa.int32()),
    )
    return pa.record_batch(
        {
            "doc_id": leaves["doc_id"][:1],
            "ids": merged_ids,
            "repeats": leaves["repeats"][:1],
        }
    )
