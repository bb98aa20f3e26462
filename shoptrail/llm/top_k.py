"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2001). Candidates and queries are both
hash-partitioned into blocks by id, so neither side is broadcast and duplicate vectors cause no skew. Each pair of
blocks is searched independently, and only its local top-k results go into the final ranking.
"""

from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, transform

from shoptrail.llm.columns import is_finite_vector
from shoptrail.llm.tasks import Batches, map_groups, to_padded_matrix
from shoptrail.operators.skew import top_n_per_group
from shoptrail.runtime import materialize_to_parquet

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 8192
INITIAL_SEARCH_DEPTH = 8

_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return a materialized (vec_id, vector) table, mapping each component x of ``embedding`` to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored.
    """
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_df = embeddings.where(
        col("vec_id").isNotNull() & is_finite_vector("embedding")
    )
    vectors = valid_df.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    return materialize_to_parquet(
        vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs must be in the format returned by `quantize`. Self-matches are excluded, and ties go to the smaller
    id. Shorter vectors are zero-padded. Scores are clipped to the int64 range.
    """
    num_candidate_blocks = max(ceil(candidates.count() / candidates_per_block), 1)
    num_query_blocks = max(ceil(queries.count() / queries_per_block), 1)

    def assign_blocks(
        df: DataFrame,
        is_query: bool,
        hash_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "vec_id",
            "vector",
            f"{is_query} AS is_query",
            f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {hash_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )

    def search_blocks(batch: pa.RecordBatch, offsets: np.ndarray) -> Batches:
        for start, end in pairwise(offsets):
            yield _search_block(batch.slice(start, end - start), k)

    blocked_vectors = assign_blocks(
        candidates,
        False,
        "block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    ).unionByName(
        assign_blocks(
            queries,
            True,
            "query_block",
            num_query_blocks,
            "block",
            num_candidate_blocks,
        )
    )
    schema = "query_id long, vec_id long, score long"
    local_top_k = map_groups(
        blocked_vectors,
        ["block", "query_block"],
        search_blocks,
        schema,
        order=["vec_id"],
    )
    ranked = top_n_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class TopKResult(NamedTuple):
    """The top row indices and their scores in descending score order, and the number of rows scored to find them."""

    rows: np.ndarray
    scores: np.ndarray
    scored: int


class SortedListIndex:
    """An index over a matrix that lists, for each dimension, the row indices sorted by that component."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1, kind="stable")
        self.lists = np.stack([ascending[:, ::-1], ascending])

    def search(self, query: np.ndarray, k: int, excluded: np.ndarray) -> TopKResult:
        """Return the top ``k`` rows, scanning the lists best-first in doubling strides and scoring each row once.

        The components at the current depth give an upper bound on the score of any unseen row. The scan stops
        once no unseen row could displace the kth result, even by winning a tie with a lower row index.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        directions = (query[dimensions] < 0).astype(int)
        unseen = ~excluded
        rows = np.empty(0, int)
        scores = np.empty(0, np.int64)
        depth = 0
        stride = INITIAL_SEARCH_DEPTH
        num_scored = 0
        while unseen.any():
            entries = self.lists[directions, dimensions, depth : depth + stride]
            prev_unseen = unseen.copy()
            unseen[entries] = False
            new_rows = np.flatnonzero(prev_unseen & ~unseen)
            rows = np.append(rows, new_rows)
            scores = np.append(scores, _clip_to_int64(self.vectors[new_rows] @ query))
            rows, scores = _select_top_k(rows, scores, k)
            depth = depth + stride
            stride = stride * 2
            num_scored = num_scored + len(new_rows)

            upper_bound = _clip_to_int64(
                self.vectors[entries[:, -1], dimensions][None] @ query[dimensions]
            )[0]
            if len(rows) == k and (upper_bound, -unseen.argmax()) < (
                scores[-1],
                -rows[-1],
            ):
                break
        return TopKResult(rows, scores, num_scored)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        meets_threshold = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_threshold]
        scores = scores[meets_threshold]
    top_indices = np.lexsort((rows, ~scores))[:k]
    return rows[top_indices], scores[top_indices]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


def _search_block(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    width = max(batch["vector"].value_lengths().to_numpy().max(), 1)
    vectors = to_padded_matrix(batch["vector"], width)
    # float64 multiplies fastest and is exact up to 2**53. Beyond that, fall back to arbitrary-precision Python ints.
    float_vectors = vectors.astype(np.float64)
    vectors = (
        float_vectors
        if np.abs(float_vectors).max() ** 2 * width < 2**53
        else vectors.astype(object)
    )

    ids = batch["vec_id"].to_numpy()
    is_query = batch["is_query"].to_numpy(zero_copy_only=False)
    candidate_ids = ids[~is_query]
    index = SortedListIndex(vectors[~is_query])
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(ids[is_query], vectors[is_query]):
        top_k = index.search(query, k, excluded=candidate_ids == query_id)
        results.append(
            np.stack(
                [
                    np.full(len(top_k.rows), query_id),
                    candidate_ids[top_k.rows],
                    top_k.scores,
                ]
            )
        )
    return pa.record_batch(list(np.hstack(results)), ["query_id", "vec_id", "score"])
