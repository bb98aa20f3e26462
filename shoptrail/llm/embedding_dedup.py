"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is indexed in one bucket per table and probes a few.
Only ids are shuffled to the buckets; vectors are joined in for buckets that contain a candidate pair. A pair is
counted in the first table where it collides, which each task can determine locally, so links are counted exactly
once without materializing an edge list. Links within a dense cluster of near-duplicates are derived by
`vector_cores`, at a cost linear in the cluster size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, when

from shoptrail.llm.columns import is_finite_vector
from shoptrail.llm.cross_polytope import CrossPolytopeHash
from shoptrail.llm.tasks import Batches, map_batches, to_padded_matrix
from shoptrail.llm.tiles import LinkAccumulator, compare_in_tiles, assign_components
from shoptrail.llm.vector_cores import find_cores, route_around_cores
from shoptrail.runtime import materialize_to_parquet

MIN_COSINE = 0.95
TARGET_RECALL = 0.995
VECTORS_PER_SIDE = 1024
PAIRS_PER_BATCH = 1 << 19
COMPONENTS_PER_BATCH = 1 << 16


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    vectors_per_side: int = VECTORS_PER_SIDE,
    seed: int = 0,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept): each vector's link count and the smallest id in its component.

    Pairs below ``min_cosine`` are never linked. A pair exactly at the threshold is found with probability ``recall``
    regardless of input size, and more similar pairs with higher probability. Vectors that are null, empty or zero,
    or contain a null or non-finite value, have no links. Shorter vectors are zero-padded. Rows with a null id are
    dropped, duplicate ids are reduced to their smallest valid vector, and other columns are ignored.
    """
    is_valid = is_finite_vector("embedding") & exists("embedding", lambda x: x != 0)
    fingerprinted = materialize_to_parquet(
        embeddings.select(
            col("vec_id").cast("long").alias("id"),
            when(is_valid, col("embedding")).alias("vector"),
        )
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .selectExpr(
            "*",
            "if(vector IS NULL, NULL, struct(xxhash64(vector), xxhash64(1, vector))) AS fingerprint",
        ),
        "vectors",
    )
    distinct_vectors = materialize_to_parquet(
        fingerprinted.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            expr("min(id) AS id"),
            expr("count(*) AS copies"),
            expr("first(vector) AS vector"),
        ),
        "distinct-vectors",
    )
    num_vectors, dimensions = distinct_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    hash_family = CrossPolytopeHash.sized_for(num_vectors, dimensions, seed=seed)
    num_tables = hash_family.tables_needed(min_cosine, recall)

    bucket_assignments = map_batches(
        distinct_vectors.select("id", "vector"),
        lambda batches: _assign_buckets(batches, hash_family, num_tables),
        "bucket long, id long, resides boolean",
    )
    bucket_assignments = materialize_to_parquet(bucket_assignments, "buckets")
    cores = find_cores(distinct_vectors, bucket_assignments, min_cosine)
    link_counts = compare_in_tiles(
        route_around_cores(bucket_assignments, cores).selectExpr("*", "1 AS load"),
        distinct_vectors.join(cores, "id", "left").selectExpr(
            "id", "copies", "vector", "coalesce(root, id) AS core"
        ),
        lambda rows, tile_bounds: [
            _verify_candidates(rows, tile_bounds, hash_family, min_cosine)
        ],
        vectors_per_side,
    )
    return assign_components(
        fingerprinted.select("id", "fingerprint"),
        distinct_vectors,
        link_counts.unionByName(cores),
    ).selectExpr("id AS vec_id", "n_links", "component_id", "id = component_id AS kept")


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow without changing cosines."""
    matrix = to_padded_matrix(vectors, width).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_buckets(
    batches: Batches, hash_family: CrossPolytopeHash, tables: int
) -> Batches:
    batch_size = max(COMPONENTS_PER_BATCH // hash_family.width, 1)
    for rows in (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        vectors = _to_scaled_matrix(rows["vector"], hash_family.width)
        buckets = np.stack(
            [hash_family.buckets(vectors, table) for table in range(tables)], axis=1
        )
        ids = np.repeat(rows["id"].to_numpy(), buckets[0].size)
        is_primary = np.arange(buckets.size) % buckets.shape[2] == 0
        yield pa.record_batch(
            {"bucket": buckets.ravel(), "id": ids, "resides": is_primary}
        )


def _verify_candidates(
    rows: pa.RecordBatch,
    tile_bounds: np.ndarray,
    hash_family: CrossPolytopeHash,
    min_cosine: float,
) -> pa.RecordBatch:
    vectors = _to_scaled_matrix(rows["vector"], hash_family.width)
    buckets = rows["bucket"].to_numpy()
    accumulator = LinkAccumulator(rows)
    table_ids = hash_family.table_of(np.maximum(buckets, ~buckets))
    for pairs in _find_similar_pairs(rows, tile_bounds, vectors, min_cosine):
        for table in range(table_ids.max() + 1):
            in_table = table_ids[pairs[0]] == table
            accumulator.add(*pairs[:, in_table])
            pairs = pairs[:, ~in_table]
            if not pairs.size:
                break
            pairs = pairs[:, ~hash_family.meet(vectors, *pairs, table)]
    return accumulator.result()


def _find_similar_pairs(
    rows: pa.RecordBatch,
    tile_bounds: np.ndarray,
    vectors: np.ndarray,
    min_cosine: float,
) -> Iterator[np.ndarray]:
    """Yield each tile's verified pairs in bounded batches, skipping same-core pairs. The smaller id is the query."""
    is_query, is_indexed = (
        rows[side].to_numpy(zero_copy_only=False) for side in ("probes", "resides")
    )
    norms = np.linalg.norm(vectors, axis=1)
    core_ids = rows["core"].to_numpy()
    buffer, num_buffered = [], 0
    for start, end in pairwise(tile_bounds):
        left = start + is_query[start:end].nonzero()[0]
        right = start + is_indexed[start:end].nonzero()[0]
        cosines = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
        is_candidate = (left[:, None] < right) & (
            core_ids[left, None] != core_ids[right]
        )
        matched_left, matched_right = (is_candidate & (cosines >= min_cosine)).nonzero()
        if len(matched_left):
            buffer.append(np.stack([left[matched_left], right[matched_right]]))
            num_buffered += len(matched_left)
        if buffer and (num_buffered >= PAIRS_PER_BATCH or end == tile_bounds[-1]):
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
