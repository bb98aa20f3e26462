import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import queries
from shoptrail.llm.top_k import SortedListIndex, quantize, find_top_inner_products
from tests.builders import collect_sorted_rows
from tests.llm.samples import embeddings


def brute_force_top_k(rows, query_stride, k):
    vectors = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def search(spark, rows, query_stride, k, **block_sizes):
    vectors_df = quantize(embeddings(spark, rows), 256)
    return collect_sorted_rows(
        find_top_inner_products(
            vectors_df.where(f"vec_id % {query_stride} = 0"),
            vectors_df,
            k,
            **block_sizes,
        )
    )


@pytest.mark.parametrize(
    "blocks", [{}, {"candidates_per_block": 40, "queries_per_block": 15}]
)
def test_matches_brute_force_on_ties_and_edge_case_vectors(spark, blocks):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(150, 6)).tolist(),
        *(rng.integers(-1, 2, (80, 6)) / 256).tolist(),
    ]
    vectors += [[2.0] * 6] * 90 + [
        [0.0] * 6,
        [],
        [1.0],
        None,
        [1.0, None],
        [math.nan] * 6,
        [math.inf] * 6,
    ] * 5
    rows = [*enumerate(vectors, -20), (0, vectors[20]), (None, [9.0] * 6)]
    assert search(spark, rows, 5, 5, **blocks) == brute_force_top_k(rows, 5, 5)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [0.5])]],
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert search(spark, rows, 5, 5) == brute_force_top_k(rows, 5, 5)


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(0, [2.0**22, 1 / 256]), (1, [2.0**22, 1 / 256]), (2, [2.0**22, 2 / 256])]
    assert search(spark, rows, 5, 2) == [(0, 1, 2, 2**60 + 2), (0, 2, 1, 2**60 + 1)]
    assert search(spark, [(0, [1e30]), (1, [1e30])], 5, 1) == [(0, 1, 1, 2**63 - 1)]


def test_index_search_terminates_early_with_exact_top_k():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-20, 21, (5000, 3)).astype(float)
    index = SortedListIndex(vectors)
    for query in rng.integers(1, 4, (50, 3)) * rng.choice([-1.0, 1.0], (50, 3)):
        result = index.search(query, 5, np.zeros(len(vectors), bool))
        assert (
            result.rows.tolist()
            == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
        )
        assert result.scored < 0.6 * len(vectors)


def test_exact_top_k_query_matches_brute_force(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.01/embeddings.parquet")
    rows = zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())
    assert collect_sorted_rows(
        queries.exact_top_k(spark, f"{data_root}/sf0.01")
    ) == brute_force_top_k(rows, 50, 5)
