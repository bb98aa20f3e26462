import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shoptrail.llm import embedding_dedup
from shoptrail.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from shoptrail.llm.embedding_dedup import find_near_duplicate_vectors
from tests.builders import collect_sorted_rows
from tests.llm.samples import embeddings, reference_connected_components


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector for each row, with exactly the given cosine similarity to that row."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit_vectors * np.sum(
        orthogonal * unit_vectors, axis=1, keepdims=True
    )
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def brute_force_dedup(vectors):
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [(n, int(adjacency[n].sum()), root, n == root) for n, root in roots.items()]


def test_clusters_duplicates_and_chains_match_brute_force_with_small_tiles(
    spark, salted_joins
):
    rng = np.random.default_rng(1)
    chain = [rng.normal(size=(1, 48))]
    for _ in range(25):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.97))
    center = rng.normal(size=(1, 48))
    isolated = rng.normal(size=(100, 48))
    cluster = random_vectors_at_cosine(rng, np.repeat(center, 200, axis=0), 0.975)
    vectors = rng.permutation(
        np.vstack(
            [*chain, cluster, cluster[:1].repeat(60, 0), isolated, 8 * isolated[:10]]
        )
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())),
        recall=1 - 1e-9,
        vectors_per_side=40,
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors)


def test_adjacent_dense_clusters_with_border_points_match_brute_force(
    spark, salted_joins
):
    rng = np.random.default_rng(4)
    center = np.append(rng.normal(size=47), 0)[None]
    centers = [
        center,
        random_vectors_at_cosine(rng, center, 0.96),
        random_vectors_at_cosine(rng, center, 0.8),
    ]
    boundary_cosine = math.sqrt((1 + 0.95) / 2)
    shells = [
        (0.999, 90),
        (boundary_cosine + 1e-6, 10),
        (boundary_cosine - 1e-6, 10),
        (0.97, 20),
        (0.951, 10),
    ]
    groups = [
        random_vectors_at_cosine(rng, c.repeat(size, 0), cosine)
        for c in centers
        for cosine, size in shells
    ]
    vectors = rng.permutation(
        np.vstack(
            [*groups, center.repeat(5, 0), 1e30 * groups[0][:3], 1e-30 * groups[0][:3]]
        )
    )
    rows = [
        (n, np.trim_zeros(vector, "b").tolist()) for n, vector in enumerate(vectors)
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows), recall=1 - 1e-9, vectors_per_side=100
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(vectors)


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(5)
    original_compare = embedding_dedup.compare_in_tiles
    pair_counts = []
    cluster = random_vectors_at_cosine(
        rng, rng.normal(size=(1, 64)).repeat(6000, 0), 0.995
    )

    def compare_spy(assignments_df, *args):
        bucket_pairs_df = assignments_df.groupBy("bucket").agg(
            expr("count_if(probes) * count_if(resides) AS pairs")
        )
        pair_counts.extend(
            count for (count,) in collect_sorted_rows(bucket_pairs_df, "pairs")
        )
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", compare_spy)
    rows = enumerate(np.vstack([cluster, rng.normal(size=(100, 64))]).tolist())
    expected = [(n, 5999, 0, n == 0) for n in range(6000)] + [
        (n, 0, n, True) for n in range(6000, 6100)
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(embeddings(spark, rows)))
        == expected
    )
    assert sum(pair_counts) < 100 * 6000


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    anchors = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [
            anchors,
            random_vectors_at_cosine(rng, anchors[:1000], 0.9501),
            random_vectors_at_cosine(rng, anchors[1000:], 0.9499),
        ]
    )
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, enumerate(vectors.tolist())))
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.98 * 2000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3e38, 0.0]),
        (21, [1e-40]),
        (21, [1e-40]),
        (22, [-1.0]),
        (None, [1.0]),
    ]
    expected = [(n, 0, n, True) for n in range(len(invalid_vectors))] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(embeddings(spark, rows)))
        == expected
    )
    assert find_near_duplicate_vectors(embeddings(spark, [])).isEmpty()


def test_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ],
        float,
    )
    columns = np.random.default_rng(3).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_multi_probe_needs_fewer_hash_tables_and_buckets_scale_with_input():
    single_probe_tables, multi_probe_tables = (
        CrossPolytopeHash(64, 3, probes).tables_needed(0.95, 0.99) for probes in (1, 6)
    )
    assert multi_probe_tables < 0.6 * single_probe_tables
    assert (
        CrossPolytopeHash.sized_for(10**10, 64).polytopes
        > CrossPolytopeHash.sized_for(10**4, 64).polytopes
    )
