import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from shoptrail.llm import jaccard, prefix_lists, queries
from shoptrail.llm.set_relations import BlockedIndex, find_similar_sets
from shoptrail.llm.tasks import sizes_to_offsets
from tests.builders import collect_sorted_rows
from tests.llm.samples import (
    documents,
    replace_random_words,
    random_text,
    reference_connected_components,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_dedup(rows, threshold_percent=75, width=5):
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return sorted(
        (doc_id, len(shingle_set), roots[doc_id], degrees[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    )


@pytest.fixture(scope="module")
def corpus():
    """Near-duplicate clusters around the threshold, a long chain, a shared passage, exact duplicates and edge cases."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\t",
        "One",
        "one ",
        "ONE two",
        "one\x0btwo",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += ["x " * 900, "x " * 5]
    for num_words, cluster_size in [
        (12, 10),
        (40, 30),
        (150, 120),
        (900, 25),
        (20_000, 2),
    ]:
        base = random_text(rng, num_words)
        texts += [
            replace_random_words(rng, base, rng.randint(0, 1 + num_words // 40))
            for _ in range(cluster_size)
        ]
    chain = random_text(rng, 700).split()
    passage = random_text(rng, 80)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 10)]
    texts += [
        f"{random_text(rng, rng.randint(1, 60))} {passage}" for _ in range(80)
    ] + [passage] * 40
    unique_words = [f"w{i}" for i in range(104)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:79]),
        " ".join(unique_words[26:]),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (7, texts[12]), (None, passage)]


def test_components_and_degrees_match_brute_force(spark, corpus):
    assert collect_sorted_rows(
        jaccard.find_similar_documents(documents(spark, corpus))
    ) == brute_force_dedup(corpus)


def test_split_prefix_lists_and_small_tiles_match_brute_force(
    spark, corpus, monkeypatch, salted_joins
):
    monkeypatch.setattr(prefix_lists, "SPLIT_LEVEL", 2)
    result_df = jaccard.find_similar_documents(
        documents(spark, corpus), 0.6, shingle_words=7, shingles_per_side=4000
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(corpus, 60, 7)


def test_drop_near_duplicates_keeps_one_row_per_component(spark, corpus, salted_joins):
    input_df = documents(spark, corpus + corpus[:50])
    deduplicated_df = jaccard.drop_near_duplicates(input_df)
    root_ids = [
        doc_id for doc_id, _, root, _ in brute_force_dedup(corpus) if doc_id == root
    ]
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "row") == [
        (n, dict(corpus)[n], "other") for n in [None, *root_ids]
    ]


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original_compare = jaccard.compare_in_tiles
    pair_counts = []
    base_text = random_text(rng, 200)
    rows = enumerate(
        [*(replace_random_words(rng, base_text, 3) for _ in range(5000)), base_text]
    )

    def compare_spy(assignments_df, *args):
        bucket_pairs_df = assignments_df.groupBy("bucket").agg(
            expr("count_if(probes) * count_if(resides) AS pairs")
        )
        pair_counts.extend(
            count for (count,) in collect_sorted_rows(bucket_pairs_df, "pairs")
        )
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(jaccard, "compare_in_tiles", compare_spy)
    components_df = jaccard.find_similar_documents(
        documents(spark, rows), count_links=False
    )
    assert collect_sorted_rows(components_df.groupBy("component_id").count()) == [
        (0, 5001)
    ]
    assert sum(pair_counts) < 10 * 5000


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert collect_sorted_rows(
        jaccard.find_similar_documents(documents(spark, rows))
    ) == brute_force_dedup(rows)


def build_index(sets):
    return BlockedIndex(
        np.concatenate([sorted(s) for s in sets]),
        sizes_to_offsets([len(s) for s in sets]),
    )


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 5), Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)],
)
def test_pruning_within_tile_matches_brute_force(threshold):
    rng = random.Random(2)
    for _ in range(40):
        bases = [set(rng.sample(range(60), rng.randint(1, 30))) for _ in range(4)]
        sets = [
            rng.choice(bases) ^ set(rng.sample(range(60), rng.randint(0, 5))) or {0}
            for _ in range(50)
        ]
        probe_mask = np.array([rng.random() < 0.7 for _ in sets])
        actual = sorted(
            (probe, matches.tolist())
            for probe, matches in find_similar_sets(
                build_index(sets), probe_mask, threshold
            )
        )
        assert actual == [
            (
                probe,
                [
                    n
                    for n, s in enumerate(sets)
                    if len(s & sets[probe]) >= threshold * len(s | sets[probe])
                ],
            )
            for probe in np.flatnonzero(probe_mask)
        ]


def test_prunes_candidates_by_position_and_reuses_search_for_similar_sets():
    mostly_rare = set(range(100, 110)) | set(range(10))
    assert build_index([set(range(20)), mostly_rare, set(range(10, 30))]).candidates(
        0, Fraction(3, 4)
    ).tolist() == [0]

    index = build_index([set(range(100)) - {missing} for missing in range(30)])
    search_calls = []
    original_search = index.search
    index.search = lambda probe, threshold: search_calls.append(
        probe
    ) or original_search(probe, threshold)
    assert [
        len(matches)
        for _, matches in find_similar_sets(index, np.ones(30, bool), Fraction(3, 4))
    ] == [30] * 30
    assert search_calls == [0]


def test_query_matches_brute_force(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.001/documents.parquet")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    assert collect_sorted_rows(
        queries.jaccard_join(spark, f"{data_root}/sf0.001")
    ) == brute_force_dedup(rows)
