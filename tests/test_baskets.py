"""Tests that compare market basket analysis with brute-force enumeration."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest

from shoptrail.operators import products
from shoptrail.queries import shoppers
from tests.builders import action, collect_sorted_rows, typed_actions
from tests.plain_sql import fetch_rows


def orders(spark, baskets):
    return typed_actions(
        spark,
        [action(order_product_ids=",".join(map(str, basket))) for basket in baskets],
    )


@pytest.mark.parametrize("narrow", [1, 4])
def test_co_purchases_in_large_baskets_match_all_pairs_enumeration(
    spark, monkeypatch, narrow
):
    monkeypatch.setattr(products, "FAMILIES_PER_BLOCK", 7)
    rng = Random(11)
    baskets = [rng.choices(range(60), k=rng.randint(1, 4)) for _ in range(300)]
    baskets += (
        [rng.sample(range(120), 40) for _ in range(4)]
        + [range(100, 180)] * 2
        + [[1, 2]] * 30
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(set(basket), 2)
    )
    expected = []
    for product_id in range(180):
        co_purchases = sorted(
            (-count, other_id)
            for (left_id, other_id), count in pair_counts.items()
            if left_id == product_id and count > 1
        )
        expected += [
            (product_id, rank, other_id, -neg_count)
            for rank, (neg_count, other_id) in enumerate(co_purchases[:5], 1)
        ]
    actual_df = products.ordered_together(orders(spark, baskets), narrow=narrow)
    assert (
        collect_sorted_rows(actual_df, "product_id", "rn", "other_id", "together")
        == expected
    )


def test_huge_orders_are_not_exploded_into_all_pairs(spark):
    actual_df = products.ordered_together(
        orders(spark, [range(30_000), range(10_000, 40_000)])
    )
    assert collect_sorted_rows(
        actual_df.selectExpr("count(*)", "min(other_id)", "max(other_id)")
    ) == [(100_000, 10_000, 10_005)]


def test_frequent_itemsets_match_levelwise_search(spark, odd_dir):
    baskets = [
        set(ids)
        for (ids,) in fetch_rows(odd_dir, "SELECT order_category_ids FROM actions")
        if ids
    ]
    categories, expected, itemsets = set().union(*baskets), [], [()]
    while itemsets:
        candidates = [
            (*ids, category)
            for ids in itemsets
            for category in categories
            if not ids or category > ids[-1]
        ]
        counts = {
            ids: sum(basket.issuperset(ids) for basket in baskets) for ids in candidates
        }
        itemsets = [
            ids
            for ids, count in counts.items()
            if count >= 5 and count * 500 >= len(baskets)
        ]
        expected += [
            (",".join(map(str, ids)), len(ids), counts[ids], counts[ids] / len(baskets))
            for ids in itemsets
        ]
    assert collect_sorted_rows(
        shoppers.frequent_category_sets(spark, odd_dir)
    ) == sorted(expected)


def test_itemset_at_exactly_min_support_is_frequent(spark):
    id_lists = ["10,9,2,2"] * 7 + ["3,2"] * 6 + ["4"] * 57
    actions_df = typed_actions(
        spark, [action(order_category_ids=ids) for ids in id_lists]
    )
    actual = dict(
        collect_sorted_rows(
            products.frequent_category_sets(actions_df, one_in=10),
            "categories",
            "baskets",
        )
    )
    assert actual == {
        "4": 57,
        "2": 13,
        "9": 7,
        "10": 7,
        "2,9": 7,
        "2,10": 7,
        "9,10": 7,
        "2,9,10": 7,
    }
    assert products.frequent_category_sets(actions_df.limit(3)).isEmpty()
