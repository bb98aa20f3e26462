"""Product conversion and market basket analysis. A basket is the set of distinct ids in one order."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from shoptrail.functions.labels import join_with_commas
from shoptrail.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    top_n_per_group,
)
from shoptrail.runtime import checkpoint, get_shuffle_partitions

# Baskets with up to this many products are exploded directly into product pairs.
MAX_SMALL_BASKET_SIZE = 16
FAMILIES_PER_BLOCK = 500


def product_conversion(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Count clicks, ordered units, paid units and buyers for every product in the catalog or the log."""
    product_events = actions.selectExpr(
        "user_id",
        "size(order_product_ids) AS ordered",
        "posexplode(concat(array(click_product_id), order_product_ids, pay_product_ids)) AS (place, product_id)",
    )
    count_exprs = {
        "clicks": "count_if(place = 0)",
        "ordered_units": "count_if(place > 0 AND place <= ordered)",
        "paid_units": "count_if(place > ordered)",
        "buyers": "count(DISTINCT if(place > ordered, user_id, NULL))",
    }
    activity = (
        product_events.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    catalog = products.selectExpr("product_id", "product_name", "true AS in_catalog")
    report = catalog.join(activity, "product_id", "full").fillna(
        {"in_catalog": False, **dict.fromkeys(count_exprs, 0)}
    )
    return report.selectExpr("*", "try_divide(paid_units, clicks) AS paid_per_click")


def _extract_baskets(actions: DataFrame, ids: str) -> DataFrame:
    return actions.where(f"size({ids}) > 0").selectExpr(
        f"sort_array(array_distinct({ids})) AS items"
    )


def frequent_category_sets(
    actions: DataFrame, min_baskets: int = 5, one_in: int = 500
) -> DataFrame:
    """Return the category itemsets found in at least ``min_baskets`` baskets with support of at least 1/``one_in``."""
    baskets = checkpoint(_extract_baskets(actions, "order_category_ids"))
    basket_count = baskets.count()
    min_count = max(min_baskets, -(-basket_count // one_in))
    # Subtract 0.5 so that floating-point error cannot drop an itemset that is exactly at the threshold.
    min_support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    num_partitions = get_shuffle_partitions(actions.sparkSession)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets.where(lit(basket_count >= min_count)))
        .freqItemsets
    )
    return itemsets.select(
        join_with_commas("sort_array(items)").alias("categories"),
        F.expr("size(items) AS set_size"),
        F.expr("freq AS baskets"),
        F.expr(f"try_divide(freq, {basket_count}) AS support"),
    )


def ordered_together(
    actions: DataFrame,
    size: int = 5,
    min_together: int = 2,
    narrow: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each product's top ``size`` co-occurring products, with confidence and lift. The counts are exact.

    Identical baskets are aggregated first. Baskets of up to ``narrow`` items are exploded into a bounded number
    of pairs per product. Larger baskets are not exploded into pairs; `_add_large_basket_counts` handles them.
    """
    baskets = checkpoint(
        _extract_baskets(actions, "order_product_ids")
        .groupBy("items")
        .agg(F.expr("count(*) AS orders"))
    )
    product_counts = checkpoint(
        baskets.selectExpr("explode(items) AS product_id", "orders")
        .groupBy("product_id")
        .agg(F.expr("sum(orders) AS holding"))
        .where(f"holding >= {min_together}")
    )
    pair_counts = (
        baskets.where(f"size(items) BETWEEN 2 AND {narrow}")
        .selectExpr("explode(items) AS product_id", "items", "orders")
        .selectExpr(
            "product_id",
            "explode(array_remove(items, product_id)) AS other_id",
            "orders",
        )
        .groupBy("product_id", "other_id")
        .agg(F.expr("sum(orders) AS together"))
    )
    large_basket_items = (
        baskets.where(f"size(items) > {narrow}")
        .selectExpr("md5(string(items)) AS basket", "orders", "items")
        .selectExpr("basket", "orders", "explode(items) AS product_id")
    )
    large_basket_items = lookup_join(
        large_basket_items, product_counts, "product_id", "basket", "left_semi"
    )
    pair_counts = _add_large_basket_counts(pair_counts, large_basket_items, size).where(
        f"together >= {min_together}"
    )

    top_pairs = checkpoint(
        top_n_per_group(
            pair_counts, ["product_id"], [desc("together"), "other_id"], size
        )
    )
    other_product_counts = product_counts.selectExpr(
        "product_id AS other_id", "holding AS other_holding"
    )
    return (
        lookup_join(top_pairs, other_product_counts, "other_id", "product_id")
        .join(product_counts, "product_id")
        .withColumn("total", baskets.selectExpr("sum(orders)").scalar())
        .selectExpr(
            "product_id",
            "rn",
            "other_id",
            "together",
            "together / holding AS confidence",
            "(together / holding) / (other_holding / total) AS lift",
        )
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, large_basket_items: DataFrame, size: int
) -> DataFrame:
    """Add large-basket co-occurrences to ``pair_counts`` for every pair that can rank in a product's top ``size``.

    Products that appear in exactly the same large baskets form an equivalence class (``family``), identified by its
    smallest product id. Members have identical large-basket counts, so co-occurrences are counted between families
    and a single huge order collapses to one family. A product paired only through large baskets can rank only if
    its family is among the top by that count and its id is among the smallest in that family.
    """
    # XOR the hashes of each half of the basket digests for an order-independent signature of a product's baskets.
    hash_exprs = [
        f"bit_xor(xxhash64(substr(basket, {start}, 16)))" for start in (1, 17)
    ]
    signatures = checkpoint(
        large_basket_items.groupBy("product_id").agg(
            F.expr(f"concat_ws(':', {', '.join(hash_exprs)}) AS baskets")
        )
    )
    family_ids = checkpoint(
        signatures.groupBy("baskets").agg(F.expr("min(product_id) AS family"))
    )
    product_families = checkpoint(
        lookup_join(signatures, family_ids, "baskets", "product_id").drop("baskets")
    )
    top_members = top_n_per_group(
        product_families, ["family"], ["product_id"], size + 1
    )
    keyed_items = large_basket_items.withColumnRenamed("product_id", "family")
    basket_families = checkpoint(
        lookup_join(
            keyed_items, family_ids.select("family"), "family", "basket", "left_semi"
        )
    )
    family_pair_counts = _count_family_cooccurrences(basket_families)

    other_aliases = ("product_id AS other_id", "family AS other_family")
    top_family_pairs = top_n_per_group(
        family_pair_counts,
        ["family"],
        [desc("wide_together"), "other_family"],
        size + 1,
    ).drop("rn")
    candidates = lookup_join(
        checkpoint(top_family_pairs),
        top_members.selectExpr(*other_aliases),
        "other_family",
        "family",
    )
    top_candidates = top_n_per_group(
        candidates, ["family"], [desc("wide_together"), "other_id"], size + 1
    )
    large_basket_pairs = lookup_join(
        product_families, checkpoint(top_candidates), "family", "product_id"
    ).where("product_id != other_id")

    # A pair's count can only increase if both products appear in large baskets; all other pairs bypass these joins.
    pair_counts = checkpoint(pair_counts)
    affected_pairs = lookup_join(
        pair_counts, product_families, "product_id", "other_id"
    )
    affected_pairs = lookup_join(
        affected_pairs,
        product_families.selectExpr(*other_aliases),
        "other_id",
        "product_id",
    )
    affected_pairs = affected_pairs.selectExpr(
        "product_id", "other_id", "together", "struct(family, other_family) AS pair"
    )
    combined_counts = salted_join(
        affected_pairs,
        family_pair_counts.selectExpr(
            "struct(family, other_family) AS pair", "wide_together"
        ),
        "pair",
        find_hot_keys(affected_pairs.groupBy("pair").count(), "pair", "count"),
        "product_id, other_id",
    )
    return (
        pair_counts.union(
            combined_counts.selectExpr(
                "product_id", "other_id", "together + wide_together"
            )
        )
        .union(large_basket_pairs.select("product_id", "other_id", "wide_together"))
        .groupBy("product_id", "other_id")
        .agg(F.expr("max(together) AS together"))
    )


def _count_family_cooccurrences(basket_families: DataFrame) -> DataFrame:
    """Return (family, other_family, wide_together) using a blocked self-join, partitioned by basket and block pair."""
    block_counts = basket_families.groupBy("basket").agg(
        F.expr(f"int(ceil(count(*) / {FAMILIES_PER_BLOCK})) AS blocks")
    )
    with_block_counts = lookup_join(
        basket_families, checkpoint(block_counts), "basket", "family"
    )
    block_expr = "pmod(hash(family), blocks)"
    all_blocks_expr = "explode(sequence(0, blocks - 1))"
    join_keys = ["basket", "block", "other_block"]
    num_partitions = get_shuffle_partitions(basket_families.sparkSession)
    left = with_block_counts.selectExpr(
        "basket",
        "orders",
        "family",
        f"{block_expr} AS block",
        f"{all_blocks_expr} AS other_block",
    )
    right = with_block_counts.selectExpr(
        "basket",
        "family AS other_family",
        f"{block_expr} AS other_block",
        f"{all_blocks_expr} AS block",
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .groupBy("family", "other_family")
        .agg(F.expr("sum(orders) AS wide_together"))
    )
