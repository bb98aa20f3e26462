"""Distributed prefix index that generates the candidates for a Jaccard similarity join.

Under a global shingle ordering, two similar sets share several shingles in their prefixes. Only those prefixes
are indexed, and a set that shares too few prefix shingles with other sets is pruned immediately.

The remaining sets are grouped into families, keyed by their most frequent shared prefix shingle. Near duplicates
mostly land in the same family, however many there are. Each posting list is then aggregated into one block per
family, which stores the minimum set size and earliest position of its entries. Sets are filtered against whole
blocks, so posting lists are never expanded into pairs.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shoptrail.llm.set_relations import max_candidate_size
from shoptrail.llm.shingles import ShingleFrequencies, fingerprints, shingle_sets
from shoptrail.llm.tasks import map_text_batches, concat_ranges

# Extend each prefix by one shingle per this many in the set. Similar sets then share that many more prefix
# shingles, which separates them from sets that have a phrase in common by chance.
EXTRA_SHINGLE_INTERVAL = 32
# Posting lists above this frequency level are salted, so that each bucket has about 2**SPLIT_LEVEL entries.
SPLIT_LEVEL = 12


def assign_families(
    texts: DataFrame, frequencies: ShingleFrequencies, width: int, threshold: Fraction
) -> DataFrame:
    """Return (set_key, size, entries, family, typicality) for the sets in ``texts`` that may be similar to another.

    ``set_key`` is the first half of the set's fingerprint, and ``entries`` is the shared part of its prefix.
    ``typicality`` grows with the number and frequency of those entries, so an original outranks its edited copies.
    """
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(frequencies)
    entries = map_text_batches(
        texts.select("text"),
        lambda batch: _build_prefix_entries(
            batch["text"], broadcast_frequencies.value, width, threshold
        ),
        "shingle long, set_key long, size int, reach long, level byte",
    )
    shingle_window = Window.partitionBy(
        "shingle", expr(f"pmod(set_key, {_salt_count_sql()})")
    )
    is_shared = F.min("set_key").over(shingle_window) != F.max("set_key").over(
        shingle_window
    )
    return (
        entries.withColumn("has_company", is_shared)
        .where(f"has_company OR level > {SPLIT_LEVEL}")
        .groupBy("set_key", "size")
        .agg(expr("collect_set(struct(level, shingle, reach)) AS entries"))
        .where(F.size("entries") >= _min_prefix_overlap(threshold))
        .selectExpr(
            "*",
            "array_min(transform(entries, e -> struct(-e.level AS rarity, e.shingle AS name))) AS family",
        )
        .selectExpr(
            "*",
            "aggregate(entries, 0L, (total, e) -> total + 1 + e.level) / size AS typicality",
        )
    )


def find_candidate_families(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (set_key, host) pairs, where ``host`` is another family that may contain a similar set.

    Sets only probe families that sort before their own, and families of more frequent shingles sort first.
    """
    entries = families.selectExpr("set_key", "size", "family", "inline(entries)")
    blocks = (
        entries.groupBy("shingle", "level", col("family").alias("host"))
        .agg(expr("min(size) AS smallest"), expr("max(reach) AS best_reach"))
        .selectExpr(
            "* EXCEPT (level)",
            f"explode(sequence(0L, {_salt_count_sql()} - 1)) AS salt",
        )
    )
    return (
        entries.selectExpr("*", f"pmod(set_key, {_salt_count_sql()}) AS salt")
        .join(blocks, ["shingle", "salt"])
        .where("host < family AND smallest <= reach AND size <= best_reach")
        .groupBy("set_key", "size", col("host.name").alias("host"))
        .count()
        .where(col("count") >= _min_prefix_overlap(threshold))
        .select("set_key", "host")
    )


def _salt_count_sql() -> str:
    """Return SQL for the number of salt buckets in a shingle's posting list, given its ``level``."""
    return f"shiftleft(1L, greatest(level - {SPLIT_LEVEL}, 0))"


def _min_prefix_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of prefix shingles that a set of ``size`` shares with even its smallest match."""
    return expr(
        f"1 + (size * {threshold.numerator}L) div {threshold.denominator * EXTRA_SHINGLE_INTERVAL}"
    )


def _build_prefix_entries(
    texts: pa.Array, frequencies: ShingleFrequencies, width: int, threshold: Fraction
) -> pa.RecordBatch:
    """Build the prefix index entries. ``reach`` is the largest candidate size that passes the positional filter."""
    sets = list(shingle_sets(texts, width))
    keys, first_indices = np.unique(fingerprints(sets)[:, 0], return_index=True)
    sets = [sets[i] for i in first_indices]
    prefixes, prefix_levels = [], []
    for shingles in sets:
        levels = frequencies.levels(shingles)
        size = len(shingles)
        prefix_indices = np.argsort(levels, kind="stable")[
            : size - ceil(threshold * size) + 1 + size // EXTRA_SHINGLE_INTERVAL
        ]
        prefixes.append(shingles[prefix_indices])
        prefix_levels.append(levels[prefix_indices])

    lengths = np.array([len(prefix) for prefix in prefixes])
    sizes = np.repeat([len(shingles) for shingles in sets], lengths)
    num_unmatched = np.maximum(
        concat_ranges(np.zeros_like(lengths), lengths)
        - sizes // EXTRA_SHINGLE_INTERVAL,
        0,
    )
    return pa.record_batch(
        {
            "shingle": np.concatenate(prefixes),
            "set_key": np.repeat(keys, lengths),
            "size": sizes.astype(np.int32),
            "reach": max_candidate_size(sizes, sizes - num_unmatched, threshold),
            "level": np.concatenate(prefix_levels),
        }
    )
