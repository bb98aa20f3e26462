"""Exact Jaccard similarity self-join on the word shingles of documents, with set-relation skipping.

1. A single pass fingerprints every set and counts repeated shingles. Identical sets are deduplicated.
2. `prefix_lists` indexes prefixes, groups related sets into families and prunes blocks that cannot match.
3. Each family's members and outside candidates are compared with its most representative set, the leader. Members
   close to the leader form the core. By the triangle inequality, any set that close links to the whole core.
4. The remaining comparisons are partitioned into tiles and searched by `set_relations`.

Full shingle sets are materialized and shuffled only for documents that pass step 2.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, min_by, struct

from shoptrail.llm.columns import select_id_and_text
from shoptrail.llm.prefix_lists import assign_families, find_candidate_families
from shoptrail.llm.set_relations import BlockedIndex, is_similar, find_similar_sets
from shoptrail.llm.shingles import (
    ShingleFrequencies,
    fingerprints,
    count_shared_shingles,
    shingle_sets,
)
from shoptrail.llm.tasks import Batches, flatten_lists, map_text_batches
from shoptrail.llm.tiles import LinkAccumulator, compare_in_tiles, assign_components
from shoptrail.operators.skew import find_hot_keys, lookup_join, salted_join
from shoptrail.runtime import materialize_to_parquet

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
SHINGLES_PER_SIDE = 500_000
# Each set counts as at least this many shingles, which also bounds the number of short sets per tile.
MIN_SET_LOAD = 256


def find_similar_documents(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    shingles_per_side: int = SHINGLES_PER_SIDE,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``min_similarity``; shingles
    are compared by 64-bit hash. ``component_id`` is the smallest id in the connected component. If ``count_links``
    is false, ``n_links`` is omitted and a cluster of near-duplicates needs far fewer comparisons, since all
    documents linked to its leader are already connected.

    Texts that are null or contain no words have no shingles and no links. Rows with a null id are dropped.
    Duplicate ids are reduced to one text, chosen by hash. Other columns are ignored.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    texts = select_id_and_text(documents).selectExpr(
        "doc_id AS id", "xxhash64(text) AS variant", "text"
    )
    texts = texts.where("id IS NOT NULL")
    fingerprinted, distinct_sets, frequencies = _profile_documents(texts, shingle_words)

    families = materialize_to_parquet(
        assign_families(texts, frequencies, shingle_words, threshold), "families"
    )
    related_sets = distinct_sets.selectExpr(
        "fingerprint.key AS set_key", "id", "copies"
    ).join(
        families.selectExpr("set_key", "family.name AS family", "typicality"), "set_key"
    )
    related_sets = materialize_to_parquet(related_sets, "related-sets")
    sets = materialize_to_parquet(
        _rebuild_shingle_sets(texts, related_sets, shingle_words), "shingle-sets"
    )
    candidates = related_sets.join(
        find_candidate_families(families, threshold), "set_key"
    ).selectExpr("id", "host AS family")
    family_assignments = related_sets.select("id", "family", "typicality").unionByName(
        candidates, allowMissingColumns=True
    )
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    core_link_counts, bucket_assignments = _compare_with_leaders(
        sets, materialize_to_parquet(family_assignments, "meetings"), core_threshold
    )

    link_counts = compare_in_tiles(
        bucket_assignments,
        sets,
        partial(_search_tiles, threshold=threshold),
        shingles_per_side,
    )
    components = assign_components(
        fingerprinted, distinct_sets, link_counts.unionByName(core_link_counts)
    )
    return components.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each `find_similar_documents` component, with all its columns.

    Documents without words and rows with a null id are not clustered and are kept. Duplicate ids are reduced to one row.
    """
    components = find_similar_documents(
        documents, min_similarity, shingle_words, count_links=False
    )
    dropped_ids = components.where("doc_id != component_id").select(
        "doc_id", lit(False).alias("stays")
    )
    ids = documents.select("doc_id").where("doc_id IS NOT NULL")
    duplicate_ids = (
        ids.groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id", lit(True).alias("stays"))
    )
    affected_ids = materialize_to_parquet(
        dropped_ids.unionByName(duplicate_ids)
        .groupBy("doc_id")
        .agg(expr("every(stays) AS stays")),
        "duplicates",
    )

    rows = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, affected_ids, "doc_id", "row.text", "left_anti"
    ).select("row")
    if not affected_ids.where("stays").isEmpty():
        duplicate_rows = lookup_join(
            rows, affected_ids.where("stays"), "doc_id", "row.text", "left_semi"
        )
        min_hash_row = expr("min_by(row, xxhash64(coalesce(row.text, ''))) AS row")
        deduplicated = deduplicated.unionByName(
            duplicate_rows.groupBy("doc_id").agg(min_hash_row).select("row")
        )
    return deduplicated.select("row.*")


def _profile_documents(
    texts: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame, ShingleFrequencies]:
    """Compute each document's fingerprint and size, the distinct sets, and shingle frequencies in one pass."""

    def profile_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(rows["text"], shingle_words))
        keys, checksums = fingerprints(sets).T
        sizes = [len(shingles) for shingles in sets]
        shingles, counts = count_shared_shingles(
            list(dict(zip(keys.tolist(), sets)).values())
        )
        document_stats = {
            "id": rows["id"],
            "variant": rows["variant"],
            "n_shingles": sizes,
            "key": keys,
            "check": checksums,
        }
        tables = [
            pa.table(document_stats),
            pa.table({"shingle": shingles, "documents": counts}),
        ]
        return (
            pa.concat_tables(tables, promote_options="default")
            .combine_chunks()
            .to_batches()[0]
        )

    schema = "id long, variant long, n_shingles long, key long, check long, shingle long, documents long"
    profile = materialize_to_parquet(
        map_text_batches(texts, profile_batch, schema), "shingle-profile"
    )
    fingerprinted = materialize_to_parquet(
        profile.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *(
                min_by(name, "variant").alias(name)
                for name in ("n_shingles", "key", "check")
            )
        )
        .selectExpr(
            "id",
            "n_shingles",
            "if(n_shingles = 0, NULL, struct(key, check)) AS fingerprint",
        ),
        "fingerprints",
    )
    distinct_sets = (
        fingerprinted.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(expr("min(id) AS id"), expr("count(*) AS copies"))
    )
    return (
        fingerprinted,
        materialize_to_parquet(distinct_sets, "distinct-sets"),
        ShingleFrequencies(profile.where("id IS NULL")),
    )


def _rebuild_shingle_sets(
    texts: DataFrame, related_sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute (id, copies, shingles) for ``related_sets`` from the source texts."""

    def shingle_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        sets = pa.array(
            list(shingle_sets(rows["text"], shingle_words)), pa.list_(pa.int64())
        )
        return rows.drop_columns("text").append_column("shingles", sets)

    related_texts = (
        lookup_join(texts, related_sets.select("id", "copies"), "id", "variant")
        .groupBy("id", "copies")
        .agg(expr("min_by(text, variant) AS text"))
    )
    return map_text_batches(
        related_texts, shingle_batch, "id long, copies long, shingles array<long>"
    )


def _compare_with_leaders(
    sets: DataFrame, family_assignments: DataFrame, core_threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the link counts implied by similarity to a leader, and bucket assignments for the remaining comparisons.

    ``family_assignments`` has (id, family, typicality) for each family member, and a null typicality for each
    outside candidate. A set is close to a leader if their similarity is at least ``core_threshold``.
    """
    leader_id = expr("max_by(id, struct(typicality, id)) AS id")
    families = materialize_to_parquet(
        family_assignments.groupBy("family").agg(
            leader_id, expr("count(*) AS present")
        ),
        "leaders",
    )
    hot_keys = find_hot_keys(families, "family", "present")
    leaders = lookup_join(sets, families, "id", "copies").selectExpr(
        "family", "id AS root", "shingles AS of_leader"
    )
    overlaps = salted_join(
        lookup_join(sets, family_assignments, "id", "copies"),
        leaders,
        "family",
        hot_keys,
        "id",
    ).selectExpr(
        "* EXCEPT (shingles, of_leader, typicality)",
        "typicality IS NOT NULL AS at_home",
        "bigint(size(array_intersect(shingles, of_leader))) AS overlap",
        "size(shingles) AS size",
        "size(of_leader) AS leader_size",
    )
    is_close = is_similar(
        col("overlap"), col("size"), col("leader_size"), core_threshold
    )
    overlaps = materialize_to_parquet(overlaps, "leader-overlaps").withColumn(
        "is_close", is_close
    )

    close_sets = overlaps.where("is_close")
    family_totals = close_sets.groupBy("family").agg(
        expr("sum(copies) AS near"), expr("sum(if(at_home, copies, 0)) AS core")
    )
    link_counts = salted_join(
        close_sets, family_totals, "family", hot_keys, "id"
    ).selectExpr("id", "root", "if(at_home, near - copies, core) AS links")
    # Each family has two buckets: ~family (bitwise complement) for its core and family for its other members.
    load_expr = f"greatest(size, {MIN_SET_LOAD}) AS load"
    bucket_assignments = overlaps.selectExpr(
        """stack(2,
            ~family, NOT is_close, at_home AND is_close,
            family, NOT (at_home AND is_close), at_home AND NOT is_close
        ) AS (bucket, probes, resides)""",
        "id",
        load_expr,
    )
    return link_counts, bucket_assignments.where("probes OR resides")


def _search_tiles(
    rows: pa.RecordBatch, tile_bounds: np.ndarray, threshold: Fraction
) -> Batches:
    accumulator = LinkAccumulator(rows)
    flags = [
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("probes", "resides", "two_sided")
    ]
    for start, end in pairwise(tile_bounds):
        is_query, is_indexed, is_two_sided = (flag[start:end] for flag in flags)
        index = BlockedIndex(*flatten_lists(rows["shingles"][start:end]))
        for query, matches in find_similar_sets(
            index, is_query & is_indexed.any(), threshold
        ):
            # Two members that are each both queried and indexed match twice; count the link only for the smaller id.
            matches = matches[
                is_indexed[matches]
                & ~(is_two_sided[query] & is_two_sided[matches] & (matches <= query))
            ]
            accumulator.add(np.full(len(matches), start + query), start + matches)
    yield accumulator.result()
