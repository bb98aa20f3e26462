"""Tiled pairwise comparison within buckets, and connected components over the resulting links.

Each bucket is split into a grid of bounded-size tiles, and each tile is compared within one task. A tile emits one
row per linked member rather than per pair, so a large cluster of near-duplicates costs CPU but produces few rows.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shoptrail.llm.tasks import map_groups
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.runtime import get_shuffle_partitions, materialize_to_parquet

LINK_STATS_SCHEMA = "id long, root long, links long"
# Smaller tiles replicate more rows, so a tile side shrinks from its maximum load by at most this factor.
MAX_TILE_SPLITS = 32


class LinkAccumulator:
    """Union-find over links between rows. Tracks, per id, the number of linked copies and the smallest connected id."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        """``batch`` must have ``id`` and ``copies`` (duplicate count) columns. Several rows may share an id."""
        self._ids, self._node_of_row = np.unique(
            batch["id"].to_numpy(), return_inverse=True
        )
        self._copies = batch["copies"].to_numpy()
        self._roots = np.arange(len(self._ids))
        self._links = np.zeros(len(self._ids), np.int64)

    def add(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Record links between the rows at these indices. Each link must be passed once, in one direction only."""
        left = self._node_of_row[left_rows]
        right = self._node_of_row[right_rows]
        np.add.at(self._links, left, self._copies[right_rows])
        np.add.at(self._links, right, self._copies[left_rows])
        while (needs_union := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[needs_union]]
            right = self._roots[right[needs_union]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def result(self) -> pa.RecordBatch:
        """Return a `LINK_STATS_SCHEMA` row for each id with at least one link."""
        is_linked = self._links > 0
        columns = [
            self._ids[is_linked],
            self._ids[self._roots[is_linked]],
            self._links[is_linked],
        ]
        return pa.record_batch(columns, ["id", "root", "links"])


def compare_in_tiles(
    assignments: DataFrame,
    contents: DataFrame,
    compare_fn: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    max_side_load: int,
) -> DataFrame:
    """Compare every probe-side member of a bucket with every build-side member, each pair in exactly one tile.

    ``assignments`` has columns (bucket, id, probes, resides, load) and is read twice; ``probes`` flags the probe
    side and ``resides`` the build side. The load on each side of a tile is capped at about ``max_side_load``, or
    lower if the tile would otherwise exceed one task's share of the total work. Only members of buckets with a
    candidate pair are joined to ``contents``, on ``id``.

    ``compare_fn`` receives batches of complete tiles as in `map_groups`. In these batches, ``probes`` and
    ``resides`` are relative to the tile, and ``two_sided`` flags members on both sides of the bucket. It must
    return batches in `LINK_STATS_SCHEMA`.
    """
    bucket_stats = (
        assignments.groupBy("bucket")
        .agg(
            expr("count(*) AS members"),
            expr("sum(if(probes, load, 0)) AS probing"),
            expr("sum(if(resides, load, 0)) AS residing"),
        )
        .where("members > 1 AND probing > 0 AND residing > 0")
    )
    bucket_stats = materialize_to_parquet(bucket_stats, "paired-buckets")
    (total_load,) = bucket_stats.selectExpr(
        "coalesce(sum(probing + residing), 0)"
    ).first()
    balanced_side_load = total_load // (
        2 * get_shuffle_partitions(assignments.sparkSession)
    )
    side_load = min(
        max(balanced_side_load, max_side_load // MAX_TILE_SPLITS, 1), max_side_load
    )
    grids = bucket_stats.selectExpr(
        "bucket",
        "members",
        f"int(ceil(probing / {side_load})) AS height",
        f"int(ceil(residing / {side_load})) AS width",
    )
    row_tiles = "if(probes, transform(sequence(0, width - 1), x -> struct(line AS y, x AS x)), array())"
    column_tiles = "if(resides, transform(sequence(0, height - 1), y -> struct(y AS y, file AS x)), array())"
    tile_members = (
        salted_join(
            assignments,
            grids,
            "bucket",
            find_hot_keys(grids, "bucket", "members"),
            "id",
        )
        .selectExpr(
            "*",
            "if(probes, int(pmod(xxhash64(id), height)), -1) AS line",
            "if(resides, int(pmod(xxhash64(id), width)), -1) AS file",
        )
        .selectExpr(
            "*",
            f"inline(concat({row_tiles}, filter({column_tiles}, tile -> tile.y != line)))",
        )
        .selectExpr(
            "bucket",
            "y",
            "x",
            "id",
            "y = line AS probes",
            "x = file AS resides",
            "probes AND resides AS two_sided",
        )
    )
    return map_groups(
        tile_members.join(contents, "id"),
        ["bucket", "y", "x"],
        compare_fn,
        LINK_STATS_SCHEMA,
        order=["id"],
    )


def assign_components(
    members: DataFrame, contents: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to ``members``, a materialized table of (id, fingerprint, ...).

    ``contents`` has one row per fingerprint, with its smallest ``id`` and its number of ``copies``; ``link_stats``
    refers to those ids. Exact duplicates count as linked to each other. A member with a null fingerprint has no links.
    """
    link_stats = materialize_to_parquet(link_stats, "tallies")
    components = connected_components(
        link_stats.selectExpr("greatest(id, root) AS high", "least(id, root) AS low")
    )
    labels = (
        contents.join(components.withColumnRenamed("high", "id"), "id", "left")
        .join(link_stats.groupBy("id").agg(expr("sum(links) AS links")), "id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(low, id) AS component_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    hot_keys = find_hot_keys(contents, "fingerprint", "copies")
    labeled = salted_join(
        members.where("fingerprint IS NOT NULL"), labels, "fingerprint", hot_keys, "id"
    )
    singletons = members.where("fingerprint IS NULL").selectExpr(
        "*", "id AS component_id", "0L AS n_links"
    )
    return labeled.unionByName(singletons).drop("fingerprint")
