"""Multiprobe cross-polytope locality-sensitive hashing (LSH).

See Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance" (2015).
A vector is randomly rotated and hashed to the nearest signed axis. Several hashes are concatenated into a bucket id.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np

# This many rounds of sign flips followed by a Hadamard transform approximate a uniformly random rotation.
ROTATION_STEPS = 3
# Lower dimensions allow too few distinct pseudo-random rotations.
MIN_WIDTH = 32
NUM_PROBES = 6
NUM_CANDIDATE_AXES = 3
# Scaling the bucket count with the vector count keeps random collisions rare at any dataset size.
BUCKETS_PER_VECTOR = 32
CALIBRATION_PAIRS = 2000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    source = np.array(columns, order="C")
    target = np.empty(columns.shape, columns.dtype)
    for level in range(len(columns).bit_length() - 1):
        halves = source.reshape(1 << level, 2, -1)
        results = target.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        source, target = target, source
    return source


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A data-independent LSH family for vectors with ``width`` components."""

    width: int
    polytopes: int
    probes: int = NUM_PROBES
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        dimensions: int,
        num_probes: int = NUM_PROBES,
        seed: int = 0,
    ) -> "CrossPolytopeHash":
        """Create a hash family with enough polytopes to provide `BUCKETS_PER_VECTOR` buckets per vector."""
        width = max(1 << (dimensions - 1).bit_length(), MIN_WIDTH)
        return cls(
            width,
            ceil(log(BUCKETS_PER_VECTOR * max(num_vectors, 1), 2 * width)),
            num_probes,
            seed,
        )

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's primary bucket in ``table``, followed by those most likely to hold its neighbours.

        Only elementwise arithmetic is used, so a vector's buckets do not depend on the rest of its batch.
        """
        signs = np.random.default_rng([self.seed, table]).choice(
            np.float32([-1, 1]), (ROTATION_STEPS, self.width, self.polytopes, 1)
        )
        rotated = vectors.T.astype(np.float32)[:, None, :]
        for sign_flips in signs:
            rotated = hadamard_transform(rotated * sign_flips)

        row_indices = np.arange(len(vectors))[:, None]
        buckets = np.full((len(vectors), 1), table)
        costs = np.zeros((len(vectors), 1), np.float32)
        for components in np.ascontiguousarray(rotated.transpose(1, 2, 0)):
            vertices, vertex_costs = _find_nearest_vertices(components)
            buckets = (
                buckets[:, :, None] * 2 * self.width + vertices[:, None, :]
            ).reshape(len(vectors), -1)
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets = buckets[row_indices, best_probes]
            costs = costs[row_indices, best_probes]
        return buckets

    def table_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the index of the hash table that each bucket belongs to."""
        return buckets // (2 * self.width) ** self.polytopes

    def meet(
        self,
        vectors: np.ndarray,
        query_rows: np.ndarray,
        target_rows: np.ndarray,
        table: int,
    ) -> np.ndarray:
        """Return whether each pair of row indices collides in ``table``: the query probes the target's primary bucket."""
        is_used = np.zeros(len(vectors), bool)
        is_used[query_rows] = is_used[target_rows] = True
        buckets = self.buckets(vectors[is_used], table)
        positions = np.cumsum(is_used) - 1
        query_rows, primary_buckets = (
            positions[query_rows],
            buckets[positions[target_rows], 0],
        )
        return np.logical_or.reduce(
            [probe[query_rows] == primary_buckets for probe in buckets.T]
        )

    def tables_needed(self, cosine: float, recall: float) -> int:
        """Estimate the number of tables needed to reach ``recall`` at ``cosine`` similarity, using random pairs."""
        queries, orthogonal = np.random.default_rng(self.seed).normal(
            size=(2, CALIBRATION_PAIRS, self.width)
        )
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        orthogonal -= queries * np.sum(queries * orthogonal, axis=1, keepdims=True)
        targets = cosine * queries + np.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
        pair_indices = np.arange(CALIBRATION_PAIRS)
        num_collisions = self.meet(
            np.vstack([queries, targets]),
            pair_indices,
            pair_indices + CALIBRATION_PAIRS,
            0,
        ).sum()
        if not num_collisions:
            raise ValueError(
                f"a cosine of {cosine} is too low for hashing to find its pairs"
            )
        return ceil(log(1 - recall) / log(1 - num_collisions / (CALIBRATION_PAIRS + 1)))


def _find_nearest_vertices(components: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's `NUM_CANDIDATE_AXES` nearest signed axes and their squared magnitude gaps to the nearest."""
    row_indices = np.arange(len(components))
    magnitudes = np.abs(components)
    vertices, top_magnitudes = [], []
    for _ in range(NUM_CANDIDATE_AXES):
        axis = magnitudes.argmax(axis=1)
        vertices.append(2 * axis + (components[row_indices, axis] < 0))
        top_magnitudes.append(magnitudes[row_indices, axis])
        magnitudes[row_indices, axis] = -1
    return (
        np.column_stack(vertices),
        (top_magnitudes[0][:, None] - np.column_stack(top_magnitudes)) ** 2,
    )
