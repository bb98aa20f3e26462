"""Exact Jaccard similarity search within one tile, using set relations to avoid redundant work.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).

Index-level skipping: posting list entries are grouped into blocks by set size and sorted by position. Once an entry
is too late in its set to reach the required overlap, so is the rest of its block, which is skipped.

Answer-level skipping: a set that is very similar to one already searched does not probe the index for candidates.
It reuses that set's overlap counts and adjusts them for the few elements in which the two differ.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np

from shoptrail.llm.tasks import concat_ranges, find_run_offsets, sizes_to_offsets


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check whether two sets meet a Jaccard ``threshold``, in integer arithmetic. Takes scalars, arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def max_candidate_size(size, max_overlap, threshold: Fraction):
    """Return the largest size of a set that can be similar to a set of ``size``, given ``max_overlap``."""
    return (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - size
    )


class BlockedIndex:
    """Inverted index over non-empty sets; set i is ``elements[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        self._bounds = offsets
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)

        # Assign token ids in ascending order of frequency, and sort each set by token id.
        _, element_ids, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(counts, kind="stable")
        self._tokens = np.sort(
            set_ids * len(counts) + np.argsort(frequency_order)[element_ids]
        ) % len(counts)
        self._list_bounds = sizes_to_offsets(counts[frequency_order])

        # Pack two integers into a composite key (high * stride + low), so that one binary search covers both.
        self._stride = self.sizes.max() + 1
        positions = np.arange(len(set_ids)) - offsets[set_ids]
        block_keys = self._tokens * self._stride + self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        self._owners = set_ids[order]
        self._block_bounds = find_run_offsets(block_keys[order])
        self._blocks = block_keys[order[self._block_bounds[:-1]]]
        block_ids = np.repeat(np.arange(len(self._blocks)), np.diff(self._block_bounds))
        self._entries = block_ids * self._stride + positions[order]

    def candidates(self, probe: int, threshold: Fraction) -> np.ndarray:
        """Return the sets that pass the length, prefix and positional filters for ``probe``."""
        size = int(self.sizes[probe])
        min_size = ceil(threshold * size)
        prefix_keys = self._tokens_of(probe)[: size - min_size + 1] * self._stride
        max_sizes = np.minimum(
            max_candidate_size(size, size - np.arange(len(prefix_keys)), threshold),
            self._stride - 1,
        )
        block_ids = concat_ranges(
            *np.searchsorted(
                self._blocks, [prefix_keys + min_size, prefix_keys + max_sizes + 1]
            )
        )

        other_sizes = self._blocks[block_ids] % self._stride
        min_overlaps = -(
            -(size + other_sizes)
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        scan_ends = np.searchsorted(
            self._entries, block_ids * self._stride + other_sizes - min_overlaps + 1
        )
        return np.flatnonzero(
            np.bincount(
                self._owners[concat_ranges(self._block_bounds[block_ids], scan_ends)]
            )
        )

    def search(self, probe: int, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets similar to ``probe``, including itself, and their exact overlaps with it."""
        candidate_ids = self.candidates(probe, threshold)
        in_probe = np.zeros(len(self._list_bounds), np.int32)
        in_probe[self._tokens_of(probe)] = 1
        is_shared = in_probe[
            self._tokens[
                concat_ranges(
                    self._bounds[candidate_ids], self._bounds[candidate_ids + 1]
                )
            ]
        ]
        overlaps = np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[candidate_ids])[:-1], dtype=np.int64
        )
        is_match = is_similar(
            overlaps, self.sizes[probe], self.sizes[candidate_ids], threshold
        )
        return candidate_ids[is_match], overlaps[is_match]

    def overlap_change(self, anchor: int, probe: int) -> np.ndarray:
        """Return each set's overlap with ``probe`` minus its overlap with ``anchor``."""
        old = self._tokens_of(anchor)
        new = self._tokens_of(probe)
        return self._holders(np.setdiff1d(new, old, True)) - self._holders(
            np.setdiff1d(old, new, True)
        )

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _holders(self, tokens: np.ndarray) -> np.ndarray:
        entries = concat_ranges(
            self._list_bounds[tokens], self._list_bounds[tokens + 1]
        )
        return np.bincount(self._owners[entries], minlength=len(self.sizes))


def find_similar_sets(
    index: BlockedIndex, probe_mask: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set selected by ``probe_mask`` with all sets similar to it, including itself.

    Jaccard distance satisfies the triangle inequality. A search widened by some radius therefore also finds the
    matches of every set within that radius, and those sets only need their overlaps adjusted.
    """
    radius = min(1 - threshold, threshold / 3)
    pending = probe_mask.copy()
    for anchor in np.flatnonzero(probe_mask):
        if not pending[anchor]:
            continue
        neighbours, overlaps = index.search(anchor, threshold - radius)
        sizes = index.sizes[neighbours]
        probes_in_radius = neighbours[
            pending[neighbours]
            & is_similar(overlaps, index.sizes[anchor], sizes, 1 - radius)
        ]
        pending[probes_in_radius] = False
        for probe in probes_in_radius:
            probe_overlaps = (
                overlaps
                if probe == anchor
                else overlaps + index.overlap_change(anchor, probe)[neighbours]
            )
            yield probe, neighbours[
                is_similar(probe_overlaps, index.sizes[probe], sizes, threshold)
            ]
