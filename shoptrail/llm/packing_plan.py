"""Bin packing on a histogram of chunk lengths.

Chunks of equal length are interchangeable, so a plan only records how many sequences hold each combination of
lengths. Plan size and planning time depend on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A layout of (length, chunk count) ``runs`` and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``histogram[length]`` chunks of each length, using dominance reduction and then best-fit decreasing."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns of up to three chunks that belong to some optimal packing, and the remaining histogram.

    This is the reduction of Martello and Toth, "Lower bounds and reduction procedures for the bin packing
    problem" (1990). Removing chunks only eliminates alternatives, so a dominating set stays dominating while
    chunks of its lengths remain, and all its copies can be packed at once.
    """
    inventory = _ChunkInventory(histogram)
    patterns = []
    while True:
        previous_count = len(patterns)
        for length in inventory.lengths[::-1]:
            while inventory.counts[length] and (
                dominating_set := _find_dominating_set(inventory, length, capacity)
            ):
                runs = tuple(Counter(dominating_set).items())
                num_sequences = min(
                    inventory.counts[chunk_length] // count
                    for chunk_length, count in runs
                )
                for chunk_length, count in runs:
                    inventory.take(chunk_length, count * num_sequences)
                patterns.append(PackingPattern(runs, num_sequences))
        if len(patterns) == previous_count:
            return patterns, {
                length: inventory.counts[length] for length in inventory.lengths
            }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each chunk, longest first, into the fullest sequence that has room for it.

    Identical sequences are filled in bulk. Each length adds at most two new patterns.
    """
    by_free_space: list[tuple[int, PackingPattern]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining:
            idx = bisect_left(by_free_space, length, key=lambda entry: entry[0])
            free_space, (runs, num_sequences) = (
                by_free_space.pop(idx)
                if idx < len(by_free_space)
                else (capacity, ((), remaining))
            )
            # A sequence remains the best fit after receiving a chunk, so add as many chunks as will fit.
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                by_free_space,
                (
                    free_space - per_sequence * length,
                    PackingPattern((*runs, (length, per_sequence)), num_filled),
                ),
            )
            if runs and num_filled < num_sequences:
                insort(
                    by_free_space,
                    (free_space, PackingPattern(runs, num_sequences - num_filled)),
                )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in by_free_space]


class _ChunkInventory:
    """Counts of unplaced chunks by length. Lookups skip one chunk for each length passed in ``excluded``."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = +Counter(histogram)
        self.lengths = sorted(self.counts)

    def take(self, length: int, num_chunks: int) -> None:
        self.counts[length] -= num_chunks
        if not self.counts[length]:
            self.lengths.remove(length)

    def longest(self, limit: int, *excluded: int) -> int:
        """Return the longest available chunk length up to ``limit``, or 0 if there is none."""
        indices = range(bisect_right(self.lengths, limit) - 1, -1, -1)
        candidates = (self.lengths[idx] for idx in indices)
        return next(
            (
                length
                for length in candidates
                if self.counts[length] > excluded.count(length)
            ),
            0,
        )

    def longer_than(self, limit: int, *excluded: int) -> Iterator[int]:
        """Yield the length of each available chunk longer than ``limit``, in ascending order."""
        for length in islice(self.lengths, bisect_right(self.lengths, limit), None):
            yield from repeat(length, self.counts[length] - excluded.count(length))


def _find_dominating_set(
    inventory: _ChunkInventory, length: int, capacity: int
) -> tuple[int, ...]:
    """Return a dominating set that includes a chunk of ``length``, or an empty tuple if none is found.

    A set dominates if any other feasible choice of additional chunks would fit into the slots of those chosen.
    """
    free_space = capacity - length
    first = inventory.longest(free_space, length)
    if not first:
        return (length,)
    if first == free_space:
        return (length, first)
    if _can_fit(inventory.longer_than(0, length), 3, free_space):
        return ()

    short_lengths = (
        other
        for other in inventory.lengths
        if 2 * other <= free_space and inventory.counts[other] > (other == length)
    )
    if all(
        other + inventory.longest(free_space - other, length, other) <= first
        for other in short_lengths
    ):
        return (length, first)
    second = inventory.longest(free_space - first, length, first)
    if second and not _can_fit(inventory.longer_than(second, length), 2, free_space):
        return (length, first, second)
    return ()


def _can_fit(sorted_lengths: Iterator[int], num_chunks: int, free_space: int) -> bool:
    shortest = list(islice(sorted_lengths, num_chunks))
    return len(shortest) == num_chunks and sum(shortest) <= free_space
