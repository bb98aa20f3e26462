"""Word shingle sets, and a global shingle ordering that sorts frequent shingles last."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shoptrail.llm.tasks import find_run_offsets, sizes_to_offsets

# The frequency hash table has 2**SLOT_BITS slots, so it takes 16 MB regardless of corpus size.
SLOT_BITS = 22
CHECK_BITS = 24

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words has a single
    shingle, and a text with no words has none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary())
    word_ids = words.indices.to_numpy()
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[word_ids]
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )
    hashes = hashes[word_ids[is_word]]
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(token_lists.value_lengths().to_numpy())
    ]

    shingles = _hash_word_windows(hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        else:
            yield _hash_word_windows(hashes[start:end], max(end - start, 1))


def _hash_word_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
        window_hashes *= _ODD_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes.view(np.int64)


def fingerprints(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 128-bit hash of each set, as two int64 columns."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64).reshape(-1, 2)


def count_shared_shingles(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that occur in more than one set, and the number of sets containing each."""
    shingles = np.sort(np.concatenate(sets))
    offsets = find_run_offsets(shingles)
    counts = np.diff(offsets)
    return shingles[offsets[:-1][counts > 1]], counts[counts > 1]


class ShingleFrequencies:
    """Hash table storing the level (log2 document frequency) of the most frequent shingle in each slot.

    All other shingles are at level 0. Levels only determine the order in which a join considers shingles: any
    order gives the same matches, but a good one produces fewer candidates.
    """

    def __init__(self, repeats: DataFrame) -> None:
        """Aggregate the (shingle, documents) counts in ``repeats``. Collects at most one row per slot to the driver."""
        slot_sql = f"shingle & {(1 << SLOT_BITS) - 1}"
        check_sql = f"shiftright(shingle, {SLOT_BITS}) & {(1 << CHECK_BITS) - 1}"
        entries = (
            repeats.groupBy("shingle")
            .agg(expr("int(log2(sum(documents))) AS level"))
            .groupBy(expr(f"int({slot_sql}) AS slot"))
            .agg(
                expr(f"max(shiftleft(level, {CHECK_BITS}) | int({check_sql})) AS entry")
            )
            .toArrow()
        )
        self._entries = np.zeros(1 << SLOT_BITS, np.int32)
        self._entries[entries["slot"].to_numpy()] = entries["entry"].to_numpy()

    def levels(self, shingles: np.ndarray) -> np.ndarray:
        entries = self._entries[shingles & ((1 << SLOT_BITS) - 1)]
        is_present = (entries ^ (shingles >> SLOT_BITS)) & ((1 << CHECK_BITS) - 1) == 0
        return (entries >> CHECK_BITS).astype(np.int8) * is_present
