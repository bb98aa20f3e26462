import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import packing, queries
from shoptrail.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    plan_sequences,
    reduce_by_dominance,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.samples import documents, random_text, with_conflicting_columns


def min_sequence_count(lengths, capacity):
    @cache
    def search(index, loads):
        if index == len(lengths):
            return len(loads)
        options = [loads + (lengths[index],)]
        options += [
            (*loads[:n], load + lengths[index], *loads[n + 1 :])
            for n, load in enumerate(loads)
        ]
        return min(
            search(index + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return search(0, ())


def pattern_token_counts(patterns):
    return sorted(
        sum(length * count for length, count in runs)
        for runs, num_sequences in patterns
        for _ in range(num_sequences)
    )


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def contiguous_token_counts(packed_df):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, pattern_sizes = random.Random(1), set()
    for _ in range(1500):
        lengths = [
            rng.randint(rng.choice([1, 5]), 20) for _ in range(rng.randint(1, 9))
        ]
        fixed, remainder = reduce_by_dominance(Counter(lengths), 24)
        remaining_lengths = list(Counter(remainder).elements())
        assert (
            sum(pattern_token_counts(fixed)) + sum(remaining_lengths) == sum(lengths)
            and max(pattern_token_counts(fixed), default=0) <= 24
        )
        assert len(pattern_token_counts(fixed)) + min_sequence_count(
            remaining_lengths, 24
        ) == min_sequence_count(lengths, 24)
        pattern_sizes |= {sum(count for _, count in pattern.runs) for pattern in fixed}
    assert pattern_sizes == {1, 2, 3}


def test_dominance_reduction_fixes_repeated_patterns_in_bulk():
    fixed, remainder = reduce_by_dominance(
        {10: 10**12, 7: 10**12, 3: 10**12, 1: 50}, 10
    )
    assert fixed == [
        PackingPattern(((10, 1),), 10**12),
        PackingPattern(((7, 1), (3, 1)), 10**12),
    ] and remainder == {1: 50}


def test_histogram_best_fit_matches_per_chunk_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        lengths, loads = rng.choices(rng.sample(range(1, 65), 8), k=150), []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 64), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + length)
        assert pattern_token_counts(
            best_fit_decreasing(Counter(lengths), 64)
        ) == sorted(loads)


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_sequences({4: 1, length: 1}, 8)


def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark, tokenizer, vocabulary
):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        random_text(rng, 3000),
        *(random_text(rng, n % 9) for n in range(90)),
    ]
    rows = [(None, "no id"), *enumerate(texts), (4, texts[4])]
    packed_df = packing.pack_chunks(
        packing.chunk_documents(documents(spark, rows), vocabulary, 16), 16
    )
    assert Counter(
        collect_sorted_rows(packed_df.drop("sequence_id", "offset"))
    ) == Counter(expected_pieces(tokenizer, rows, 16))
    assert max(contiguous_token_counts(packed_df)) == 16

    sequences = dict(
        collect_sorted_rows(
            packing.assemble_sequences(packed_df), "sequence_id", "tokens"
        )
    )
    for sequence_id, offset, tokens in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "tokens"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(tokens)
    assert packing.pack_chunks(
        packing.chunk_documents(documents(spark, []), vocabulary)
    ).isEmpty()


def test_pack_chunks_preserves_extra_columns(spark):
    chunks_df = with_conflicting_columns(
        make_df(spark, "doc_id long, piece int, length long", [(1, 0, 3), (2, 0, 5)])
    )
    packed_df = packing.pack_chunks(chunks_df, 8)
    assert collect_sorted_rows(
        packed_df, "doc_id", "rank", "sequence_id", "offset"
    ) == [(1, "other", 0, 5), (2, "other", 0, 0)]


def test_query_matches_reference_chunks_with_low_padding(spark, tokenizer, data_root):
    table = pq.read_table(f"{data_root}/sf0.01/documents.parquet")
    chunks = expected_pieces(
        tokenizer, zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), 1024
    )
    packed_df = queries.best_fit_packing(spark, f"{data_root}/sf0.01")
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(
        (*fields, zlib.crc32(ids)) for *fields, ids in chunks
    )
    token_counts = contiguous_token_counts(packed_df)
    assert (
        max(token_counts) <= 1024
        and len(token_counts) <= 1.01 * sum(token_counts) / 1024
    )
