import hashlib
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import bpe, queries
from shoptrail.llm.vocabulary import Vocabulary
from tests.builders import make_df, collect_sorted_rows
from tests.llm.samples import documents, random_text
from tests.task_counts import measured

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "'",
    "'s",
    "'re",
    "'ll",
    "a",
    "the",
    "0",
    "7",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "=",
    "-",
    "é",
    "😀",
    "語",
    "\x00",
    "ab",
    "!",
]
edge_case_texts = st.lists(
    st.tuples(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3),
        st.sampled_from([1, 1, 1, 1, 2, 3, 50, 333]),
    ),
    max_size=60,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200, derandomize=True)
@given(texts=st.lists(edge_case_texts, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, vocabulary, texts):
    ids = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == [reference_token_ids(tokenizer, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_for_all_tokens_and_low_code_points(
    tokenizer, vocabulary
):
    rng = random.Random(3)
    tokens = [
        token_bytes.decode(errors="ignore").strip()
        for token_bytes in vocabulary.spellings
    ]
    words = (
        tokens
        + [f"1{token}" for token in tokens]
        + ["".join(rng.choices(tokens, k=3)) for _ in range(30_000)]
    )
    words += [
        f"a{chr(code_point)}1{chr(code_point)}.{chr(code_point)}'s"
        for code_point in range(0x600)
    ]
    texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@settings(deadline=None, max_examples=300, derandomize=True)
@given(text=edge_case_texts.filter(bool), leaf_bytes=st.sampled_from([8, 61, 400]))
def test_merged_leaves_match_full_text_encoding(
    tokenizer, vocabulary, text, leaf_bytes
):
    leaves = [
        vocabulary.encode_one(leaf.decode())
        for leaf in bpe.bisect_utf8(text.encode(), leaf_bytes)
    ]
    assert bpe.merge_encoded_leaves(leaves, vocabulary).tolist() == reference_token_ids(
        tokenizer, text
    )


def test_long_and_edge_case_documents_round_trip(spark, tokenizer, vocabulary):
    rng = random.Random(1)
    long_text = random_text(rng, 30_000)
    texts = [
        None,
        "",
        "short",
        long_text,
        long_text.replace(" ", ""),
        "a" * 50_001,
        " " * 9_000 + "x",
        "😀語" * 4_000,
    ]
    rows = [
        (None, long_text),
        *enumerate(texts),
        (len(texts), long_text),
        (len(texts), long_text),
        (len(texts), "z" + long_text),
    ]
    encoded_df = bpe.encode_documents(
        documents(spark, rows), vocabulary, leaf_bytes=2_000
    )
    actual = collect_sorted_rows(
        bpe.decode_documents(encoded_df, vocabulary), "doc_id", "text", "ids"
    )
    assert sorted(actual, key=repr) == sorted(
        ((n, t or "", reference_token_ids(tokenizer, t)) for n, t in rows), key=repr
    )
    assert bpe.decode_documents(
        bpe.encode_documents(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_duplicate_long_rows_are_counted_instead_of_shuffled(
    spark, tokenizer, vocabulary
):
    text = random_text(random.Random(4), 100)
    num_copies = 4 * bpe.REPEATS_PER_BATCH + 1
    docs_df = make_df(
        spark, "doc_id long, text string", [(None, text)] * num_copies
    ).coalesce(2)
    with measured(spark) as metrics:
        actual = collect_sorted_rows(
            bpe.encode_documents(docs_df, vocabulary, leaf_bytes=200)
        )
    assert actual == [(None, reference_token_ids(tokenizer, text))] * num_copies
    assert sum(map(sum, metrics.shuffled_rows)) < 100


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, vocabulary):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(30)]
        for _ in range(200)
    ] + [[50256], []]
    ids_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([*id_lists, None, [None, -1, 64]]),
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert collect_sorted_rows(
        bpe.decode_documents(ids_df, vocabulary), "doc_id", "text"
    ) == list(enumerate(expected))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_hashes_token_ids_and_decoded_text(spark, tokenizer, data_root):
    expected = []
    for row in (
        pq.read_table(f"{data_root}/sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = reference_token_ids(tokenizer, row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert (
        collect_sorted_rows(queries.bpe_codec(spark, f"{data_root}/sf0.01")) == expected
    )
