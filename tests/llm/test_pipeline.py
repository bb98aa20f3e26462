# The texts (including the deliberately low-quality ones) and the email address in this file are synthetic test data.
import random

import pytest

import corpus_pipeline
from shoptrail.runtime import materialize_to_parquet
from tests.builders import make_df, collect_sorted_rows
from tests.llm.samples import (
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def write_input_tables(spark, data_dir, texts, label_rows):
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    docs_df = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    clean = {doc_id: random_text(rng, rng.randint(200, 700)) for doc_id in range(60)}
    low_quality = {
        doc_id: random_text(rng, 400).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    duplicates = {
        200: clean[1],
        201: replace_random_words(rng, clean[2], 2),
        202: low_quality[100],
    }
    clean[3] += " ada@example.test"
    label_rows = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    docs_df = write_input_tables(
        spark,
        tmp_path,
        [*(clean | low_quality | duplicates).items(), (4, clean[4])],
        label_rows,
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize_to_parquet(
                stage(spark, results[-1] if results else docs_df, str(tmp_path)), name
            )
        )
    filtered_df, deduplicated_df, masked_df, packed_df = results
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == masked_df.dtypes
        == docs_df.dtypes
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in sorted([*clean, 4, 200, 201])
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(clean.items())

    clean[3] = clean[3].replace("ada@example.test", "<EMAIL>")
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in clean.items()
    ]
    token_counts = [
        (doc_id, len(tokenizer.encode(text).ids) + 1) for doc_id, text in clean.items()
    ]
    assert (
        collect_sorted_rows(packed_df.groupBy("doc_id").sum("length")) == token_counts
    )


@pytest.mark.parametrize(
    ("texts", "lengths"),
    [
        ([], []),
        (
            [(None, "a b"), (1, None), (2, ""), (3, "a b"), (4, "A B")],
            [(None, 3), (1, 1), (2, 1), (3, 3)],
        ),
    ],
)
def test_pipeline_handles_edge_case_inputs_without_labels(
    spark, tmp_path, texts, lengths
):
    write_input_tables(spark, tmp_path, texts, [])
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length"
        )
        == lengths
    )
