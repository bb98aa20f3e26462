import numpy as np
import pytest
from pyspark.errors import PythonException

from shoptrail.llm.storage import list_files
from shoptrail.llm.token_counts import count_document_tokens, summarize_by_file
from tests.builders import make_df, collect_sorted_rows
from tests.llm.samples import with_conflicting_columns

END = 9


def compute_reference_spans(token_ids):
    spans, start = [], 0
    for position, token in enumerate(token_ids):
        if token == END:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("token_type", "block_tokens"),
    [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 10**6)],
)
def test_blockwise_counts_match_sequential_scan(
    spark, tmp_path, token_type, block_tokens
):
    tokens_by_file = {
        "mixed": np.random.default_rng(1).integers(0, 12, 700).tolist(),
        "one long": [1] * 500 + [END],
        "cut-off": [1, END, 2, 3],
        "no-separator": [END << 8] * 20,
        "empty-documents": [END] * 15,
        "empty": [],
    }
    for name, ids in tokens_by_file.items():
        np.array(ids, token_type).tofile(tmp_path / f"{name}.bin")
    counts_df = count_document_tokens(
        list_files(spark, str(tmp_path), "*.bin"), END, token_type, block_tokens
    )
    actual_df = counts_df.selectExpr(
        "url_decode(regexp_extract(path, '([^/]+).bin$')) AS name", "* EXCEPT (path)"
    )
    expected = sorted(
        (name, *span)
        for name, ids in tokens_by_file.items()
        for span in compute_reference_spans(ids)
    )
    assert collect_sorted_rows(actual_df) == expected
    assert collect_sorted_rows(summarize_by_file(counts_df))[0] == (
        None,
        len(expected),
        sum(row[3] for row in expected),
        500,
    )


def test_ignores_duplicate_and_null_file_listings(spark, tmp_path):
    path = str(tmp_path / "ids.bin")
    np.array([1, 2, END], "<u2").tofile(path)
    listings = [(path, 6), (path, 6), (None, 6), ("x", None)]
    files_df = with_conflicting_columns(
        make_df(spark, "path string, size long", listings)
    )
    assert collect_sorted_rows(count_document_tokens(files_df, END)) == [
        (path, 0, 0, 2, True)
    ]
    assert count_document_tokens(files_df.limit(0), END).isEmpty()


def test_rejects_truncated_file_and_out_of_range_separator(spark, tmp_path):
    (tmp_path / "ids.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="whole tokens"):
        count_document_tokens(list_files(spark, str(tmp_path)), END)
    with pytest.raises(ValueError, match="cannot hold"):
        count_document_tokens(list_files(spark, str(tmp_path)), 70_000)
