# Every address, card, account and phone number in this file is fake test data.
import hashlib
import random
import re

import pyarrow.parquet as pq

from shoptrail.llm import queries
from shoptrail.llm.personal_data import find_personal_data, mask_personal_data
from tests.builders import collect_sorted_rows
from tests.llm.samples import documents

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii_spans(spark, texts):
    spans_by_id = dict(find_personal_data(documents(spark, enumerate(texts))).collect())
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        ".",
        " ",
        "-",
        "+",
        "+1 (",
        ")",
        "1",
        "255",
        "256",
        "007",
        "😀",
        "é",
    ]
    fragments += ["x", "\n", CARD_NUMBER, "1.2.3.4", "99999999999", "٣"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "0" * 30 + "1.2.3.4"]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_PII_RULES]
        for spans in detect_pii_spans(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == REFERENCE_PII_RULES.keys()


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": ["iban"],
        "GB82WEST12345698765432": ["iban"],
        "GB83WEST12345698765432": [],
        "amex 3782 822463 10005": ["short_card"],
        "amex 3782 822463 10006": [],
        "3782 822463 10005": [],
        "routing 123456780": ["routing_number"],
        "routing 123456781": [],
        "my SSN is 123-45-6789": ["ssn"],
        "my SSN is 666-45-6789": [],
        "123-45-6789": [],
        "call (202) 555-0143": ["local_phone"],
        "call about order 202-555-0143": [],
        "call +1 (202) 555-0143": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in detect_pii_spans(spark, list(cases))
    ] == list(cases.values())


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = [
        "10.0.0.1",
        "server 10.0.0.1",
        "10.0.0.1 is the version",
        "server" + " " * 40 + "10.0.0.1",
    ]
    assert [spans[0].score for spans in detect_pii_spans(spark, texts)] == [
        0.6,
        0.95,
        0.35,
        0.6,
    ]


def test_handles_long_runs_and_many_spans_without_truncation(spark):
    texts = [
        "1 " * 300_000,
        "7" * 500_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 200_000,
        "😀 a@b.c " * 30_000,
    ]
    actual = detect_pii_spans(spark, texts)
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 30_000]
    assert actual[-1][-1][:3] == ("email", 8 * 29_999 + 2, 8 * 29_999 + 7)
    assert (
        mask_personal_data(documents(spark, [(1, texts[-1])])).first().text
        == "😀 <EMAIL> " * 30_000
    )


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = [
        (
            None,
            f"\ufeffé😀 {CARD_NUMBER}\ufeff, a@b.c",
            "\ufeffé😀 <CARD>\ufeff, <EMAIL>",
        ),
        (1, "a@10.0.0.1", "<EMAIL>"),
        (1, "a@10.0.0.1", "<EMAIL>"),
        (2, "+1 202 555 0143@b.c!", "<PHONE>!"),
        (3, "nothing 123", "nothing 123"),
        (4, "", ""),
        (5, None, None),
    ]
    input_df = documents(spark, [case[:2] for case in cases])
    masked_df = mask_personal_data(input_df)
    assert masked_df.columns == input_df.columns
    assert collect_sorted_rows(masked_df, "doc_id", "text", "spans") == [
        (doc_id, text, "other") for doc_id, _, text in cases
    ]
    assert mask_personal_data(documents(spark, [])).isEmpty()


def test_query_hashes_base_spans_without_shuffle_or_python_udf(spark, data_root):
    expected = []
    for row in (
        pq.read_table(f"{data_root}/sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        spans = find_reference_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result_df = queries.personal_data_scan(spark, f"{data_root}/sf0.01")
    assert collect_sorted_rows(result_df.drop("spans")) == expected
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
