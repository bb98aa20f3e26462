# Every key, password, user and host in this file is fake test data.
import hashlib
import random
import re

import pyarrow.parquet as pq

from shoptrail.llm import queries
from shoptrail.llm.credentials import MAX_LINK_DISTANCE, find_secrets
from tests.builders import collect_sorted_rows
from tests.llm.samples import documents

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "MadeUpForTests0123456789/MadeUpForTests+"
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, (kind, *match.span()))
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def scan_texts(spark, texts, **options):
    spans_by_id = dict(
        find_secrets(documents(spark, enumerate(texts)), **options).collect()
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_strong_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PASSWORD",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "abc",
        "12345",
        "é😀",
        "\n",
    ]
    fragments += [ACCESS_KEY, ACCESS_KEY[:-1], "0123456789ab", "user=", "://"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "f" * 2_000_000,
        "token=abcde",
        "😀 " * 300_000 + "token=abcdef",
    ]
    actual = [
        [span[:3] for span in spans if not span.weak]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == [reference_secret_spans(text) for text in texts]


def test_weak_spans_require_nearby_complementary_span(spark):
    cases = {
        FAKE_SECRET: [],
        "user=ada host=db.example.test": [],
        "pwd=a!b and pass=c!d": [],
        f"{ACCESS_KEY} {FAKE_SECRET}": ["access", "opaque"],
        f"{ACCESS_KEY} {FAKE_SECRET.lower()}": ["access"],
        "user=ada\npwd=s3!x\nhost=db.example.test": ["login", "passphrase", "host"],
        "postgres://ada:s3!x@db.example.test:5432/shop": ["url_password", "url_host"],
        f"https://docs.example.test/{FAKE_SECRET}": [],
        "user=ada\n\npwd=s3!x": [],
        "user=ada\r\n \r\npwd=s3!x": [],
        "user=ada\n[staging]\npwd=s3!x\nlogin=bob": ["passphrase", "login"],
        "user=ada" + " " * MAX_LINK_DISTANCE + "pwd=s3!x": ["login", "passphrase"],
        "user=ada" + " " * (MAX_LINK_DISTANCE + 1) + "pwd=s3!x": [],
    }
    assert [
        [span.kind for span in spans] for spans in scan_texts(spark, list(cases))
    ] == list(cases.values())


def test_interval_join_matches_brute_force(spark):
    rng, max_distance = random.Random(2), 12
    roles = {
        "user=ada": "identifier",
        "pwd=s3!x": "secret",
        "host=db": "endpoint",
        FAKE_SECRET: "secret",
    }
    text, parts, scope = "", [], 0
    for _ in range(600):
        part, gap = rng.choice(list(roles)), rng.choice(
            [" " * rng.randint(1, 25)] * 5 + ["\n\n"]
        )
        parts.append((len(text), len(text) + len(part), roles[part], scope))
        text, scope = text + part + gap, scope + (gap == "\n\n")

    def find_linked_roles(start, end, role, scope):
        nearby = (
            other
            for other in parts
            if other[3] == scope
            and other[0] <= end + max_distance
            and other[1] >= start - max_distance
        )
        return sorted(
            {
                other[2]
                for other in nearby
                if (other[2] == "secret") != (role == "secret")
            }
        )

    expected = [
        (*part[:2], find_linked_roles(*part))
        for part in parts
        if find_linked_roles(*part)
    ]
    assert [
        (span.start, span.end, span.linked_roles)
        for span in scan_texts(spark, [text], reach=max_distance)[0]
    ] == expected


def test_does_not_link_spans_across_rows_with_same_id(spark):
    rows = [(1, "user=ada"), (1, "pwd=s3!x"), (None, ACCESS_KEY), (None, ACCESS_KEY)]
    span_counts_df = find_secrets(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_sorted_rows(span_counts_df) == [(None, 1), (None, 1), (1, 0), (1, 0)]
    assert find_secrets(documents(spark, [])).isEmpty()


def test_query_counts_and_hashes_strong_spans(spark, data_root):
    expected = []
    for row in (
        pq.read_table(f"{data_root}/sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        spans = reference_secret_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert (
        collect_sorted_rows(
            queries.secret_scan(spark, f"{data_root}/sf0.01").drop("spans")
        )
        == expected
    )
