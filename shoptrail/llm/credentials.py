"""Secret scanning that links the components of a credential.

Some matches are secrets on their own. Others, such as a username, a host or a random-looking string, are common
and only significant in combination. The scan emits all of them as candidates. An interval join then looks for
complementary candidates nearby in the same scope, and a weak candidate is reported only if it has one.
"""

import re
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from shoptrail.llm.columns import select_id_and_text
from shoptrail.llm.tasks import map_text_batches
from shoptrail.runtime import materialize_to_parquet

# Maximum number of characters between two components of the same credential.
MAX_LINK_DISTANCE = 256
# A scope ends at a blank line, a section header like [staging], or a YAML document separator (---).
SCOPE_DELIMITER_PATTERN = re.compile(r"\n[ \t]*(?:\[[^\[\]\n]+\]|---)?\r?(?=\n)")

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialDetector:
    """A regex rule that detects one credential component. The pattern must be valid in both RE2 and Python."""

    kind: str
    role: str
    pattern: str
    weak: bool = False
    accepts: Callable[[re.Match], bool] = bool
    span_group: int = 0


def _has_mixed_case_and_digit(match: re.Match) -> bool:
    return all(
        re.search(char_class, match[0]) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
# Order sets precedence: a weak candidate is dropped if it overlaps a candidate from an earlier detector.
DETECTORS = (
    CredentialDetector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda match: len(match[2]) >= 6,
    ),
    CredentialDetector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    CredentialDetector("hex", SECRET, r"[0-9a-f]{24,}"),
    CredentialDetector(
        "url_password", SECRET, r"://[^\s/:@]+:([^\s/@]+)@", weak=True, span_group=1
    ),
    CredentialDetector(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]+@)?([A-Za-z0-9.-]+(?::[0-9]+)?)",
        weak=True,
        span_group=1,
    ),
    CredentialDetector(
        "host",
        ENDPOINT,
        rf"(?i)(?:hostname|host|server|endpoint){_ASSIGNMENT_PATTERN}[a-z0-9.-]+(?::[0-9]+)?",
        weak=True,
    ),
    CredentialDetector(
        "login",
        IDENTIFIER,
        rf"(?i)(?:user_?name|user|login|(?:user|client|app|account|access_?key)_?id){_ASSIGNMENT_PATTERN}[a-z0-9@_.+-]+",
        weak=True,
    ),
    CredentialDetector(
        "passphrase",
        SECRET,
        rf"""(?i)(?:password|passwd|pass|pwd|secret){_ASSIGNMENT_PATTERN}[^\s"';,]{{3,}}""",
        weak=True,
    ),
    CredentialDetector(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{32,}={0,2}",
        weak=True,
        accepts=_has_mixed_case_and_digit,
    ),
)

_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "listed": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "role": pa.string(),
        "weak": pa.bool_(),
        "scope": pa.int32(),
    }
)
_CANDIDATE_ARRAY_DDL = "array<struct<start int, listed int, end int, kind string, role string, weak boolean, scope int>>"


def find_secrets(documents: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return (doc_id, spans) for every row, where each span is (kind, start, end, role, weak, linked_roles).

    Offsets are in code points and end-exclusive. Spans are sorted by start, with ties in `DETECTORS` order.
    ``linked_roles`` lists the complementary roles within ``reach`` characters in the same scope: identifiers and
    endpoints for a secret, and secrets for those two. Null and empty texts have no spans. Each row is scanned
    independently, even if its id is null or duplicated; other columns are ignored.
    """
    scanned = map_text_batches(
        select_id_and_text(documents),
        _scan,
        f"doc_id long, candidates {_CANDIDATE_ARRAY_DDL}",
    )
    scanned = materialize_to_parquet(
        scanned.withColumn("row", monotonically_increasing_id()), "credential-parts"
    )
    candidates = scanned.selectExpr("row", "inline(candidates)")

    span_expr = "struct(kind, start, end, role, weak, linked_roles) AS span"
    findings = (
        _add_linked_roles(candidates, reach)
        .where("NOT weak OR size(linked_roles) > 0")
        .groupBy("row")
        .agg(
            expr(
                f"sort_array(collect_list(struct(start, listed, {span_expr}))).span AS spans"
            )
        )
    )
    return scanned.join(findings, "row", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def _add_linked_roles(candidates: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_roles`` using a binned interval join with bins of ``reach`` characters.

    Candidates with the same role in a bin are first merged into one bounding interval, which avoids a pairwise
    join. The result is still exact: a candidate's search window is wider than a bin, so it cannot fall into a gap
    inside a bounding interval.
    """

    def explode_bins(start_expr: str, end_expr: str) -> str:
        return f"explode(sequence(greatest({start_expr}, 0) div {reach}, ({end_expr}) div {reach})) AS cell"

    bounding_intervals = (
        candidates.selectExpr("*", explode_bins("start", "end"))
        .groupBy("row", "scope", "cell", "role")
        .agg(expr("min(start) AS start"), expr("max(end) AS end"))
    )
    search_windows = candidates.selectExpr(
        "*", explode_bins(f"start - {reach}", f"end + {reach}")
    )
    join_condition = expr(
        f"""own.row = other.row AND own.scope = other.scope AND own.cell = other.cell
        AND (own.role = '{SECRET}') != (other.role = '{SECRET}')
        AND other.start <= own.end + {reach} AND other.end >= own.start - {reach}"""
    )
    return (
        search_windows.alias("own")
        .join(bounding_intervals.alias("other"), join_condition, "left")
        .groupBy(*(f"own.{name}" for name in candidates.columns))
        .agg(expr("sort_array(collect_set(other.role)) AS linked_roles"))
    )


def _scan(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Prefilter texts with a fast RE2 pass, then extract spans only for the patterns that matched."""
    texts = rows["text"]
    has_match = np.column_stack(
        [pc.match_substring_regex(texts, detector.pattern) for detector in DETECTORS]
    )
    candidates: list[Sequence[tuple]] = [()] * len(rows)
    for row_idx in np.flatnonzero(has_match.any(axis=1)):
        candidates[row_idx] = _find_candidates(
            texts[row_idx].as_py(), np.flatnonzero(has_match[row_idx]).tolist()
        )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "candidates": pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE)),
        }
    )


def _find_candidates(text: str, detector_indices: Sequence[int]) -> list[tuple]:
    scope_ends = [match.end() for match in SCOPE_DELIMITER_PATTERN.finditer(text)]
    covered = np.zeros(len(text), bool)
    candidates = []
    for detector_idx in detector_indices:
        detector = DETECTORS[detector_idx]
        for match in filter(
            detector.accepts, re.finditer(detector.pattern, text, re.ASCII)
        ):
            start, end = match.span(detector.span_group)
            if not (detector.weak and covered[start:end].any()):
                covered[start:end] = True
                candidates.append(
                    (
                        start,
                        detector_idx,
                        end,
                        detector.kind,
                        detector.role,
                        detector.weak,
                        bisect_right(scope_ends, start),
                    )
                )
    return candidates
