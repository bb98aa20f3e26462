"""Detect and mask personal data (PII) using only column expressions, with no shuffle.

A regular expression finds candidate spans, a validator checks them, and context words raise or lower their
score. The patterns use possessive quantifiers and look-behinds, so that a megabyte of digits or letters is
matched in linear time without overflowing the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from shoptrail.llm import checksums
from shoptrail.llm.columns import let, sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25
# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data. If ``base`` is set, valid spans are reported at any score."""

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    confirms: Callable[[Column], Column] = lambda value: lit(True)
    base: bool = False
    # Prefilter: a character present in every match, so most texts skip the regex. Defaults to any digit.
    marker: str | None = None


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: checksums.has_digit_count(
        value, min_digits, max_digits
    ) & checksums.passes_luhn(value)


def _with_boundaries(pattern: str) -> str:
    """Wrap the pattern so that it does not match inside a longer word or grouped number."""
    return rf"(?=[0-9(])(?<![0-9A-Za-z+])(?<![0-9)][\x20.-]){pattern}(?![0-9A-Za-z]|[\x20.-][0-9])"


_CARD_CONTEXT_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("contact", "email", "mail", "write"),
        base=True,
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        ("address", "client", "host", "ip", "server"),
        checksums.is_ip_address,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        0.7,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(16, 19),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.6,
        _PHONE_CONTEXT_WORDS,
        lambda value: checksums.has_digit_count(value, 8, 15),
        base=True,
        marker="+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![0-9A-Za-z]{2})[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
        0.8,
        ("account", "bank", "iban", "transfer"),
        checksums.passes_mod_97,
    ),
    Recognizer(
        "short_card",
        _with_boundaries(r"[3-6](?:[\x20-]?[0-9]){12,14}+"),
        0.3,
        _CARD_CONTEXT_WORDS,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "routing_number",
        _with_boundaries(r"[0-9]{9}"),
        0.2,
        ("aba", "routing", "transit"),
        checksums.passes_aba,
    ),
    Recognizer(
        "ssn",
        _with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        0.4,
        ("social security", "ssn", "taxpayer"),
        checksums.is_issued_ssn,
    ),
    Recognizer(
        "local_phone",
        _with_boundaries(r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return (doc_id, spans) per row. Spans are (kind, start, end, score), ordered by recognizer and then start.

    Offsets are in code points and end-exclusive. Spans of the same kind never overlap, and substrings of a match
    that fails validation are not retried. Null and empty texts have no spans. Rows are processed independently,
    even if their id is null or duplicated; other columns are ignored.
    """
    spans = let(
        sanitize_text(), lambda text: _detect_spans(text, min_score, recognizers)
    )
    return documents.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span from `find_personal_data` with a tag like ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged and take the tag of the earliest span, or of the longest on a tie. Null texts and
    texts without spans are unchanged.
    """

    def mask_text(text: Column) -> Column:
        spans = _detect_spans(text, min_score, recognizers)
        return let(
            spans,
            lambda detected: when(F.size(detected) > 0, _replace_spans(text, detected)),
        )

    return documents.withColumn(
        "text", coalesce(let(sanitize_text(), mask_text), "text")
    )


def _detect_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    def apply_recognizer(recognizer: Recognizer, has_digit: Column) -> Column:
        may_match = text.contains(recognizer.marker) if recognizer.marker else has_digit
        matches = when(may_match, regexp_extract_all(text, lit(recognizer.pattern), 0))
        spans = let(
            matches,
            lambda values: when(
                F.size(values) > 0, _build_validated_spans(text, values, recognizer)
            ),
        )
        filtered_spans = (
            spans
            if recognizer.base
            else F.filter(spans, lambda span: span["score"] >= min_score)
        )
        return coalesce(filtered_spans, array())

    return let(
        text.rlike("[0-9]"),
        lambda has_digit: concat(
            *(apply_recognizer(r, has_digit) for r in recognizers)
        ),
    )


def _build_validated_spans(
    text: Column, matches: Column, recognizer: Recognizer
) -> Column:
    """Build spans for the ``matches`` that pass validation. Offsets are prefix sums of match and gap lengths."""

    def build_spans(gaps: Column, ends: Column) -> Column:
        def build_span(value: Column, i: Column) -> Column:
            before = right(gaps[i], lit(CONTEXT_CHARACTERS))
            after = left(gaps[i + 1], lit(CONTEXT_CHARACTERS))
            fields = struct(
                lit(recognizer.kind).alias("kind"),
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                let(
                    concat_ws(" ", before, after),
                    lambda context: _score_context(context, recognizer),
                ).alias("score"),
            )
            return when(recognizer.confirms(value), fields)

        return F.filter(transform(matches, build_span), lambda span: span.isNotNull())

    def build_from_gaps(gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return let(
            _prefix_scan(lengths, F.size(matches), lambda a, b: a + b),
            lambda ends: build_spans(gaps, ends),
        )

    return let(split(text, recognizer.pattern), build_from_gaps)


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

    delta = (
        contains_any(recognizer.context_words) * CONTEXT_BONUS
        - contains_any(NEGATIVE_CONTEXT_WORDS) * CONTEXT_PENALTY
    )
    return F.round(greatest(lit(0.0), least(lit(1.0), delta + recognizer.score)), 2)


def _prefix_scan(
    values: Column, size: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive scan of a non-empty array by stride doubling; appending per element would be quadratic."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    return aggregate(sequence(lit(0), log2(size).cast("int")), values, scan_step)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Slices the text as UTF-32, whose fixed width gives constant-time offset lookups."""

    def build_masked_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            content = substring(utf32, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit("\ufeff".encode("utf-32-be")), content), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(
                slice_text(prev_end, span["start"]),
                lit("<"),
                upper(span["kind"]),
                lit(">"),
            )
            return when(span["start"] >= prev_end, segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(
            transform(sorted_spans, lambda span: -span["minus_end"]),
            F.size(sorted_spans),
            greatest,
        )
        return let(
            encode(text, "UTF-32"),
            lambda utf32: let(
                max_ends, lambda ends: build_masked_text(utf32, sorted_spans, ends)
            ),
        )

    def sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            span["kind"].alias("kind"),
        )

    return let(sort_array(transform(spans, sort_key)), replace_sorted_spans)
