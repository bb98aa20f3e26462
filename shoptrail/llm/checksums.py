"""Column expressions that validate matched personal and account identifiers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    transform,
    when,
)

# Digit weights for an ABA routing number, starting from the rightmost digit.
ABA_WEIGHTS = (1, 7, 3)
SHORTEST_IBAN, LONGEST_IBAN = 15, 34


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_mod10(value: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Check whether ``term_fn(digit, position)`` sums to a multiple of ten. Position 0 is the rightmost digit."""
    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    terms = transform(
        digits, lambda digit, position: term_fn(digit.cast("int"), position)
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check whether the digit count is between ``min_digits`` and ``max_digits``, inclusive."""
    return length(_extract_digits(value)).between(min_digits, max_digits)


def passes_luhn(value: Column) -> Column:
    """Validate a payment card's Luhn checksum: every second digit is doubled and the result's digits are summed."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return _passes_mod10(value, luhn_term)


def passes_aba(value: Column) -> Column:
    """Validate the checksum of a US bank (ABA) routing number."""
    return _passes_mod10(
        value, lambda digit, position: digit * lit(list(ABA_WEIGHTS))[position % 3]
    )


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN: with the first four characters moved to the end and A-Z mapped to 10-35, mod 97 must be 1."""
    rearranged = concat(substr(value, lit(5)), left(value, lit(4)))
    characters = regexp_extract_all(rearranged, lit("[0-9A-Z]"), 0)
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        numbers,
        lit(0),
        lambda acc, number: (acc * when(number < 10, 10).otherwise(100) + number) % 97,
    )
    return size(characters).between(SHORTEST_IBAN, LONGEST_IBAN) & (remainder == 1)


def is_ip_address(value: Column) -> Column:
    """Check whether every octet is at most 255, allowing any number of leading zeros."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_issued_ssn(value: Column) -> Column:
    """Reject SSNs that are never issued: those with an all-zero group or an area number of 666 or 900-999."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")
