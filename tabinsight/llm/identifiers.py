"""Detect direct identifiers (PII) in text: emails, IP addresses, card numbers, phone numbers and listed names."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabinsight.llm.expressions import let, find_match_spans

# The possessive quantifiers and leading assertions do not affect what matches. They stop Java's regex engine
# from recursing or restarting inside long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
NAME = "name"
SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"


def find_identifier_spans(text: Column, names: Sequence[str] = ()) -> Column:
    """Return matches that pass validation as ``SPANS_SCHEMA``, ordered by kind and start. ``value`` is normalised."""
    spans = F.concat(
        _find_valid_spans(text, "email", PATTERNS["email"], F.lower),
        _find_valid_spans(text, "ip", PATTERNS["ip"], F.lower, _is_valid_ipv4),
        _find_valid_spans(
            text, "card", PATTERNS["card"], _extract_digits, _passes_luhn_check
        ),
        _find_valid_spans(
            text,
            "phone",
            PATTERNS["phone"],
            _extract_digits,
            lambda digits: F.length(digits).between(8, 15),
        ),
    )
    spans = F.when(text.rlike("[@0-9]"), spans).otherwise(F.array().cast(SPANS_SCHEMA))
    if not names:
        return spans
    escaped = [
        "".join(rf"\x{{{ord(char):x}}}" for char in name)
        for name in sorted(names, key=len, reverse=True)
    ]
    name_pattern = (
        rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(escaped)})(?![\p{{L}}\p{{N}}])"
    )
    return F.concat(spans, _find_valid_spans(text, NAME, name_pattern, F.lower))


def _find_valid_spans(
    text: Column,
    kind: str,
    pattern: str,
    normalise: Callable[[Column], Column],
    is_valid: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    def to_span(match: Column) -> Column:
        return F.struct(match.start, match.end, F.lit(kind), normalise(match.value))

    return F.filter(
        F.transform(find_match_spans(text, pattern), to_span).cast(SPANS_SCHEMA),
        lambda span: is_valid(span.value),
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn_check(digits: Column) -> Column:
    """Check that the number has 16 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return let(
            digit.cast("int") * (1 + index % 2),
            lambda value: F.when(value > 9, value - 9).otherwise(value),
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(digits).between(16, 19) & (checksum % 10 == 0)
