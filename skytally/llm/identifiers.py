"""Column expressions for pattern-based detection of personal identifiers (PII).

Every pattern runs in linear time and constant stack space. Lookbehinds prevent retrying
inside a run of characters that just failed to match, and quantifiers are possessive.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from skytally.llm.expressions import let, prefix_scan


@dataclass(frozen=True)
class Identifier:
    """A detection rule for one kind of sensitive value. Matches are leftmost and do not overlap."""

    kind: str
    pattern: str
    # A much cheaper prefilter regex. It must match every text that the full pattern matches.
    clue: str = ""
    # Validates a match. Rejected matches are dropped without being searched for a shorter match.
    accepts: Callable[[Column], Column] = isnotnull
    # Normalizes a match so that different formats of the same value compare equal.
    canonical: Callable[[Column], Column] = lower


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(_digits(value)), ""), weight_digit)
    checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return length(_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


EMAIL = Identifier(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    clue="@",
)
IP = Identifier("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ip_address)
CARD = Identifier("card", r"[0-9](?:[ -]?[0-9]){15,}+", "[0-9]", _is_card, _digits)
PHONE = Identifier("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", _is_phone, _digits)

STANDARD_IDENTIFIERS = (EMAIL, IP, CARD, PHONE)


def listed(kind: str, names: Sequence[str]) -> Identifier:
    """Build a case-insensitive identifier from words or phrases, such as names or diagnoses."""
    if not names or not all(names):
        raise ValueError("there must be names to protect, and none may be empty")
    alternation = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return Identifier(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return an array of structs with each match's ``value``, ``start`` and ``end``.

    Positions are zero-based code point offsets, and the end is exclusive.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, n: length(gaps[n]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, n: struct(
                values[n].alias("value"),
                (end - length(values[n])).alias("start"),
                end.alias("end"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda values: let(
            split(text, pattern), lambda gaps: add_offsets(values, gaps)
        ),
    )


def find_identifiers(
    text: Column,
    identifiers: Sequence[Identifier],
    describe: Callable[[Identifier, Column], Column],
) -> Column:
    """Return ``describe(identifier, match)`` for each valid match, ordered by kind and position."""

    def match_identifier(identifier: Identifier) -> Column:
        matches = find_matches(text, identifier.pattern)
        valid_matches = F.filter(
            matches, lambda match: identifier.accepts(match["value"])
        )
        descriptions = transform(
            valid_matches, lambda match: describe(identifier, match)
        )
        return when(text.rlike(identifier.clue), descriptions).otherwise(array())

    return concat(*map(match_identifier, identifiers))
