"""Detect personal identifiers (PII) by regex pattern or from a list of phrases.

Matches are leftmost and do not overlap within an identifier type. A match that fails validation is dropped
without retrying a shorter one. Quantifiers are possessive and matching never restarts inside a run of
characters that has already failed, so a search takes linear time and constant stack space for any text length.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exists,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Lookup table for the Luhn check: position d holds the digit sum of 2 * d.
_LUHN_DOUBLED_DIGITS = "0246813579"


def _always_valid(_: Column) -> Column:
    return lit(True)


class IdentifierType(NamedTuple):
    """The detection rules for one type of identifier.

    ``check`` validates a match, ``canonical`` normalizes all variants of an identifier to the same string, and
    ``needs`` is a substring that every match contains, used as a prefilter so most texts skip the regex search.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column] = _always_valid
    canonical: Callable[[Column], Column] = lower
    needs: str = ""

    def matches(self, text: Column) -> Column:
        """Return all regex matches without validating them, or null if the text fails the ``needs`` prefilter."""
        return when(
            text.contains(self.needs), regexp_extract_all(text, lit(self.pattern), 0)
        )


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _normalise_phrase(text: Column) -> Column:
    return lower(regexp_replace(text, r"(?U)\s+", " "))


def _is_valid_ip(text: Column) -> Column:
    return forall(
        split(text, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card_number(text: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", _LUHN_DOUBLED_DIGITS))
            .cast("int")
        )

    luhn_values = transform(
        reverse(regexp_extract_all(text, lit("[0-9]"), 0)), to_luhn_value
    )
    passes_luhn = (
        aggregate(luhn_values, lit(0), lambda total, value: total + value) % 10 == 0
    )
    return length(_extract_digits(text)).between(13, 19) & passes_luhn


def _is_valid_phone_number(text: Column) -> Column:
    return length(_extract_digits(text)).between(9, 15)


IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    IdentifierType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_valid_ip, needs="."
    ),
    IdentifierType(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_valid_phone_number,
        _extract_digits,
        needs="+",
    ),
)


def identifier_type_from_phrases(name: str, phrases: Iterable[str]) -> IdentifierType:
    """Build an identifier type from a list of phrases, such as people's names or diagnoses.

    Phrases match case-insensitively on word boundaries, with any whitespace between words. Longer phrases take precedence.
    """
    phrase_patterns = {
        r"\s++".join(map(re.escape, phrase.split())) for phrase in phrases
    } - {""}
    if not phrase_patterns:
        raise ValueError("At least one phrase must hold a word.")
    alternation = "|".join(
        sorted(phrase_patterns, key=lambda pattern: (-len(pattern), pattern))
    )
    word_char = r"[\p{L}\p{M}\p{N}]"
    return IdentifierType(
        name,
        f"(?iU)(?<!{word_char})(?:{alternation})(?!{word_char})",
        canonical=_normalise_phrase,
    )


def contains_identifier(
    text: Column, identifier_types: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return whether the text contains a valid match for any of the identifier types."""
    return reduce(
        or_,
        (
            coalesce(exists(id_type.matches(text), id_type.check), lit(False))
            for id_type in identifier_types
        ),
    )
