"""Parsers that convert raw strings to typed values.

All parsers ignore surrounding whitespace, return null for malformed input, and never raise. Each
validates the format explicitly, since Spark's casts would read '450.000' as 450 and accept '2024'
as a timestamp.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from padron.functions.text import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    clean,
    is_not_blank,
    strip,
)

# Boolean representations used in the source exports.
TRUE_WORDS = ("si", "sí", "yes", "true", "1")
FALSE_WORDS = ("no", "false", "0")

_YEAR_PATTERN = r"((?:19|20)\d\d)"
_DATE_PATTERN = rf"(?:{_YEAR_PATTERN}-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/{_YEAR_PATTERN})"
_TIME_OF_DAY_PATTERN = r"((?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)"
_TIMESTAMP_PATTERN = (
    rf"{_DATE_PATTERN}(?:(?:{WHITESPACE_PATTERN}+|T){_TIME_OF_DAY_PATTERN})?"
)
_AMOUNT_PATTERN = rf"(?:\${WHITESPACE_PATTERN}*)?(?:\d{{1,15}}|\d{{1,3}}(?:\.\d{{3}}){{1,4}})(?:,\d\d?)?"
_EMAIL_PATTERN = rf"([^@{WHITESPACE_CHARS}]+@[^@{WHITESPACE_CHARS}][^@.{WHITESPACE_CHARS}]*\.[^@{WHITESPACE_CHARS}]+)"


def read_time(raw: Column) -> Column:
    """Parse a naive timestamp (1900-2099): '2024-03-05' or '5/3/2024' with optional 'H:mm[:ss]'."""
    # Rewrite both formats to ISO in one pass. Non-matching input leaves only the separators.
    iso = F.regexp_replace(
        raw, rf"(?s){_full_match_pattern(_TIMESTAMP_PATTERN)}|^.*", "$1$6-$2$5-$3$4 $7"
    )
    return F.nullif(iso, F.lit("-- ")).try_cast("timestamp_ntz")


def read_date(raw: Column) -> Column:
    """Parse a timestamp and return its date."""
    return read_time(raw).cast("date")


def read_flag(
    raw: Column,
    true_words: tuple[str, ...] = TRUE_WORDS,
    false_words: tuple[str, ...] = FALSE_WORDS,
) -> Column:
    """Parse a boolean from a single word, ignoring case."""
    mapping = dict.fromkeys(true_words, True) | dict.fromkeys(false_words, False)
    return lookup_value(F.lower(strip(raw)), mapping)


def read_count(raw: Column) -> Column:
    """Parse a non-negative integer of one to nine digits."""
    return F.when(
        raw.rlike(_full_match_pattern(r"\d{1,9}")), strip(raw).try_cast("int")
    )


def read_amount(raw: Column) -> Column:
    """Parse a monetary amount in Chilean notation: '$ 1.234,5' becomes 1234.50."""
    number = F.translate(raw, ",.$" + WHITESPACE_CHARS, ".")
    return F.when(
        raw.rlike(_full_match_pattern(_AMOUNT_PATTERN)),
        number.try_cast("decimal(18,2)"),
    )


def read_address(raw: Column) -> Column:
    """Parse and lowercase an email address, requiring one '@', a dotted domain and no whitespace."""
    return F.nullif(
        F.lower(F.regexp_extract(raw, _full_match_pattern(_EMAIL_PATTERN), 1)),
        F.lit(""),
    )


def read_phone(raw: Column) -> Column:
    """The last nine digits, which identify a number with or without its country code."""
    digits = F.regexp_replace(raw, r"\D+", "")
    return F.when(F.length(digits) >= 9, F.right(digits, F.lit(9)))


def nullify_placeholder_phone(phone_col: str) -> Column:
    """Null out parsed phone numbers of one repeated digit, which users enter to bypass a form."""
    return F.when(~F.col(phone_col).rlike(r"^(.)\1*$"), F.col(phone_col))


def parse_category(raw: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map a raw value to its canonical category, or to `default` if it is null or unknown."""
    return F.coalesce(lookup_value(F.lower(clean(raw)), mapping), F.lit(default))


def parse_key_value_pairs(
    raw: Column | str, pair_sep: str = ";", kv_sep: str = ":"
) -> Column:
    """Parse 'question: answer; question: answer' into an array of structs, preserving order.

    Each pair is split on its first `kv_sep`, so an answer like '19:00' stays intact. Entries
    without that separator or without a question are dropped; blank answers become null.
    """
    entries = F.split(F.coalesce(raw, F.lit("")), re.escape(pair_sep))
    pairs = F.transform(entries, lambda entry: F.split(entry, re.escape(kv_sep), 2))
    return F.transform(
        F.filter(pairs, lambda parts: (F.size(parts) == 2) & is_not_blank(parts[0])),
        lambda parts: F.struct(
            clean(parts[0]).alias("question"), clean(parts[1]).alias("answer")
        ),
    )


def lookup_value(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map, returning null if it is absent."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), key)


def _full_match_pattern(pattern: str) -> str:
    return rf"^{WHITESPACE_PATTERN}*{pattern}{WHITESPACE_PATTERN}*\z"
