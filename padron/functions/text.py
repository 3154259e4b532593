"""Cleaning and normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n\N{NO-BREAK SPACE}"
WHITESPACE_PATTERN = f"[{WHITESPACE_CHARS}]"

# Placeholder for a missing category in reports.
NO_DATA = "sin_dato"

# Spanish accented letters, their ASCII equivalents, and the combining marks of decomposed accents.
_ACCENTED_CHARS = "áéíóúüñ"
_UNACCENTED_CHARS = "aeiouun"
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

# Word boundaries for snake_case: non-alphanumeric characters and camelCase transitions.
WORD_BOUNDARY_PATTERN = "[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z])"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def is_not_blank(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return F.coalesce(F.ltrim(text, F.lit(WHITESPACE_CHARS)) != "", F.lit(False))


def clean(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, returning null for blank text.

    Most values are already clean, and substring checks detect that 3x faster than the regex.
    """
    text = F.col(text) if isinstance(text, str) else text
    needs_cleanup = text.contains("  ")
    for char in WHITESPACE_CHARS[1:]:
        needs_cleanup |= text.contains(char)
    collapsed = F.when(
        needs_cleanup, F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")
    ).otherwise(text)
    return F.when(is_not_blank(text), F.trim(collapsed))


def normalize_text(text: Column | str) -> Column:
    """Clean and lowercase text, stripping both composed and decomposed accents."""
    return _trim_to_null(
        F.regexp_replace(_lower_and_strip_accents(text), f"{WHITESPACE_PATTERN}+", " ")
    )


def normalize_text_or_default(text: Column | str, default: str = NO_DATA) -> Column:
    """Normalize text for use as a report label, returning `default` if it is null or blank."""
    return F.coalesce(normalize_text(text), F.lit(default))


def name_key(name: Column | str) -> Column:
    """Normalize a name to the letters a-z and single spaces, or null if no letters remain."""
    return _trim_to_null(
        F.regexp_replace(_lower_and_strip_accents(name), "[^a-z]+", " ")
    )


def extract_original_name(display_name: Column | str) -> Column:
    """Extract the name in trailing parentheses, as in 'Tablet de Ana (Ana Soto)'.

    Text without trailing parentheses is returned unchanged.
    """
    return F.regexp_replace(
        display_name, rf"(?s)^.*\(([^()]*)\){WHITESPACE_PATTERN}*\z", "$1"
    )


def snake_case(text: Column | str, strip_accents: bool = False) -> Column:
    """Convert text to ASCII snake_case, returning '' if it is null or contains no words.

    Accented letters act as separators ('Código' becomes 'c_digo') unless `strip_accents` is set.
    """
    if strip_accents:
        accented = _ACCENTED_CHARS + _ACCENTED_CHARS.upper() + _COMBINING_MARKS
        text = F.translate(
            text, accented, _UNACCENTED_CHARS + _UNACCENTED_CHARS.upper()
        )
    words = F.btrim(F.regexp_replace(text, WORD_BOUNDARY_PATTERN, "_"), F.lit("_"))
    return F.coalesce(F.lower(words), F.lit(""))


def _lower_and_strip_accents(text: Column | str) -> Column:
    return F.translate(
        F.lower(text), _ACCENTED_CHARS + _COMBINING_MARKS, _UNACCENTED_CHARS
    )


def _trim_to_null(text: Column) -> Column:
    return F.nullif(F.trim(text), F.lit(""))
