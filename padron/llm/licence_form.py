"""Text canonicalisation that removes the differences SPDX's matching guidelines ignore.

These are case, whitespace, punctuation, comment markers, list numbers, copyright statements, the
holder's name in templated clauses, and variant spellings. Only letters and digits remain, plus
markers for sentence, line and section breaks. A *section* is delimited by copyright statements and
comment boundaries, which is how source files and manuals separate a licence from other text.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.tasks import whole_text

SECTION_BREAK, SENTENCE_BREAK = "\x1e", "\x1f"
BREAK_CHARS = f"\n{SECTION_BREAK}{SENTENCE_BREAK}"

# Maps each variant spelling to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "copyright\nowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]{0,200}+"
# Matches a block comment delimiter, or consecutive line comments or Markdown headings.
_COMMENT_PATTERN = r'/\*|\*/|<!--|-->|"""|(?:^[ \t]*+(?:#|//|--|;|%).*+\R?)++'

# The first words of licences and notices, which end a copyright statement even without a full stop.
_GRANT_PATTERN = (
    r"permission (?:is|to)|redistribution and|(?:licen[cs]ed|released|distributed|available) under"
    r"|this (?:work|project|software|program|source code)|spdx-"
)
_COPYRIGHT_MARKER_PATTERN = (
    r"copyright[ \t:]*+(?=\(c\)|©|\d{4}|[<\[{])|\(c\)(?=[ \t]*+\d{4})|©"
)
_YEARS_PATTERN = r"(?:[ \t,:–-]*+(?:\(c\)|©|copyright|\d{4}))*+"
_FULL_STOP_PATTERN = r"(?<=[.;])(?<!\b\p{L}\.)(?![ \t]*+(?:[<(&]|and\b))"
# A holder's name is a few words ending at a sentence or line break. Longer text is not removed.
_HOLDER_PATTERN = (
    rf"(?:[ \t]*+[^\s{SECTION_BREAK}]{{1,64}}+(?![^\s{SECTION_BREAK}])){{0,16}}?"
    rf"(?:{_FULL_STOP_PATTERN}|(?=[ \t]*+(?:$|{SECTION_BREAK}|all rights reserved|{_GRANT_PATTERN})))"
)
# "All rights reserved" is part of the statement if a grant or another copyright directly follows.
_RIGHTS_RESERVED_PATTERN = rf"{_SEPARATOR_PATTERN}all rights reserved(?={_SEPARATOR_PATTERN}(?:{_GRANT_PATTERN}|copyright))"
_COPYRIGHT_PATTERN = f"(?:{_COPYRIGHT_MARKER_PATTERN}){_YEARS_PATTERN}(?:{_HOLDER_PATTERN}(?:{_RIGHTS_RESERVED_PATTERN})?)?"

# The phrases before and after the holder's name in BSD-style licences.
_NAME_DELIMITERS = (
    ("neither the name of", "nor the names"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
)
_DELIMITED_NAME_PATTERN = "|".join(
    rf"({before})\b(?s:.{{1,100}}?)\b(?={after}\b)"
    for before, after in _NAME_DELIMITERS
)
_LIST_NUMBER_PATTERN = rf"(^[^\p{{L}}\p{{N}}\n(]*+|[.:;] ++)\(?(?:\d\d?|[a-z]|[ivx]{{2,4}})[.)](?=[ \t]++\p{{L}})"

# (pattern, replacement, triggers): a rule runs only on texts containing a trigger substring.
_REWRITE_RULES = (
    (
        _COMMENT_PATTERN,
        f"{SECTION_BREAK}$0{SECTION_BREAK}",
        ("*", "--", '"""', "#", "//", ";", "%"),
    ),
    (_COPYRIGHT_PATTERN, SECTION_BREAK, ("copyright", "(c)", "©")),
    (
        _DELIMITED_NAME_PATTERN.replace(" ", _SEPARATOR_PATTERN),
        "$1$2$3 ",
        ("neither", "provided", "liable"),
    ),
    (_LIST_NUMBER_PATTERN, "$1", (".", ")")),
)


def with_canonical_text(df: DataFrame, key: str) -> DataFrame:
    """Return the `key` column and a `canonical` column holding the normalised `text`."""
    text = F.col("canonical")
    df = df.select(key, F.lower(whole_text()).alias("canonical"))
    for pattern, replacement, triggers in _REWRITE_RULES:
        rewritten = F.regexp_replace(text, f"(?m){pattern}", replacement)
        has_trigger = reduce(or_, map(text.contains, triggers))
        df = df.withColumn("canonical", F.when(has_trigger, rewritten).otherwise(text))
    text = _replace_all(text, {"&": "and", ". ": SENTENCE_BREAK})
    text = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{BREAK_CHARS}]+", "")
    return df.withColumn("canonical", _replace_all(text, EQUIVALENT_SPELLINGS))


def strip_breaks(canonical: Column) -> Column:
    """Remove break markers from canonical text, leaving the letters and digits that are hashed."""
    return _replace_all(canonical, dict.fromkeys(BREAK_CHARS, ""))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
