"""The licence catalogue: short texts, headers and notices, and digests of long texts."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Alternative licence names, keyed by SPDX identifier.
_LICENCE_ALIASES = {
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD", "Modified BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": ("MIT License (MIT)", "Expat"),
    "Unlicense": (),
    "Zlib": (),
}
# Licence families as (short name, full name, versions).
_LICENCE_FAMILIES = (
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
)
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Phrases that precede the licence name in a notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return one row per built-in text variant, with its `licence` (SPDX identifier) and `text`."""
    licences, texts = zip(*_iter_licence_texts())
    return spark.createDataFrame(pa.table({"licence": licences, "text": texts}))


def long_licence_digests(spark: SparkSession) -> DataFrame:
    """Load precomputed `licence_digests` rows for texts too long to bundle, such as the full GPL."""
    lines = (
        files(__package__)
        .joinpath("licence_digests.txt")
        .read_text("utf-8")
        .splitlines()
    )
    entries = (line.split() for line in lines if not line.startswith("#"))
    licences, _, lengths, prefixes, digests = zip(*entries)
    columns = [licences, list(map(int, lengths)), prefixes, digests]
    return spark.createDataFrame(
        pa.table(columns, ["licence", "length", "opening", "digest"])
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of SPDX-style `<licence>.txt` files into `licence` and `text` columns."""
    licence = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    return texts.select(licence.alias("licence"), F.col("value").alias("text"))


def _iter_licence_texts() -> Iterator[tuple[str, str]]:
    aliases_by_licence = dict(_iter_licence_aliases())
    for file in files(__package__).joinpath("licence_texts").iterdir():
        licence = file.name.removesuffix(".txt")
        text = file.read_text("utf-8")
        yield licence, text
        for article, name in product(("", "The"), aliases_by_licence.get(licence, ())):
            yield licence, f"{article} {name}\n\n{text}"
    for licence, aliases in aliases_by_licence.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        # Once spaces are stripped, "a GPL" would collide with AGPL.
        articles = ("", "the", "a") if licence.startswith("CC") else ("", "the")
        for prefix, article, name in product(_NOTICE_PREFIXES, articles, aliases):
            yield licence, f"{prefix} {article} {name}."
    yield ALL_RIGHTS_RESERVED, "All rights reserved."


def _iter_licence_aliases() -> Iterator[tuple[str, list[str]]]:
    """Yield each licence identifier with all its aliases."""

    def with_suffix_variants(*names: str) -> list[str]:
        return [*names, *(f"{name} License" for name in names)]

    for licence, aliases in _LICENCE_ALIASES.items():
        yield licence, with_suffix_variants(licence, *aliases)
    for short_name, full_name, versions in _LICENCE_FAMILIES:
        for version in versions:
            numbers = sorted({version, version.removesuffix(".0")})
            variants = product((short_name, full_name), ("", "v", "version "), numbers)
            yield f"{short_name}-{version}", [
                f"{name} {prefix}{number}" for name, prefix, number in variants
            ]
    for (code, terms), (version, jurisdiction) in product(
        _CREATIVE_COMMONS_TERMS.items(), _CREATIVE_COMMONS_VERSIONS.items()
    ):
        licence = f"CC-{code}-{version}"
        full_name = f"Creative Commons {terms} {version}"
        yield licence, with_suffix_variants(
            licence, full_name, f"{full_name} {jurisdiction}"
        )
