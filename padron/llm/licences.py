"""Licence detection by digests of canonical text.

The digest of the full text is looked up among those of known licences and notices, as is the digest
of every *run*: a span of whole sentences, lines or paragraphs with the same prefix and length as a
known text. Matching is exact, so a text with one changed word, or a mere mention, does not match.

A run is *delimited* (`set_off`) if it ends its section, or if the break after it has a higher level
than any break within it. Otherwise the text that follows may be a clause added to the licence.
"""

import hashlib
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.licence_catalogue import known_licences, long_licence_digests
from padron.llm.licence_form import (
    BREAK_CHARS,
    SECTION_BREAK,
    strip_breaks,
    with_canonical_text,
)
from padron.llm.tasks import store, make_text_udf
from padron.operators.joins import dimension_join

# Caps the (prefix, length) pairs sent to every task. SPDX lists under a thousand licences.
MAX_SKETCHES = 1_000_000

_PREFIX_LENGTH = 16
_BREAK_PATTERN = re.compile(f"([{BREAK_CHARS}]+)")
_RUN = pa.struct({"digest": pa.string(), "set_off": pa.bool_()})
_SECTION_END = 3


@dataclass(frozen=True)
class Outlines:
    """An index of the known texts' `lengths`, keyed by their prefix of `opening` characters."""

    opening: int
    lengths: dict[str, set[int]]

    @classmethod
    def of(cls, catalogue_digests: DataFrame) -> "Outlines":
        """Build the index. Raises `ValueError` above `MAX_SKETCHES` distinct prefix-length pairs."""
        rows = (
            catalogue_digests.select("opening", "length")
            .distinct()
            .limit(MAX_SKETCHES + 1)
            .collect()
        )
        if len(rows) > MAX_SKETCHES:
            raise ValueError(
                f"The catalogue has over {MAX_SKETCHES} texts; scan for it in parts"
            )
        prefix_length = min((len(row.opening) for row in rows), default=0)
        lengths = defaultdict(set)
        for prefix, length in rows:
            lengths[prefix[:prefix_length]].add(length)
        return cls(prefix_length, dict(lengths))

    def runs(self, texts: pa.StringArray) -> pa.ListArray:
        """Hash each canonical text in full, then each of its runs with a known prefix and length."""
        return pa.array(
            [list(self._runs(text)) for text in texts.to_pylist()], pa.list_(_RUN)
        )

    def _runs(self, text: str) -> Iterator[tuple[str, bool]]:
        parts = [*_BREAK_PATTERN.split(text.strip(BREAK_CHARS)), SECTION_BREAK]
        segments, breaks = parts[::2], parts[1::2]
        full_text = "".join(segments)
        ends = list(accumulate(map(len, segments)))
        yield _digest(full_text), True
        for first, start in enumerate([0, *ends[:-1]]):
            for length in self.lengths.get(full_text[start : start + self.opening], ()):
                last = bisect_left(ends, start + length, hi=len(ends) - 1)
                if ends[last] == start + length:
                    max_inner_level = max(
                        map(_break_level, breaks[first:last]), default=-1
                    )
                    is_delimited = _break_level(breaks[last]) > min(
                        max_inner_level, _SECTION_END - 1
                    )
                    yield _digest(full_text[start : start + length]), is_delimited


def licence_digests(catalogue: DataFrame) -> DataFrame:
    """Compute the `length`, prefix (`opening`) and `digest` of each licence's canonical text.

    Rows with a null `licence`, or a null or empty canonical text, are dropped.
    """
    canonical = with_canonical_text(catalogue, "licence")
    texts = store(
        canonical.select("licence", strip_breaks(F.col("canonical")).alias("text"))
    )
    return texts.filter("licence IS NOT NULL AND text != ''").select(
        "licence",
        F.length("text").alias("length"),
        F.left("text", F.lit(_PREFIX_LENGTH)).alias("opening"),
        F.sha2("text", 256).alias("digest"),
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each row's `doc_id`, the sorted `licences` detected in it, and its `canonical_sha256`.

    `whole_text` is true if the full text matches a known licence. `licence` is that match, else the
    first of `licences`, else null (as for a null or empty text). Licences that match exactly but
    are not delimited are listed in `possibly_amended`. Rows with the same id and canonical text get
    the same result. A `catalogue` with `licence` and `text` columns, such as the full SPDX list,
    replaces the built-in one.
    """
    spark = docs.sparkSession
    if catalogue is None:
        catalogue_digests = licence_digests(known_licences(spark)).unionByName(
            long_licence_digests(spark)
        )
    else:
        catalogue_digests = licence_digests(catalogue)
    licences_by_digest = catalogue_digests.groupBy("digest").agg(
        F.collect_set("licence").alias("known")
    )
    runs_udf = make_text_udf(
        spark,
        Outlines.of(catalogue_digests).runs,
        "array<struct<digest: string, set_off: boolean>>",
    )
    doc_digests = (
        with_canonical_text(docs, "doc_id")
        .select("doc_id", runs_udf(F.col("canonical")).alias("runs"))
        .withColumn("canonical_sha256", F.col("runs")[0]["digest"])
        .select(
            "doc_id",
            "canonical_sha256",
            F.posexplode_outer("runs").alias("position", "run"),
        )
        .select("doc_id", "canonical_sha256", "position", "run.*")
    )

    def collect_licences(condition: Column) -> Column:
        licence_lists = F.collect_set(F.when(condition, F.col("known")))
        return F.sort_array(F.array_distinct(F.flatten(licence_lists)))

    is_full_text = F.col("position") == 0
    is_delimited = F.col("set_off")
    return (
        dimension_join(
            doc_digests, store(licences_by_digest), ["digest"], "left", ["doc_id"]
        )
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            collect_licences(is_delimited).alias("licences"),
            F.array_except(
                collect_licences(~is_delimited), collect_licences(is_delimited)
            ).alias("possibly_amended"),
            F.min(F.when(is_full_text, F.array_min("known"))).alias("entire"),
            F.count_if(is_full_text).alias("repeats"),
        )
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .withColumn("licence", F.coalesce("entire", F.get("licences", 0)))
        .withColumn("whole_text", F.col("entire").isNotNull())
        .select(
            "doc_id",
            "licence",
            "licences",
            "whole_text",
            "canonical_sha256",
            "possibly_amended",
        )
    )


def _break_level(marks: str) -> int:
    """Return the level of a break: 0 for sentence, 1 for line, 2 for paragraph, 3 for section."""
    return _SECTION_END if SECTION_BREAK in marks else min(marks.count("\n"), 2)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
