"""Skew-aware exact deduplication that avoids shuffling duplicates of frequent texts.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. The
row with the smallest `doc_id` is kept, with nulls sorted last. If rows are identical, exactly one
is kept.

Per-partition Misra-Gries summaries identify candidate heavy-hitter digests. An exact count verifies
them and selects the row to keep for each. These results are broadcast, so their duplicates are
resolved map-side. The remaining rows are shuffled by digest, and no digest in that shuffle can
account for more than 2 / `counters` of the input rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.tasks import store, whole_text
from padron.workers import Batches, map_batches

# Skip single spaces, which are by far the most common case and need no replacement.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the SHA-256 digest of a document's normalised text, as bytes."""
    return F.unhex(
        F.sha2(F.regexp_replace(whole_text(), _WHITESPACE_PATTERN, " "), 256)
    )


def find_exact_duplicates(docs_df: DataFrame, counters: int | None = None) -> DataFrame:
    """Flag duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` per row."""
    digests_df = _materialize_digests(docs_df)
    joined_df = digests_df.join(
        F.broadcast(_resolve_frequent_digests(digests_df, counters)), "digest", "left"
    )
    is_known_duplicate = F.coalesce(F.col("row") != F.col("winner.row"), F.lit(False))
    known_duplicates_df = joined_df.filter(is_known_duplicate).withColumns(
        {"keep_id": F.col("winner.doc_id"), "kept": F.lit(False)}
    )
    window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shuffled_df = joined_df.filter(~is_known_duplicate).withColumns(
        {
            "keep_id": F.first("doc_id").over(unbounded_window),
            "group_size": F.coalesce("group_size", F.count("*").over(unbounded_window)),
            "kept": F.row_number().over(window) == 1,
        }
    )
    return known_duplicates_df.unionByName(shuffled_df).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs_df: DataFrame, counters: int | None = None) -> DataFrame:
    """Return one row per distinct normalised text, preserving all columns."""
    frequent_digests_df = _resolve_frequent_digests(
        _materialize_digests(docs_df), counters
    )
    candidates_df = (
        docs_df.select(
            "doc_id", text_digest().alias("digest"), F.struct("*").alias("document")
        )
        .join(F.broadcast(frequent_digests_df), "digest", "left")
        .filter(
            F.col("winner").isNull()
            | F.col("winner.doc_id").eqNullSafe(F.col("doc_id"))
        )
    )
    return deduplicate_by_key(candidates_df, "digest").select("document.*")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the smallest `doc_id` per `key`. Each task shuffles one row per key."""
    window = Window.partitionBy(key).orderBy(F.asc_nulls_last("doc_id"))
    return (
        df.withColumn("turn", F.row_number().over(window))
        .filter("turn = 1")
        .drop("turn")
    )


def misra_gries(batches: Batches, counters: int) -> Batches:
    """Summarise a stream of `digest` values in at most `counters` rows of `digest`, `at_least`.

    Counts are underestimated by at most 1 / (`counters` + 1) of the stream length. The same bound
    holds when summing counts across streams (Agarwal et al., "Mergeable summaries", PODS 2012).
    """
    summary = pa.schema({"digest": pa.binary(), "at_least": pa.int64()}).empty_table()
    for batch in batches:
        ones = np.ones(len(batch), np.int64)
        batch_counts = pa.table([batch["digest"], ones], schema=summary.schema)
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        sums = grouped.aggregate([("at_least", "sum")])
        counts = sums["at_least_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([sums["digest"], counts], schema=summary.schema)
        summary = summary.filter(pc.field("at_least") > 0)
    yield from summary.to_batches()


def _materialize_digests(docs_df: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id()
    return store(
        docs_df.select("doc_id", text_digest().alias("digest"), row_id.alias("row"))
    )


def _resolve_frequent_digests(digests_df: DataFrame, counters: int | None) -> DataFrame:
    """Return the row to keep (`winner`) and `group_size` for up to `counters` frequent digests.

    The default `counters` is large enough that no other digest fills a quarter of a partition.
    """
    n_partitions = int(digests_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counters = counters or max(8 * n_partitions, 1024)
    max_error = digests_df.count() / (counters + 1)
    summarise = partial(misra_gries, counters=counters)
    candidates_df = (
        map_batches(
            digests_df.select("digest"), summarise, "digest binary, at_least long"
        )
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .filter(F.col("at_least") > max_error)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row")
    return store(
        digests_df.join(F.broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("winner"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(2 * max_error, 1))
    )
