"""Audit a copy of a dataset against its stored Merkle manifest, without the original.

Only the root must come from a trusted source. An inclusion proof shows that an entry belongs under
the root, but not that the manifest is complete. To check completeness, the root gets weight 1 and
each node's weight is split equally among its children. A proof determines its leaf's weight, and
the weights sum to 1 only if every leaf is present.

Rows are compared by id (null-safe) and leaf digest, and a duplicate row must occur as many times as
it is listed. Texts are hashed in full regardless of length, and columns outside `fields` are
ignored. An empty manifest has root None, in which case every row of a copy is reported as added.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.merkle import FIELDS, compute_root_from_proof, leaf_digest

_DIGEST_CHARACTERS = 64


class ManifestMismatchError(ValueError):
    """Raised when the manifest entries don't match the trusted root, so can't verify a copy."""


def find_differences(
    entries: DataFrame,
    root: str | None,
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Return one row per `doc_id` for which the copy `docs` differs from the verified manifest.

    `n_missing` counts manifest rows absent from the copy, and `n_added` counts the reverse. The
    `finding` is `missing`, `added` or, if both, `altered`. An empty result means the copy is exact.
    """
    verify_entries(entries, root)
    expected = entries.select("doc_id", "leaf", F.lit(-1).alias("surplus"))
    count_diff = F.col("surplus")
    has_missing = F.col("n_missing") > 0
    has_added = F.col("n_added") > 0
    finding = (
        F.when(has_missing & has_added, "altered")
        .when(has_missing, "missing")
        .otherwise("added")
    )
    return (
        expected.union(docs.select("doc_id", leaf_digest(fields), F.lit(1)))
        .groupBy("doc_id", F.unhex("leaf"))
        .agg(F.sum(count_diff).alias("surplus"))
        .filter(count_diff != 0)
        .groupBy("doc_id")
        .agg(
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("n_missing"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("n_added"),
        )
        .withColumn("finding", finding)
    )


def verify_entries(entries: DataFrame, root: str | None) -> None:
    """Raise `ManifestMismatchError` unless the entries are exactly the root's leaves, once each."""
    has_valid_proof = compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.lit(
        root
    )
    entry_hash = F.unhex(F.sha2(F.to_json(F.struct("leaf", "proof")), 256))
    # Safe to collect: keys are products of node arities, only about 1,300 below 2^64 at arity 3.
    counts = (
        entries.groupBy(
            F.when(has_valid_proof, _proof_arity_product(F.col("proof"))).alias("parts")
        )
        .agg(
            F.count("*").alias("entries"), F.count_distinct(entry_hash).alias("places")
        )
        .collect()
    )
    if n_invalid := sum(row.entries for row in counts if row.parts is None):
        raise ManifestMismatchError(
            f"{n_invalid} entries don't lead to the root {root}"
        )
    if n_duplicates := sum(row.entries - row.places for row in counts):
        raise ManifestMismatchError(f"{n_duplicates} entries repeat another")
    if (
        root is not None
        and sum(Fraction(row.places, int(row.parts)) for row in counts) != 1
    ):
        raise ManifestMismatchError(f"Entries under the root {root} have been left out")


def _proof_arity_product(proof: Column) -> Column:
    """Return the product of the node arities along a proof: the reciprocal of its leaf's weight."""

    def multiply_by_arity(acc: Column, step: Column) -> Column:
        n_siblings = (
            F.length(F.concat(step["before"], step["after"])) / _DIGEST_CHARACTERS
        )
        return (acc * (n_siblings.cast("int") + 1)).cast("decimal(38)")

    return F.aggregate(proof, F.lit(1).cast("decimal(38)"), multiply_by_arity)
