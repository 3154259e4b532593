"""Column profiling for the exports, over all rows including old versions and duplicates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.groups import top_k
from padron.operators.profiling import (
    estimate_cardinality,
    profile_columns,
    unreadable_values,
)
from padron.sources.programme import SOURCES
from padron.sources.tables import Tables


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of missing, distinct and unparseable values for each export column."""
    return Tables(spark, data_dir).per_source(SOURCES, profile_columns)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each export column's cardinality, as a cheaper alternative to the exact profile."""
    return Tables(spark, data_dir).per_source(SOURCES, estimate_cardinality)


def unreadable_value_report(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """List each column's top `k` unparseable values, with their share of its parse failures."""
    group_keys = ["source", "column_name"]
    counts = (
        Tables(spark, data_dir)
        .per_source(SOURCES, unreadable_values)
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n_rows"))
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("n_rows").alias("failures"))
    return (
        top_k(counts, [F.desc("n_rows"), "value"], k, per=group_keys)
        .join(totals, group_keys)
        .withColumn("share", F.try_divide("n_rows", "failures"))
        .select(*group_keys, "position", "value", "n_rows", "share")
    )


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find shared or placeholder emails that account for at least `share` of a source's rows.

    Uses one frequent-items sketch per task to avoid shuffling all emails. The estimation error is
    under a tenth of `share`, so no heavy hitter is missed and no email below `share / 2` is listed.
    """
    threshold = 0.75 * share
    # Keep twice as many candidates as can reach the threshold, using a sketch 25 times that size.
    n_candidates = math.ceil(2 / threshold)
    top_emails = F.call_function(
        "approx_top_k", "email", F.lit(n_candidates), F.lit(25 * n_candidates)
    )
    return (
        Tables(spark, data_dir)
        .rows(SOURCES, "source", "email")
        .filter("email IS NOT NULL")
        .groupBy("source")
        .agg(F.count("*").alias("source_rows"), top_emails.alias("frequent"))
        .select(
            "source",
            "source_rows",
            F.inline("frequent").alias("email", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("source_rows"))
        .select("source", "email", "source_rows", "estimated_rows")
    )
