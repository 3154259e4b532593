"""Exact distances between distributions given as value counts.

Each row of a sample has a `count` and either a `number` or a `category`, with the other null. A
*comparison* holds the counts of the current and baseline samples in `now` and `before`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.running import accumulate
from padron.storage import materialize

# Numbers are sorted within log-scale buckets that each span a factor of about 1.001.
_BUCKETS_PER_LOG_UNIT = 1_024


def distances(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `distance` per comparison: Kolmogorov-Smirnov if numeric, otherwise Jensen-Shannon.

    `counts` has the comparison's `keys`, a value, its counts `now` and `before`, and the sample
    sizes `n_now` and `n_before`. Counts of the same value are summed. Identical distributions give
    exactly 0.
    """
    group_columns = [*keys, "n_now", "n_before"]
    value_counts = materialize(
        counts.groupBy(*group_columns, "number", "category").agg(
            *(F.sum(sample).alias(sample) for sample in ("now", "before"))
        )
    )
    is_numeric = F.isnotnull("number")
    return kolmogorov_smirnov(value_counts.filter(is_numeric), keys).union(
        jensen_shannon(value_counts.filter(~is_numeric), keys)
    )


def kolmogorov_smirnov(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the maximum absolute difference between the samples' empirical CDFs."""
    number = F.col("number")
    bucket = F.floor(F.signum(number) * F.log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)
    cdf_diff = F.col("running_now") / F.col("n_now") - F.col("running_before") / F.col(
        "n_before"
    )
    running_counts = accumulate(
        value_counts, keys, "number", bucket, F.sum, ["now", "before"]
    )
    return running_counts.groupBy(*keys).agg(F.max(F.abs(cdf_diff)).alias("distance"))


def jensen_shannon(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the divergence of the category distributions in bits: 0 if equal, 1 if disjoint."""
    p_now = F.col("now") / F.col("n_now")
    p_before = F.col("before") / F.col("n_before")

    def kl_term(p: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p_now + p_before))).otherwise(0.0)

    divergence = F.sum(kl_term(p_now) + kl_term(p_before)) / 2
    return value_counts.groupBy(*keys).agg(
        F.greatest(divergence, F.lit(0.0)).alias("distance")
    )
