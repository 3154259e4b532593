"""Aggregate named metrics over arbitrary dimensions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.reshape import melt
from padron.operators.running import accumulate

# Label for a rolled-up dimension in subtotal and grand total rows.
ALL = "ALL"

# Values are sorted within log-scale buckets about 0.1% wide.
_BUCKETS_PER_LOG_UNIT = 1024


@dataclass(frozen=True)
class Median:
    """The exact median of a numeric column, as a double; nulls are skipped.

    Use it instead of `F.median`, which buffers all values of a group in one task's memory.
    """

    column: str


def aggregate_metrics(
    df: DataFrame, dimensions: Sequence[str], metrics: Mapping[str, Column | Median]
) -> DataFrame:
    """Return one row per combination of dimension values, with one column per metric.

    A metric is a `Median` or any aggregate expression: a count, distinct count, sum, mean, min or
    max, or a ratio of those.
    """
    medians = {name: m.column for name, m in metrics.items() if isinstance(m, Median)}
    aggregates = [
        metric.alias(name) for name, metric in metrics.items() if name not in medians
    ]
    result = df.groupBy(*dimensions).agg(F.count("*").alias("_rows"), *aggregates)
    if medians:
        # Union and regroup instead of joining, so that null dimension values match their medians.
        result = (
            result.unionByName(
                _compute_medians(df, dimensions, medians), allowMissingColumns=True
            )
            .groupBy(*dimensions)
            .agg(*(F.first(name, ignorenulls=True).alias(name) for name in metrics))
        )
    return result.select(*dimensions, *metrics)


def metric_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    metrics: Mapping[str, Column],
    grouping_sets: Sequence[Sequence[str]] | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate metrics over the full cube, or the given `grouping_sets`, within each `per` group.

    Dimensions are cast to strings, with 'ALL' where one is rolled up, so a total is never
    confused with a null value.
    """
    if grouping_sets is None:
        grouping_sets = [[]]
        for dimension in dimensions:
            grouping_sets = [
                *grouping_sets,
                *([*subset, dimension] for subset in grouping_sets),
            ]
    labels = [
        F.when(F.grouping(name) == 1, ALL)
        .otherwise(F.col(name).cast("string"))
        .alias(f"_{name}")
        for name in dimensions
    ]
    return (
        df.groupingSets(
            [[*per, *subset] for subset in grouping_sets], *per, *dimensions
        )
        .agg(*labels, *(metric.alias(name) for name, metric in metrics.items()))
        .select(*per, *(F.col(f"_{name}").alias(name) for name in dimensions), *metrics)
    )


def _compute_medians(
    df: DataFrame, dimensions: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute exact medians from the cumulative counts of distinct values."""
    group_columns = [*dimensions, "_metric"]
    numeric_columns = {
        name: F.col(column).cast("double") for name, column in columns.items()
    }
    value_counts = (
        melt(df, dimensions, numeric_columns, "_metric", "_value")
        .filter(F.isnotnull("_value"))
        .groupBy(*group_columns, "_value")
        .agg(F.count("*").alias("_n"))
    )
    bucket = F.signum("_value") * F.rint(
        F.log1p(F.abs("_value")) * _BUCKETS_PER_LOG_UNIT
    )
    running_count = F.col("running__n")
    total = F.col("total__n")
    return (
        accumulate(value_counts, group_columns, "_value", bucket, F.sum, ["_n"])
        .filter(
            (2 * running_count >= total) & (2 * (running_count - F.col("_n")) <= total)
        )
        .groupBy(*dimensions)
        .agg(
            *(
                F.avg(F.when(F.col("_metric") == m, F.col("_value"))).alias(m)
                for m in columns
            )
        )
    )
