"""Per-group ranking and aggregation that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.operators.joins import skew_join
from padron.storage import materialize


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, numbered from 1 in `position`.

    End `order_by` with a unique key to break ties deterministically. Spark limits each task's
    rows to `k` per group before the shuffle, for `k` up to 1,000 by default.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def collect_bounded_sets(
    df: DataFrame, keys: Sequence[str], value_column: str, most: int
) -> DataFrame:
    """Collect each group's distinct non-null values into the sorted array `values`.

    The array is null if there are more than `most` values. Detecting that takes only `most + 1`
    of them, so a large group is never collected in full.
    """
    distinct = df.select(*keys, value_column).distinct()
    limited = top_k(distinct, [F.asc_nulls_last(value_column)], most + 1, per=keys)
    values = F.sort_array(F.collect_list(value_column))
    return limited.groupBy(*keys).agg(
        F.when(F.count(value_column) <= most, values).alias("values")
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row; they are null where a key is null.

    Uses a join because a window would shuffle each entire group into one task. `spread_by` names
    the columns to salt by, which should vary within a group.
    """
    df = materialize(df)
    group_totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(df, group_totals, keys, "left", spread_by)


def with_share(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str = "share",
) -> DataFrame:
    """Add each row's `value_column` as a fraction of its group's sum."""
    with_totals = with_group_totals(
        counts, keys, counts.columns, _total=F.sum(value_column)
    )
    return with_totals.select(
        *counts.columns, F.try_divide(value_column, "_total").alias(output_column)
    )
