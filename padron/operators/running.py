"""Running aggregates and as-of joins that avoid sorting all rows of a key in a single task."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.times import interval_literal
from padron.operators.joins import skew_join
from padron.storage import materialize


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    agg_func: Callable[[str], Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add `running_<c>` (including the current row) and `total_<c>` per key for each column.

    `df` has one row per key and `order_col` value, `bucket` is a coarser form of `order_col`, and
    `agg_func` is `F.sum`, `F.min` or `F.max`. Each bucket is sorted independently, starting with a
    seed row that aggregates all preceding buckets. Only the seed rows of a key are shuffled to a
    single task.
    """
    df = df.withColumns({"_bucket": bucket, "_is_point": F.lit(True)})
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = (
        df.groupBy(*keys, "_bucket")
        .agg(*(agg_func(name).alias(name) for name in columns))
        .select(
            *keys,
            "_bucket",
            *(agg_func(name).over(preceding_window).alias(name) for name in columns),
            *(
                agg_func(name).over(key_window).alias(f"total_{name}")
                for name in columns
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(F.asc_nulls_first("_is_point"), order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggs = {f"running_{name}": agg_func(name).over(running_window) for name in columns}
    aggs |= {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in columns
    }
    return (
        df.unionByName(seeds, allowMissingColumns=True)
        .withColumns(aggs)
        .filter("_is_point")
        .drop("_bucket", "_is_point")
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    tolerance: timedelta | None = None,
    salt_cols: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Join each row to the latest event of its key at or before its `time_col`.

    The event is added as the struct `output_col`. Events more than `tolerance` before the row are
    ignored. Ties on time go to the greatest event, compared column by column. Null keys and times
    never match. Both sides are reduced to one row per key and timestamp, then sorted in daily
    buckets. `df` is read multiple times.
    """
    join_keys = [*keys, time_col]
    event = F.struct(
        time_col, *(column for column in events.columns if column not in join_keys)
    )
    timeline = materialize(
        events.select(*join_keys, event.alias("event"))
        .unionByName(
            df.select(*join_keys, F.lit(True).alias("asked")), allowMissingColumns=True
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("event").alias("event"), F.bool_or("asked").alias("asked"))
    )
    latest = F.col("running_event")
    has_match = (
        latest.isNotNull()
        if tolerance is None
        else latest[time_col] >= F.col(time_col) - interval_literal(tolerance)
    )
    matches = (
        accumulate(timeline, keys, time_col, F.to_date(time_col), F.max, ["event"])
        .filter(F.col("asked") & has_match)
        .select(*join_keys, latest.alias(output_col))
    )
    return skew_join(df, matches, join_keys, "left", salt_cols)
