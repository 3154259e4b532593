"""Operators on time intervals: rows with an inclusive `start` before an exclusive `end`.

Intervals are split at midnight, which makes the day a join key and partitions hot keys by day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.times import start_of_day, interval_to_seconds
from padron.operators.joins import dimension_join
from padron.operators.running import accumulate
from padron.storage import materialize


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key; `merged` sums their weights (default 1).

    Intervals are merged within each day first. Only the segments that touch midnight, at most two
    per day, are then merged across the whole key.
    """
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    interior_day = F.when(
        (start > start_of_day(day)) & (end < start_of_day(day + 1)), day
    )
    segments = _merge_within_days(intervals, keys, weight).withColumn(
        "day", interior_day
    )
    return _merge_sorted(segments, [*keys, "day"]).drop("day")


def overlap_seconds(
    intervals: DataFrame,
    keys: Sequence[str],
    slots: DataFrame,
    slot_keys: Sequence[str],
) -> DataFrame:
    """Return the overlap in `seconds` for each key and slot key with a positive overlap.

    Time covered by several intervals or slots is counted once. `slots` is the smaller side of the
    join, such as a calendar.
    """
    segments = _merge_within_days(intervals, keys)
    slot_segments = _merge_within_days(slots, slot_keys).select(
        *slot_keys,
        "day",
        F.col("start").alias("slot_start"),
        F.col("end").alias("slot_end"),
    )
    start = F.greatest("start", "slot_start")
    end = F.least("end", "slot_end")
    return (
        dimension_join(
            segments, slot_segments, ["day"], "inner", spread_by=[*keys, "start"]
        )
        .filter(start < end)
        .groupBy(*slot_keys, *keys)
        .agg(interval_to_seconds(F.sum(end - start)).alias("seconds"))
    )


def peak_concurrency(intervals: DataFrame, slots: DataFrame, slot_id: str) -> DataFrame:
    """Return each slot's `overlapping` interval count, `peak` concurrency and earliest `peak_at`.

    Uses a sweep line to avoid joining intervals to slots. Intervals are reduced to counts of start
    and end events per timestamp, and each slot aggregates the running counts within its bounds.
    """

    def to_events(df: DataFrame, weight: int) -> DataFrame:
        def make_event(time_column: str, opened: int, closed: int) -> Column:
            counts = F.lit(opened).alias("opened"), F.lit(closed).alias("closed")
            return F.struct(F.col(time_column).alias("instant"), *counts)

        return df.select(
            F.inline(
                F.array(make_event("start", weight, 0), make_event("end", 0, weight))
            )
        )

    instant = F.col("instant")
    start = F.col("start")
    end = F.col("end")
    event_counts = materialize(
        to_events(intervals, 1)
        .unionByName(to_events(slots, 0))
        .groupBy("instant")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("day", F.to_date(instant))
    )
    running_counts = accumulate(
        event_counts, [], "instant", F.col("day"), F.sum, ["opened", "closed"]
    )
    concurrency = F.col("running_opened") - F.col("running_closed")
    new_overlaps = F.when(instant == start, concurrency).otherwise(F.col("opened"))
    first_peak = F.min(F.struct((-concurrency).alias("rank"), instant))
    slot_days = slots.select(
        slot_id, "start", "end", F.explode(_days_spanned()).alias("day")
    )
    return (
        dimension_join(
            running_counts, slot_days, ["day"], "inner", spread_by=["instant"]
        )
        .filter((instant >= start) & (instant < end))
        .groupBy(slot_id)
        .agg(
            F.sum(new_overlaps).alias("overlapping"),
            F.max(concurrency).alias("peak"),
            F.when(F.max(concurrency) > 0, first_peak["instant"]).alias("peak_at"),
        )
    )


def overlapping_pairs(intervals: DataFrame, slots: DataFrame) -> DataFrame:
    """Join each interval to the slots it overlaps, adding the `overlap` duration.

    Uses an equi-join on the day, and avoids duplicates by keeping only the day the overlap starts.
    """
    slot_days = slots.withColumn("day", F.explode(_days_spanned()))
    slot_days = slot_days.withColumnsRenamed({"start": "slot_start", "end": "slot_end"})
    overlap_start = F.greatest("start", "slot_start")
    overlap_end = F.least("end", "slot_end")
    interval_days = intervals.withColumn("day", F.explode(_days_spanned()))
    return (
        dimension_join(
            interval_days, slot_days, ["day"], "inner", spread_by=intervals.columns
        )
        .filter(
            (overlap_start < overlap_end) & (F.to_date(overlap_start) == F.col("day"))
        )
        .withColumn("overlap", overlap_end - overlap_start)
        .drop("day", "slot_start", "slot_end")
    )


def _days_spanned() -> Column:
    last_instant = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    return F.sequence(F.to_date("start"), F.to_date(last_instant))


def _merge_within_days(
    intervals: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Split intervals at midnight and merge them into disjoint segments per key and `day`."""
    day = F.col("day")
    is_first_segment = day == F.to_date("start")
    # Pre-aggregate segments with the same start to bound the row count per key and day.
    segments = (
        intervals.withColumn("day", F.explode(_days_spanned()))
        .select(
            *keys,
            "day",
            F.greatest("start", start_of_day(day)).alias("start"),
            F.least("end", start_of_day(day + 1)).alias("end"),
            F.when(is_first_segment, 1 if weight is None else weight)
            .otherwise(0)
            .alias("merged"),
        )
        .groupBy(*keys, "day", "start")
        .agg(F.max("end").alias("end"), F.sum("merged").alias("merged"))
    )
    return _merge_sorted(segments, [*keys, "day"])


def _merge_sorted(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge segments per group. Groups must be small, and starts unique within each group."""
    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_id = F.count_if("_after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        segments.withColumn("_after_gap", F.col("start") > previous_max_end)
        .withColumn("_stretch", island_id)
        .groupBy(*keys, "_stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("merged").alias("merged"),
        )
        .drop("_stretch")
    )
