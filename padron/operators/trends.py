"""Daily, weekly and monthly activity trends.

The operators take activity rows with an `event_time` and a person identifier, `person_col`. Each
first aggregates them to one row per person and period, so every window partition sorts at most one
row per calendar period, regardless of how many events a person has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.times import period_start, period_interval


def fill_periods(
    counts: DataFrame, keys: Sequence[str], grain: str, end: Column | None = None
) -> DataFrame:
    """Zero-fill each key's missing periods, up to `end` if given or else the key's last period.

    `counts` has the keys, a date column named after the grain, and metric columns.
    """
    period = F.col(grain)
    step = period_interval(grain)
    next_period = F.lead(grain).over(Window.partitionBy(*keys).orderBy(grain))
    fill_until = F.coalesce(
        (next_period - step).cast("date"), period if end is None else end
    )
    metrics = [name for name in counts.columns if name not in (*keys, grain)]
    return (
        counts.withColumn("_until", fill_until)
        .withColumn("_period", F.explode(F.sequence(period, "_until", step)))
        .select(
            *keys,
            F.col("_period").alias(grain),
            *(
                F.when(F.col("_period") == period, F.col(n)).otherwise(0).alias(n)
                for n in metrics
            ),
        )
    )


def activity_trend(
    activity: DataFrame,
    person_col: str,
    keys: Sequence[str],
    grain: str,
    mean_periods: int = 3,
) -> DataFrame:
    """Count events, active people and new people per group and period.

    Also adds the period-over-period change, running total and moving average of the event count.
    """
    first_period = F.min(grain).over(Window.partitionBy(*keys, person_col))
    counts = (
        activity.groupBy(
            *keys, person_col, period_start("event_time", grain).alias(grain)
        )
        .agg(F.count("*").alias("n_events"))
        .withColumn("is_new", F.isnotnull(person_col) & (F.col(grain) == first_period))
        .groupBy(*keys, grain)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count(person_col).alias("active_people"),
            F.count_if("is_new").alias("new_people"),
        )
    )
    window = Window.partitionBy(*keys).orderBy(grain)
    return fill_periods(counts, keys, grain).withColumns(
        {
            "change": F.col("n_events") - F.lag("n_events").over(window),
            "running_total": F.sum("n_events").over(window),
            "moving_mean": F.avg("n_events").over(
                window.rowsBetween(1 - mean_periods, 0)
            ),
        }
    )


def cohort_retention(activity: DataFrame, person_col: str) -> DataFrame:
    """Compute retention per cohort (month of first activity) and `months_since`."""
    counts = (
        _active_periods(activity, person_col, "month")
        .withColumn("cohort", F.min("month").over(Window.partitionBy(person_col)))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_people"))
    )
    filled = fill_periods(
        counts, ["cohort"], "month", F.max("month").over(Window.partitionBy())
    )
    return filled.select(
        "cohort",
        (_month_number("month") - _month_number("cohort")).alias("months_since"),
        F.max("active_people").over(Window.partitionBy("cohort")).alias("cohort_size"),
        "active_people",
    ).withColumn("retention", F.try_divide("active_people", "cohort_size"))


def lifecycle_states(activity: DataFrame, person_col: str) -> DataFrame:
    """Count active (split into new, retained and returned) and lapsed people per month."""
    prev_month = F.lag("month").over(Window.partitionBy(person_col).orderBy("month"))
    counts = (
        _active_periods(activity, person_col, "month")
        .withColumn("gap", _month_number("month") - _month_number(prev_month))
        .groupBy("month")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.isnull("gap")).alias("newcomers"),
            F.count_if(F.col("gap") == 1).alias("retained"),
            F.count_if(F.col("gap") > 1).alias("returned"),
        )
    )
    prev_active = F.lag("active", 1, 0).over(Window.orderBy("month"))
    return fill_periods(counts, [], "month").withColumn(
        "lapsed", prev_active - F.col("retained")
    )


def rolling_actives(
    activity: DataFrame, person_col: str, spans: Sequence[int]
) -> DataFrame:
    """Compute `active_<n>d` per day and span n: the exact number active in the last n days.

    Each active day counts its person until the span expires or their next active day, emitting +1
    at the start and -1 at the end. A running sum of these deltas avoids a distinct count over
    every overlapping n-day window.
    """
    day, gap = F.col("day"), F.col("gap")
    next_active_day = F.lead("day").over(Window.partitionBy(person_col).orderBy("day"))
    intervals = (
        _active_periods(activity, person_col, "day")
        .withColumn("gap", F.least(F.datediff(next_active_day, day), F.lit(max(spans))))
        .groupBy("day", "gap")
        .count()
    )
    deltas = [
        F.struct(
            F.lit(span).alias("span"),
            date.alias("day"),
            (sign * F.col("count")).alias("n"),
        )
        for span in spans
        for date, sign in ((day, 1), (day + F.least(gap, F.lit(span)), -1))
    ]
    output_cols = {span: f"active_{span}d" for span in spans}
    daily_deltas = (
        intervals.select(F.inline(F.array(*deltas)))
        .groupBy("day")
        .agg(
            F.count_if(F.col("n") > 0).alias("entries"),
            *(
                F.sum(F.when(F.col("span") == span, F.col("n")).otherwise(0)).alias(
                    name
                )
                for span, name in output_cols.items()
            ),
        )
    )
    last_active_day = F.max(F.when(F.col("entries") > 0, day)).over(
        Window.partitionBy()
    )
    return (
        fill_periods(daily_deltas, [], "day")
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("day"))
                for name in output_cols.values()
            }
        )
        .withColumn("last_active_day", last_active_day)
        .filter(day <= F.col("last_active_day"))
        .select("day", *output_cols.values())
    )


def _active_periods(activity: DataFrame, person_col: str, grain: str) -> DataFrame:
    period = period_start("event_time", grain).alias(grain)
    return (
        activity.filter(F.isnotnull(person_col)).select(person_col, period).distinct()
    )


def _month_number(month: Column | str) -> Column:
    return F.year(month) * 12 + F.month(month)
