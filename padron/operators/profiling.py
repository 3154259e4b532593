"""Column profiling and data quality monitoring for raw source tables."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.text import is_not_blank
from padron.operators.reshape import computed_once
from padron.operators.staging import clean_text
from padron.sources.spec import Source

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class AlertLimits:
    """Alert thresholds for changes in row count and null rate between consecutive loads."""

    least_volume: Fraction = Fraction(1, 2)
    most_volume: Fraction = Fraction(3, 2)
    most_null_rate_rise: Fraction = Fraction(1, 20)


def profile_columns(raw: DataFrame, source: Source) -> DataFrame:
    """Compute row, null, distinct and unparseable counts and the max length per export column.

    Blanks count as null. Values are aggregated first, so each distinct value is parsed and
    measured only once.
    """
    value, count = F.col("value"), F.col("n")
    unpivoted = _unpivot_values(raw, source.columns)
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("n")
    )
    zero_counts = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(source.columns)).alias("column_name"), F.lit(0).alias("n")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(value.isNull(), count)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.sum(F.when(_is_unparseable(source), count).otherwise(0)).alias(
                "n_unreadable"
            ),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def estimate_cardinality(raw: DataFrame, source: Source) -> DataFrame:
    """Compute `n_filled` and `distinct_estimate` per export column without shuffling values."""
    column_stats = []
    for name in source.columns:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_PRECISION))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("n_filled"),
                F.least(estimate, F.count(name)).alias("distinct_estimate"),
            )
        )
    summary = clean_text(raw, source.columns).agg(
        F.array(*column_stats).alias("columns")
    )
    return summary.select(F.inline("columns"))


def unreadable_values(raw: DataFrame, source: Source) -> DataFrame:
    """Return a (`column_name`, cleaned `value`) row for each value that fails to parse."""
    checked_cols = [field.name for field in source.fields if field.kind.checked]
    return computed_once(_unpivot_values(raw, checked_cols), ["value"]).filter(
        _is_unparseable(source)
    )


def profile_loads(raw: DataFrame, source: Source) -> DataFrame:
    """Count rows (`n_rows`) and null or blank values (`n_null`) per load and export column."""
    null_counts = (
        F.count_if(~is_not_blank(name)).alias(name) for name in source.columns
    )
    load_stats = raw.groupBy("loaded_at").agg(
        F.count("*").alias("n_rows"), *null_counts
    )
    return load_stats.unpivot(
        ["loaded_at", "n_rows"], source.columns, "column_name", "n_null"
    )


def monitor_quality(
    history: DataFrame, limits: AlertLimits = AlertLimits()
) -> DataFrame:
    """Compare each load profile with the previous one of its `source` and flag `limits` breaches.

    Fractions are compared by cross-multiplying, so a rate exactly at its limit never alerts.
    """
    window = Window.partitionBy("source", "column_name").orderBy("loaded_at")
    history = history.withColumns(
        {
            "previous_rows": F.lag("n_rows").over(window),
            "was_null": F.lag("n_null").over(window),
        }
    )
    count_cols = ("n_rows", "n_null", "previous_rows", "was_null")
    rows, nulls, prev_rows, prev_nulls = (
        F.col(name).cast("decimal(18,0)") for name in count_cols
    )

    def compare_ratio(
        numerator: Column, denominator: Column, limit: Fraction
    ) -> Column:
        return F.coalesce(
            numerator * limit.denominator - denominator * limit.numerator, F.lit(0)
        )

    is_low_volume = compare_ratio(rows, prev_rows, limits.least_volume) < 0
    is_high_volume = compare_ratio(rows, prev_rows, limits.most_volume) > 0
    null_excess = compare_ratio(
        nulls * prev_rows - prev_nulls * rows,
        rows * prev_rows,
        limits.most_null_rate_rise,
    )
    return history.select(
        "source",
        "loaded_at",
        "column_name",
        "n_rows",
        "n_null",
        F.try_divide("n_null", "n_rows").alias("null_rate"),
        "previous_rows",
        F.try_divide("was_null", "previous_rows").alias("previous_null_rate"),
        (is_low_volume | is_high_volume).alias("volume_alert"),
        (null_excess > 0).alias("null_alert"),
    )


def _unpivot_values(raw: DataFrame, columns: list[str]) -> DataFrame:
    return clean_text(raw, columns).unpivot([], columns, "column_name", "value")


def _is_unparseable(source: Source) -> Column:
    value = F.col("value")
    failed = F.lit(False)
    for kind in dict.fromkeys(
        field.kind for field in source.fields if field.kind.checked
    ):
        names = [field.name for field in source.fields if field.kind == kind]
        failed = F.when(
            F.col("column_name").isin(names), kind.read(value).isNull()
        ).otherwise(failed)
    return value.isNotNull() & failed
