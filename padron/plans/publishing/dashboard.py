"""Precomputed aggregates for dashboards and reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.numbers import format_chilean_number
from padron.functions.times import month_label, period_start
from padron.operators.metrics import ALL, metric_cube
from padron.operators.profiling import SKETCH_PRECISION
from padron.plans.dates import REPORTING_MONTH
from padron.plans.people import home_region, with_profile
from padron.sinks.files import has_partition, publish, publish_partition
from padron.sources.programme import SOURCES
from padron.sources.tables import Tables
from padron.sources.warehouse import Warehouse
from padron.storage import materialize, resolve_output_folder


def dashboard_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count activities and distinct people for every combination of the dashboard's four filters.

    Writes `dashboard_cube`. A person has one region and one gender, so people counts are additive
    across those dimensions. Only source and month need distinct counts: 4 grouping sets, not 16.
    """
    tables = Tables(spark, data_dir)
    per_person = (
        tables.activities(SOURCES, "source", "email", "event_time")
        .groupBy("email", "source", month_label("event_time").alias("month"))
        .agg(F.count("*").alias("activities"))
    )
    # The join partitions rows by email, so per-person subtotals need no additional shuffle.
    per_profile = (
        with_profile(per_person, tables, "region", "genero")
        .withColumn("source", F.explode(F.array("source", F.lit(ALL))))
        .withColumn("month", F.explode(F.array("month", F.lit(ALL))))
        .groupBy("email", "source", "month", "region", "genero")
        .agg(F.sum("activities").alias("activities"))
        .groupBy("source", "month", "region", "genero")
        .agg(F.sum("activities").alias("activities"), F.count("email").alias("people"))
        .withColumn("region", home_region())
    )
    metrics = {name: F.sum(name) for name in ("activities", "people")}
    cube = metric_cube(
        per_profile, ["region", "genero"], metrics, per=["source", "month"]
    )
    return publish(cube, resolve_output_folder(spark, output), "dashboard_cube")


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct people per source by month, year and overall, using HyperLogLog sketches.

    Writes `reach_sketches`, with at most 16 kB per source and month.
    """
    sketches = (
        Tables(spark, data_dir)
        .rows(SOURCES, "source", "email", "event_time", "waiting")
        .filter("email IS NOT NULL AND event_time IS NOT NULL AND NOT waiting")
        .groupBy("source", month_label("event_time").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("email", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return roll_up_reach(
        publish(sketches, resolve_output_folder(spark, output), "reach_sketches")
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches by source and period without rescanning the source data."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit(ALL))
    metrics = {
        "n_rows": F.sum("n_rows"),
        "people": F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    }
    by_period = sketches.withColumn("period", F.explode(periods))
    reach = metric_cube(by_period, ["source"], metrics, per=["period"])
    return reach.select("source", "period", *metrics)


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: date = REPORTING_MONTH,
) -> DataFrame:
    """Report a month's activities and active people per region, with month-over-month change.

    Overwrites that month's `period` partition of `monthly_report`. The previous month's report is
    backfilled if it is missing, so the two can be compared.
    """
    return publish_monthly_report(
        Tables(spark, data_dir), resolve_output_folder(spark, output), month
    )


def publish_monthly_report(
    tables: Tables | Warehouse, folder: str, month: date
) -> DataFrame:
    """Write and return a month's report, built from the raw tables or the typed warehouse."""
    name = "monthly_report"
    month = month.replace(day=1)
    prev_month = _month_before(month)
    metrics = materialize(
        _compute_monthly_metrics(tables, _month_before(prev_month), month)
    )
    if not has_partition(tables.spark, folder, name, "period", prev_month):
        publish_partition(
            period_report(metrics, prev_month), folder, name, "period", prev_month
        )
    return publish_partition(
        period_report(metrics, month), folder, name, "period", month
    )


def period_report(metrics: DataFrame, month: date) -> DataFrame:
    """Compare a month's `value` per `metric` and `segment` with the previous month's."""

    def sum_for(period: date) -> Column:
        return F.sum(F.when(F.col("month") == period, F.col("value")).otherwise(0))

    value = F.col("value")
    prev_value = F.col("previous_value")
    return (
        metrics.groupBy("metric", "segment")
        .agg(
            sum_for(month).alias("value"),
            sum_for(_month_before(month)).alias("previous_value"),
        )
        .filter((value != 0) | (prev_value != 0))
        .withColumn("change", F.try_divide(value - prev_value, prev_value))
        .withColumn("value_text", format_chilean_number(value))
    )


def _compute_monthly_metrics(
    tables: Tables | Warehouse, start: date, last_month: date
) -> DataFrame:
    source_names = [source.name for source in SOURCES]
    end_exclusive = (last_month + timedelta(days=31)).replace(day=1)
    per_person = (
        tables.activities(
            SOURCES, "source", "email", "event_time", during=(start, end_exclusive)
        )
        .groupBy("email", period_start("event_time", "month").alias("month"))
        .agg(
            *(F.count_if(F.col("source") == name).alias(name) for name in source_names)
        )
    )
    metrics = {name: F.sum(name) for name in source_names} | {
        "active_people": F.count("email")
    }
    enriched = with_profile(per_person, tables, "region").withColumn(
        "segment", home_region()
    )
    return metric_cube(enriched, ["segment"], metrics, per=["month"]).unpivot(
        ["month", "segment"], list(metrics), "metric", "value"
    )


def _month_before(month: date) -> date:
    return (month - timedelta(days=1)).replace(day=1)
