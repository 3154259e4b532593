"""Reports for arbitrary date ranges, built from the typed layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import NO_DATA
from padron.functions.times import start_of_day
from padron.operators.joins import skew_join
from padron.operators.metrics import ALL, Median, aggregate_metrics
from padron.operators.reshape import melt
from padron.plans.dates import LAST_CLOSE, REPORTING_DATE, REPORTING_MONTH
from padron.plans.people import home_region
from padron.plans.publishing.dashboard import publish_monthly_report
from padron.plans.publishing.loading import build_warehouse
from padron.sinks.files import publish
from padron.sinks.releases import Release
from padron.sources.programme import SOURCES
from padron.sources.warehouse import Warehouse
from padron.storage import materialize, resolve_output_folder


def warehouse_analytics_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = LAST_CLOSE,
    day_after_last: date = REPORTING_DATE,
) -> DataFrame:
    """Build the `warehouse` from the loaded tables and use it as a period report's only input."""
    output_dir = resolve_output_folder(spark, output)
    build_warehouse(spark, data_dir, f"{output_dir}/warehouse")
    return report_period(
        spark, f"{output_dir}/warehouse", output_dir, first_day, day_after_last
    )


def report_period(
    spark: SparkSession,
    warehouse: str,
    output: str,
    first_day: date = LAST_CLOSE,
    day_after_last: date = REPORTING_DATE,
) -> DataFrame:
    """Aggregate a period's activities overall and by source, region and engagement level.

    Reads only the period's month partitions and overwrites only its partition of
    `period_reports`. A person is new if they have no earlier activity in any source.
    """
    tables = Warehouse(Release.current(spark, warehouse))
    period = (first_day, day_after_last)
    columns = (
        "source",
        "row_id",
        "email",
        "event_time",
        "messages",
        "minutes",
        "ingresos",
    )
    activities = tables.activities(SOURCES, *columns, during=period)
    active_people = materialize(
        activities.filter("email IS NOT NULL")
        .groupBy("email")
        .agg(F.count_distinct(F.to_date("event_time")).alias("days"))
        .join(tables.people("region", "first_activity"), "email")
    )
    # Only conversations that report an income need row-level granularity, for the median.
    income_row_id = F.when(F.isnotnull("ingresos"), F.col("row_id")).alias("row_id")
    totals = activities.groupBy("email", "source", "ingresos", income_row_id).agg(
        F.count("*").alias("activities"),
        *(F.sum(name).alias(name) for name in ("messages", "minutes")),
    )
    days = F.col("days")
    engagement_level = (
        F.when(days == 1, "1").when(days < 5, "2-4").when(days >= 5, "5+")
    )
    segments = {
        "kpi": F.lit(ALL),
        "participation": F.col("source"),
        "geography": home_region(),
        "engagement": engagement_level.otherwise(NO_DATA),
    }
    enriched = materialize(skew_join(totals, active_people, ["email"]))
    is_new = F.col("first_activity") >= start_of_day(first_day)
    metrics = {
        "activities": F.sum("activities"),
        "people": F.count_distinct("email"),
        "new_people": F.count_distinct(F.when(is_new, F.col("email"))),
        "messages": F.zeroifnull(F.sum("messages")),
        "minutes": F.zeroifnull(F.sum("minutes")),
        "median_income": Median("ingresos"),
    }
    by_segment = melt(enriched, enriched.columns, segments, "report", "segment")
    reports = aggregate_metrics(by_segment, ["report", "segment"], metrics)
    return publish(
        reports, output, f"period_reports/from={first_day}/until={day_after_last}"
    )


def report_month(
    spark: SparkSession, warehouse: str, output: str, month: date = REPORTING_MONTH
) -> DataFrame:
    """Build `monthly_report` from three months of warehouse data instead of all loaded rows."""
    return publish_monthly_report(
        Warehouse(Release.current(spark, warehouse)), output, month
    )
