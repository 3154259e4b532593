"""Per-person engagement metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import start_of_day
from padron.operators.groups import top_k
from padron.plans.dates import REPORTING_DATE
from padron.plans.people import build_profiles
from padron.sources.programme import SOURCES
from padron.sources.tables import Tables


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current, timestamped records of all sources into one activity table."""
    columns = (
        "source",
        "row_id",
        "email",
        "event_time",
        "item_id",
        "messages",
        "minutes",
    )
    return Tables(spark, data_dir).activities(SOURCES, *columns)


def user_engagement(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each person's activity frequency, source count and recency before `as_of`."""
    columns = ("source", "email", "event_time", "messages", "minutes")
    return measure_engagement(
        Tables(spark, data_dir).activities(SOURCES, *columns), "email", as_of
    )


def measure_engagement(
    activities: DataFrame, person_key: str, as_of: date
) -> DataFrame:
    """Compute the `user_engagement` metrics for an activity table, grouped by `person_key`."""
    return (
        activities.filter(
            F.isnotnull(person_key) & (F.col("event_time") < start_of_day(as_of))
        )
        .groupBy(person_key)
        .agg(
            F.count("*").alias("interactions"),
            # These sets are bounded by the number of days and sources, regardless of event volume.
            F.size(F.collect_set(F.to_date("event_time")))
            .cast("bigint")
            .alias("active_days"),
            F.size(F.collect_set("source")).cast("bigint").alias("sources_used"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.datediff(F.lit(as_of), F.to_date(F.max("event_time"))).alias(
                "days_since_last"
            ),
            F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
            F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes"),
        )
    )


def top_engaged_people(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top `k` registered members, ranked by active days and then by interactions."""
    tables = Tables(spark, data_dir)
    engagement = (
        tables.activities(SOURCES, "email", "event_time")
        .groupBy("email")
        .agg(
            F.count_distinct(F.to_date("event_time")).alias("active_days"),
            F.count("*").alias("interactions"),
        )
    )
    members = build_profiles(tables, "nombre", "apellido").join(engagement, "email")
    order_by = [F.desc("active_days"), F.desc("interactions"), "email"]
    return top_k(members, order_by, k).select("position", *members.columns)
