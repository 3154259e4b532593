"""Trends, cohorts and funnels over the full activity history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import period_start, interval_to_seconds
from padron.operators import trends
from padron.operators.joins import skew_join
from padron.operators.metrics import Median, aggregate_metrics
from padron.sources.programme import REGISTRO, SOURCES, TALLERES, ZOOM
from padron.sources.tables import Sources, Tables
from padron.storage import materialize, materialize_all


def activity_trend(
    spark: SparkSession, data_dir: str, grain: str = "week"
) -> DataFrame:
    """Aggregate each source's activity by day, week or month, including empty periods."""
    activities = Tables(spark, data_dir).activities(
        SOURCES, "source", "email", "event_time"
    )
    return trends.activity_trend(activities, "email", ["source"], grain)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of first activity."""
    return trends.cohort_retention(_get_activity_times(spark, data_dir), "email")


def lifecycle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in active users into new, reactivated and churned users."""
    return trends.lifecycle_states(_get_activity_times(spark, data_dir), "email")


def rolling_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users over rolling 1, 7 and 30-day windows; `stickiness` is DAU / MAU."""
    active_counts = trends.rolling_actives(
        _get_activity_times(spark, data_dir), "email", spans=(1, 7, 30)
    )
    return active_counts.withColumn(
        "stickiness", F.try_divide("active_1d", "active_30d")
    )


def participation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered sign-up, enrolment and attendance funnel per monthly sign-up cohort."""
    sign_ups, enrolments, attendance = (
        _get_activity_times(spark, data_dir, s) for s in (REGISTRO, TALLERES, ZOOM)
    )
    funnel, enrolments, attendance = materialize_all(
        sign_ups.groupBy("email").agg(F.min("event_time").alias("signed_up")),
        enrolments.distinct(),
        attendance.distinct(),
    )
    funnel = _add_funnel_step(funnel, enrolments, after="signed_up", step="enrolled")
    funnel = _add_funnel_step(funnel, attendance, after="enrolled", step="attended")
    step_durations = funnel.select(
        period_start("signed_up", "month").alias("cohort"),
        interval_to_seconds(F.col("enrolled") - F.col("signed_up")).alias("to_enrol"),
        interval_to_seconds(F.col("attended") - F.col("enrolled")).alias("to_attend"),
    )
    metrics = {
        "signed_up": F.count("*"),
        "enrolled": F.count("to_enrol"),
        "attended": F.count("to_attend"),
        "median_seconds_to_enrol": Median("to_enrol"),
        "median_seconds_to_attend": Median("to_attend"),
    }
    return aggregate_metrics(step_durations, ["cohort"], metrics)


def _get_activity_times(
    spark: SparkSession, data_dir: str, sources: Sources = SOURCES
) -> DataFrame:
    """Return non-null (`email`, `event_time`) pairs. The result may contain duplicates."""
    tables = Tables(spark, data_dir)
    return tables.activities(sources, "email", "event_time", keep_copies=True).dropna()


def _add_funnel_step(
    funnel: DataFrame, events: DataFrame, after: str, step: str
) -> DataFrame:
    """Add column `step` with each person's first event time at or after their previous step."""
    previous_step_times = funnel.select("email", after).dropna()
    step_times = (
        skew_join(events, previous_step_times, ["email"], "inner", ["event_time"])
        .filter(F.col("event_time") >= F.col(after))
        .groupBy("email")
        .agg(F.min("event_time").alias(step))
    )
    return materialize(funnel.join(step_times, "email", "left"))
