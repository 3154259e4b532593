"""Change point detection on weekly activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import period_start
from padron.operators.change_points import find_periods
from padron.operators.metrics import ALL
from padron.plans.people import home_region, with_profile
from padron.sources.programme import SOURCES
from padron.sources.tables import Tables
from padron.storage import materialize


def activity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each source's weekly activity at its change points, overall and per region.

    Every series spans its source's first to last active week, including weeks with no activity.
    """
    tables = Tables(spark, data_dir)
    week = period_start("event_time", "week").alias("week")
    activities = tables.activities(SOURCES, "source", "email", "event_time")
    weekly_counts = materialize(
        with_profile(
            activities.groupBy("email", "source", week).count(), tables, "region"
        )
        .withColumn("region", F.explode(F.array(home_region(), F.lit(ALL))))
        .groupBy("source", "region", "week")
        .agg(F.sum("count").alias("count"))
    )
    week_ranges = weekly_counts.groupBy("source").agg(
        F.min("week").alias("origin"),
        (F.datediff(F.max("week"), F.min("week")) / 7 + 1).cast("int").alias("n_steps"),
    )
    week_index = (F.datediff("week", "origin") / 7).cast("int")
    series = weekly_counts.join(F.broadcast(week_ranges), "source").withColumn(
        "step", week_index
    )
    return find_periods(series, ["source", "region", "origin"]).select(
        "source",
        "region",
        F.date_add("origin", (7 * F.col("start")).cast("int")).alias("first_week"),
        F.col("length").cast("int").alias("n_weeks"),
        F.col("total").alias("n_events"),
        (F.col("total") / F.col("length")).alias("weekly_mean"),
    )
