"""Programme reach by geography and by source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.text import normalize_text
from padron.operators.groups import with_share
from padron.operators.metrics import ALL, metric_cube
from padron.plans.people import (
    PARTICIPATION,
    home_comuna,
    home_region,
    people,
    build_profiles,
    with_profile,
)
from padron.sources.programme import SOURCES, ZOOM
from padron.sources.tables import Tables


def participation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per home region, and those who registered, enrolled, chatted and attended."""
    tables = Tables(spark, data_dir)
    return participation_by_segment(
        with_profile(people(tables), tables, "region"), [home_region()]
    )


def participation_by_segment(
    people_df: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    """Count people in total and per participation flag, grouped by `dimensions`."""
    flag_counts = (F.count_if(flag).alias(flag) for flag in PARTICIPATION.values())
    return people_df.groupBy(*dimensions).agg(
        F.count("*").alias("people"), *flag_counts
    )


def geo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by district, by region and in total, with each row's share of its parent."""
    tables = Tables(spark, data_dir)
    emails = tables.rows(SOURCES, "email").dropna().distinct()
    locations = with_profile(emails, tables, "region", "comuna").select(
        home_region(), home_comuna()
    )
    levels = [["region", "comuna"], ["region"], []]
    region = F.col("region")
    is_comuna = F.col("comuna") != ALL
    counts = metric_cube(
        locations, levels[0], {"people": F.count("*")}, levels
    ).withColumns(
        {
            "level": F.when(is_comuna, "comuna")
            .when(region != ALL, "region")
            .otherwise("total"),
            "parent": F.when(is_comuna, region).otherwise(ALL),
        }
    )
    return with_share(counts, ["level", "parent"], "people", "share_of_parent").select(
        "region", "comuna", "level", "people", "share_of_parent"
    )


def comuna_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute registered members per 1,000 households for each official district.

    A `need_rank` of 1 marks the district with the lowest coverage in its region.
    """
    tables = Tables(spark, data_dir)
    location_keys = {
        "region": normalize_text("region"),
        "comuna": normalize_text("comuna"),
    }
    member_counts = (
        build_profiles(tables, *location_keys)
        .join(people(tables, [ZOOM]), "email", "left")
        .withColumns(location_keys)
        .groupBy(*location_keys)
        .agg(F.count("*").alias("registered"), F.count_if("attended").alias("attended"))
    )
    households = F.col("hogares")
    rate = F.col("per_1000_homes")
    rank = F.rank().over(Window.partitionBy("region").orderBy(rate.asc_nulls_last()))
    return (
        tables.table("comunas")
        .withColumns(location_keys)
        .join(member_counts, list(location_keys), "left")
        .fillna(0, ["registered", "attended"])
        .withColumn(
            "per_1000_homes",
            F.when(households > 0, 1000 * F.col("registered") / households),
        )
        .withColumn("need_rank", F.when(rate.isNotNull(), rank))
        .select("comuna_id", "registered", "attended", "per_1000_homes", "need_rank")
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people in each combination of sources, including waiting-room records."""
    flags = {f"in_{source.name}": F.col("source") == source.name for source in SOURCES}
    return (
        Tables(spark, data_dir)
        .rows(SOURCES, "source", "email")
        .filter("email IS NOT NULL")
        .groupBy("email")
        .agg(*(F.bool_or(condition).alias(name) for name, condition in flags.items()))
        .groupBy(*flags)
        .agg(F.count("*").alias("people"))
        # The unpartitioned window is safe because there are at most 15 combinations.
        .withColumn(
            "share", F.col("people") / F.sum("people").over(Window.partitionBy())
        )
    )
