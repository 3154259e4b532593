"""Demographic reports and segment selection for registered members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import NO_DATA, normalize_text, normalize_text_or_default
from padron.functions.times import age_in_years, period_start, interval_to_seconds
from padron.operators.groups import with_share
from padron.operators.metrics import Median, aggregate_metrics
from padron.operators.reshape import melt
from padron.operators.segments import Segment, filter_segment
from padron.plans.audience.reach import participation_by_segment
from padron.plans.dates import REPORTING_DATE
from padron.plans.people import (
    PARTICIPATION,
    home_comuna,
    home_region,
    people,
    build_profiles,
)
from padron.sources.programme import REGISTRO
from padron.sources.tables import Tables

AGE_BANDS = ((0, 17), (18, 29), (30, 44), (45, 59), (60, 110))
LARGE_HOUSEHOLD = 5
_DEMOGRAPHICS = (
    "genero",
    "fecha_nacimiento",
    "cuantas_personas_viven",
    "situacion_habitacional",
)

# Consenting 2025 sign-ups from three regions who enrolled in a workshop but never attended.
ENROLLED_BUT_ABSENT = Segment(
    one_of={"region": ("valle centrico", "costa brumosa", "rio anil")},
    flags={"acepta_terminos": True, "enrolled": True, "attended": False},
    periods={"fecha_creacion": (date(2025, 1, 1), date(2026, 1, 1))},
)


def demographic_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the gender, age, household size and housing distributions of registered members."""
    members = build_profiles(Tables(spark, data_dir), *_DEMOGRAPHICS)
    grouped = _unpivot_demographics(members, [], as_of).groupBy("dimension", "bucket")
    return with_share(
        grouped.agg(F.count("*").alias("people")), ["dimension"], "people"
    )


def participation_by_demographic(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute participation per `demographic_profile` bucket to identify underserved groups."""
    tables = Tables(spark, data_dir)
    flags = list(PARTICIPATION.values())
    members = build_profiles(tables, *_DEMOGRAPHICS).join(people(tables), "email")
    return (
        participation_by_segment(
            _unpivot_demographics(members, flags, as_of), ["dimension", "bucket"]
        )
        .drop("registered")
        .withColumn("attendance_rate", F.try_divide("attended", "people"))
    )


def registration_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completion rate and median time to step 2 by month and sign-up provider."""
    columns = (
        "proveedor_registro",
        "registro_completo",
        "paso2_completo",
        "fecha_paso2",
    )
    seconds = interval_to_seconds(F.col("fecha_paso2") - F.col("event_time"))
    accounts = (
        Tables(spark, data_dir)
        .activities(REGISTRO, "event_time", *columns)
        .withColumns(
            {
                "month": period_start("event_time", "month"),
                "provider": normalize_text_or_default("proveedor_registro"),
                "seconds": F.when(F.col("paso2_completo") & (seconds >= 0), seconds),
            }
        )
    )
    metrics = {
        "accounts": F.count("*"),
        "step2_done": F.count_if("paso2_completo"),
        "complete": F.count_if("registro_completo"),
        "completion_rate": F.count_if("registro_completo") / F.count("*"),
        "median_seconds_to_step2": Median("seconds"),
    }
    return aggregate_metrics(accounts, ["month", "provider"], metrics)


def segment_contact_list(
    spark: SparkSession, data_dir: str, segment: Segment = ENROLLED_BUT_ABSENT
) -> DataFrame:
    """Return contact details for the registered members in a segment.

    The segment can filter on any profile field (`region` and `comuna` are normalized) and the flags
    `enrolled`, `chatted` and `attended`. Only the required sources are read.
    """
    tables = Tables(spark, data_dir)
    output_columns = ["nombre", "apellido", "region", "fecha_creacion"]
    fields = [
        c
        for c in REGISTRO.columns
        if c != "email" and c in (*output_columns, *segment.columns)
    ]
    members = build_profiles(tables, *fields).withColumn("region", home_region())
    if "comuna" in fields:
        members = members.withColumn("comuna", home_comuna())
    if flags := {
        s: flag for s, flag in PARTICIPATION.items() if flag in segment.columns
    }:
        members = members.join(people(tables, list(flags)), "email", "left")
        members = members.fillna(False, list(flags.values()))
    return filter_segment(members, segment).select("email", *output_columns)


def _unpivot_demographics(
    members: DataFrame, id_columns: list[str], as_of: date
) -> DataFrame:
    """Unpivot profiles to one row per member and `dimension`, with the matching `bucket`."""
    age = age_in_years("fecha_nacimiento", F.lit(as_of))
    household_size = F.col("cuantas_personas_viven")
    large_bucket = F.when(household_size >= LARGE_HOUSEHOLD, f"{LARGE_HOUSEHOLD}+")
    buckets = {
        "genero": F.col("genero"),
        "edad": F.coalesce(
            *(F.when(age.between(a, b), f"{a}-{b}") for a, b in AGE_BANDS)
        ),
        "hogar": large_bucket.when(household_size > 0, household_size.cast("string")),
        "situacion_habitacional": normalize_text("situacion_habitacional"),
    }
    return melt(members, id_columns, buckets, "dimension", "bucket").fillna(
        {"bucket": NO_DATA}
    )
