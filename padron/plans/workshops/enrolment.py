"""Workshop demand reports based on enrolment forms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.text import normalize_text, normalize_text_or_default
from padron.functions.times import SECONDS_PER_DAY, period_start, interval_to_seconds
from padron.operators.affinity import find_similar_audiences
from padron.operators.groups import top_k
from padron.operators.joins import dimension_join, skew_join
from padron.operators.metrics import Median, aggregate_metrics
from padron.plans.people import NO_REGION, home_region, build_profiles
from padron.plans.workshops.attendance import get_bookings
from padron.sources.programme import REGISTRO, TALLERES
from padron.sources.tables import Tables
from padron.storage import materialize


def enrolment_metrics(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("month", "status"),
    metrics: Mapping[str, Column | Median] | None = None,
) -> DataFrame:
    """Aggregate dated enrolments by `dimensions`, defaulting to volume and lead time metrics.

    Dimensions and metrics can reference `month`, `status`, `taller_entry_id`, `member_id`, `email`,
    `event_time` and `lead` (seconds from enrolment to the workshop's first session).
    """
    tables = Tables(spark, data_dir)
    columns = (
        "row_id",
        "taller_entry_id",
        "member_id",
        "email",
        "formulario_status",
        "event_time",
    )
    enrolments = dimension_join(
        tables.activities(TALLERES, *columns),
        get_first_sessions(tables),
        ["taller_entry_id"],
    ).withColumns(
        {
            "month": period_start("event_time", "month"),
            "status": normalize_text_or_default("formulario_status"),
            "lead": interval_to_seconds(F.col("first_start") - F.col("event_time")),
        }
    )
    return aggregate_metrics(enrolments, dimensions, metrics or _default_metrics())


def top_workshops_by_region(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each home region's top `k` workshops by enrollees, with their most frequent title."""
    tables = Tables(spark, data_dir)
    workshop_key = "taller_entry_id"
    forms = materialize(
        tables.current(
            TALLERES, "row_id", "email", workshop_key, "taller_titulo"
        ).dropna(subset=["email", workshop_key])
    )
    titles = (
        forms.groupBy(workshop_key, "taller_titulo")
        .count()
        .dropna()
        .groupBy(workshop_key)
        .agg(
            F.min_by("taller_titulo", F.struct(-F.col("count"), "taller_titulo")).alias(
                "title"
            )
        )
    )
    regions = build_profiles(tables, "region").select("email", home_region())
    demand = (
        skew_join(forms, regions, ["email"])
        .fillna({"region": NO_REGION})
        .groupBy("region", workshop_key)
        .agg(F.count_distinct("email").alias("people"))
    )
    return (
        top_k(demand, [F.desc("people"), workshop_key], k, per=["region"])
        .join(titles, workshop_key, "left")
        .select("region", "position", workshop_key, "title", "people")
    )


def workshop_affinity(
    spark: SparkSession, data_dir: str, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each workshop, return the top `k` other workshops by audience similarity."""
    memberships = get_bookings(Tables(spark, data_dir)).toDF("item", "person")
    return find_similar_audiences(memberships, k, min_shared).withColumnsRenamed(
        {"item": "taller_entry_id", "other": "other_id", "shared": "shared_people"}
    )


def enrolment_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments by the member's region as of the enrolment's load and their current region.

    Both tables are pre-aggregated to one row per member and load before the window sort.
    """
    tables = Tables(spark, data_dir)
    load_keys = ["member_id", "loaded_at"]
    regions = tables.rows(REGISTRO, *load_keys, "row_id", "region").withColumn(
        "region", normalize_text("region")
    )
    forms = tables.current(TALLERES, *load_keys).withColumn("enrolments", F.lit(1))
    load_window = Window.partitionBy("member_id").orderBy("loaded_at")
    unbounded_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_region = F.last("region", ignorenulls=True)
    return (
        regions.unionByName(forms, allowMissingColumns=True)
        .filter("member_id IS NOT NULL")
        .groupBy(*load_keys)
        .agg(
            F.max_by("region", F.when(F.isnotnull("region"), F.col("row_id"))).alias(
                "region"
            ),
            F.sum("enrolments").alias("enrolments"),
        )
        .withColumn("region_then", latest_region.over(load_window))
        .withColumn("region_now", latest_region.over(unbounded_window))
        .filter("enrolments > 0")
        .fillna(NO_REGION, ["region_then", "region_now"])
        .groupBy("region_then", "region_now")
        .agg(
            F.sum("enrolments").alias("enrolments"),
            F.count_distinct("member_id").alias("members"),
        )
    )


def enrolment_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count form status transitions between loads and compute their median duration.

    `median_days` is measured from the first load with a status to the first load with the next.
    Forms are deduplicated to their latest row per load before the window sort.
    """
    form_key = TALLERES.record_key
    load_window = Window.partitionBy(form_key).orderBy("loaded_at")
    elapsed_seconds = interval_to_seconds(
        F.col("loaded_at") - F.lag("loaded_at").over(load_window)
    )
    changes = (
        Tables(spark, data_dir)
        .rows(TALLERES, form_key, "loaded_at", "row_id", "formulario_status")
        .filter(F.isnotnull(form_key))
        .groupBy(form_key, "loaded_at")
        .agg(
            F.max_by(normalize_text_or_default("formulario_status"), "row_id").alias(
                "new_status"
            )
        )
        .withColumn("old_status", F.lag("new_status").over(load_window))
        .filter("old_status IS DISTINCT FROM new_status")
        .select(
            "old_status",
            "new_status",
            (elapsed_seconds / SECONDS_PER_DAY).alias("days"),
        )
        .filter("old_status IS NOT NULL")
    )
    metrics = {"changes": F.count("*"), "median_days": Median("days")}
    return aggregate_metrics(
        materialize(changes), ["old_status", "new_status"], metrics
    )


def get_first_sessions(tables: Tables) -> DataFrame:
    """Return the earliest session start (`first_start`) for each workshop that has sessions."""
    return (
        tables.sessions()
        .groupBy("taller_entry_id")
        .agg(F.min("start").alias("first_start"))
    )


def _default_metrics() -> dict[str, Column | Median]:
    return {
        "enrolments": F.count("*"),
        "people": F.count_distinct("email"),
        "workshops": F.count_distinct("taller_entry_id"),
        "member_share": F.try_divide(F.count("member_id"), F.count("*")),
        "min_lead": F.min("lead"),
        "max_lead": F.max("lead"),
        "mean_lead": F.avg("lead"),
        "median_lead": Median("lead"),
    }
