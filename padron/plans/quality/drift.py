"""Distribution drift detection between consecutive loads.

Each load is aggregated once into value counts. Comparisons use only these stored `distributions`,
so the raw rows of earlier loads are never reread and need not be retained.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.text import normalize_text
from padron.functions.times import month_label
from padron.operators.drift import distances
from padron.operators.joins import dimension_join
from padron.operators.reshape import union_all
from padron.operators.staging import read_columns
from padron.session import run_concurrently
from padron.sinks.releases import Draft, Release
from padron.sources.programme import GENDER, SOURCES
from padron.sources.spec import AMOUNT, COUNT, FLAG, Field, Source
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder, scratch_scope

# Text columns treated as categorical.
CATEGORIES = (
    "region",
    "situacion_habitacional",
    "proveedor_registro",
    "formulario_status",
    "subsidio_recomendado",
    "nacionalidad",
)

_LOAD_KEYS = ["source", "loaded_at"]
_SAMPLE_KEY = [*_LOAD_KEYS, "column_name"]
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DriftThresholds:
    """Distance thresholds for alerts, applied if both loads have at least `least_values` values."""

    numeric: float = 0.2
    categorical: float = 0.1
    least_values: int = 100


def load_distribution_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: DriftThresholds = DriftThresholds(),
) -> DataFrame:
    """Measure each load's distribution drift from the previous load and flag large shifts.

    Uses Kolmogorov-Smirnov distance for counts and amounts, and Jensen-Shannon distance for flags
    and categories. Reads only loads that are new or whose row count has changed. Comparisons follow
    load time, so a late-arriving load produces the same history as an on-time one. Publishes
    `distributions`, `drift_history` and `drift_alerts` as one release.
    """
    draft = Release.current(spark, resolve_output_folder(spark, output)).draft()
    with scratch_scope(spark):
        new_loads, counts = _summarise_new_loads(Tables(spark, data_dir), draft)
        comparisons = draft.write(
            "comparisons", _compare_consecutive_samples(new_loads, counts, draft)
        )
    threshold = F.when(F.col("numeric"), limits.numeric).otherwise(limits.categorical)
    has_enough_values = (F.col("n_now") >= limits.least_values) & (
        F.col("n_before") >= limits.least_values
    )
    history = comparisons.select(
        *_SAMPLE_KEY,
        F.col("n_now").alias("n_values"),
        "previous_loaded_at",
        "distance",
        (has_enough_values & (F.col("distance") > threshold + _TOLERANCE))
        .eqNullSafe(True)
        .alias("alert"),
    )
    draft.write_all(drift_history=history, drift_alerts=history.filter("alert"))
    return draft.publish().table("drift_history")


def value_counts(raw: DataFrame, source: Source) -> DataFrame:
    """Count each `number` or `category` value per load and monitored column of a source."""
    monitored_columns = {
        f.name: value
        for f in source.fields
        if (value := _monitored_value(f)) is not None
    }
    return (
        read_columns(raw, source, [*_LOAD_KEYS, *monitored_columns])
        .select(*_LOAD_KEYS, F.inline(F.array(*monitored_columns.values())))
        .filter("number IS NOT NULL OR category IS NOT NULL")
        .groupBy(*_SAMPLE_KEY, "number", "category")
        .count()
    )


def _monitored_value(field: Field) -> Column | None:
    number = category = F.lit(None)
    if field.kind in (COUNT, AMOUNT):
        number = F.col(field.name)
    elif field.kind in (FLAG, GENDER):
        category = F.col(field.name)
    elif field.name in CATEGORIES:
        category = normalize_text(field.name)
    else:
        return None
    return F.struct(
        F.lit(field.name).alias("column_name"),
        number.cast("decimal(18,2)").alias("number"),
        category.cast("string").alias("category"),
    )


def _summarise_new_loads(tables: Tables, draft: Draft) -> tuple[DataFrame, DataFrame]:
    """Upsert new loads into `loads` and `distributions`, and return the new rows of each table."""
    input_loads = (
        tables.rows(SOURCES, *_LOAD_KEYS)
        .groupBy(*_LOAD_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    existing_loads = draft.table("loads", input_loads)
    new_loads = materialize(
        input_loads.join(existing_loads, input_loads.columns, "left_anti")
    )
    # A literal lower bound on the load time lets the scan skip the files of older loads.
    (min_loaded_at,) = new_loads.agg(F.min("loaded_at").cast("string")).first()
    is_recent = F.col("loaded_at") >= F.lit(min_loaded_at).cast("timestamp_ntz")

    def count_source_values(source: Source) -> DataFrame:
        source_loads = new_loads.filter(F.col("source") == source.name).select(
            "loaded_at"
        )
        raw = dimension_join(
            tables.raw(source).filter(is_recent),
            source_loads,
            ["loaded_at"],
            "left_semi",
        )
        return value_counts(raw, source).withColumn("month", month_label("loaded_at"))

    counts = materialize(
        union_all(
            run_concurrently(
                draft.spark, [partial(count_source_values, s) for s in SOURCES]
            )
        )
    )
    months = _distinct_load_months(new_loads)
    existing_counts = draft.table("distributions", counts).filter(
        F.col("month").isin(months)
    )
    updated_counts = counts.unionByName(
        existing_counts.join(new_loads, _LOAD_KEYS, "left_anti")
    )
    run_concurrently(
        draft.spark,
        [
            partial(
                draft.replace_partitions,
                "distributions",
                updated_counts,
                "month",
                months,
            ),
            partial(
                draft.write,
                "loads",
                new_loads.union(
                    existing_loads.join(new_loads, _LOAD_KEYS, "left_anti")
                ),
            ),
        ],
    )
    return new_loads, counts


def _compare_consecutive_samples(
    new_loads: DataFrame, counts: DataFrame, draft: Draft
) -> DataFrame:
    """Compare consecutive samples, computing distances only for pairs that include a new sample."""
    new_samples = counts.groupBy(*_SAMPLE_KEY).agg(
        F.sum("count").alias("n_now"),
        F.bool_or(F.isnotnull("number")).alias("numeric"),
        F.lit(None).cast("timestamp_ntz").alias("previous_loaded_at"),
        F.lit(None).cast("double").alias("distance"),
    )
    retained_samples = (
        draft.table("comparisons", new_samples)
        .select(*new_samples.columns)
        .join(new_loads, _LOAD_KEYS, "left_anti")
    )
    # Each window partition holds only one row per load.
    window = Window.partitionBy("source", "column_name").orderBy("loaded_at")
    previous_loaded_at = F.lag("loaded_at").over(window)
    can_reuse_distance = (previous_loaded_at == F.col("previous_loaded_at")) & F.lag(
        "is_new"
    ).over(window).isNull()
    samples = materialize(
        union_all(
            [new_samples.withColumn("is_new", F.lit(True)), retained_samples]
        ).withColumns(
            {
                "previous_loaded_at": previous_loaded_at,
                "n_before": F.lag("n_now").over(window),
                "distance": F.when(can_reuse_distance, F.col("distance")),
            }
        )
    )
    pending = samples.filter("distance IS NULL AND n_before > 0")
    new_distances = distances(_align_sample_counts(pending, draft), _SAMPLE_KEY)
    return (
        samples.join(
            new_distances.withColumnRenamed("distance", "found"), _SAMPLE_KEY, "left"
        )
        .withColumn("distance", F.coalesce("distance", "found"))
        .drop("is_new", "found")
    )


def _align_sample_counts(pending: DataFrame, draft: Draft) -> DataFrame:
    """Return the stored counts for each pending sample (`now`) and its predecessor (`before`)."""
    load_times = F.posexplode(F.array("previous_loaded_at", "loaded_at")).alias(
        "is_now", "loaded_at"
    )
    required_samples = pending.select(
        "source",
        "column_name",
        F.col("loaded_at").alias("judged"),
        "n_now",
        "n_before",
        load_times,
    )
    distributions = draft.table("distributions").filter(
        F.col("month").isin(_distinct_load_months(required_samples))
    )
    count = F.col("count")
    is_current = F.col("is_now")
    return dimension_join(
        distributions, required_samples, _SAMPLE_KEY, "inner", ["number", "category"]
    ).withColumns(
        {
            "loaded_at": F.col("judged"),
            "now": count * is_current,
            "before": count * (1 - is_current),
        }
    )


def _distinct_load_months(loads: DataFrame) -> list[str]:
    return [
        month
        for (month,) in loads.select(month_label("loaded_at")).distinct().collect()
    ]
