"""Record deduplication, versioning and profile change history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.text import normalize_text
from padron.operators.dedup import (
    LOAD_ORDER,
    claim,
    drop_duplicate_rows,
    deduplicate_by_key,
)
from padron.operators.reshape import melt
from padron.operators.staging import clean_text
from padron.sinks.files import publish
from padron.sources.programme import (
    PLACEHOLDERS,
    PRIORITY_FIELDS,
    REGISTRO,
    SOURCES,
    ZOOM,
)
from padron.sources.spec import Source
from padron.sources.tables import Tables
from padron.storage import resolve_output_folder


def dedup_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical attendance rows, which have no record id, keeping the latest."""
    rows = Tables(spark, data_dir).raw(ZOOM)
    aggs = {"copies": F.count("*"), "first_loaded_at": F.min("loaded_at")}
    return drop_duplicate_rows(rows, ZOOM.columns, **aggs).select("row_id", *aggs)


def dedup_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each keyed record, and flag whether its versions differ."""
    keyed_sources = [source for source in SOURCES if source.record_key]
    return Tables(spark, data_dir).per_source(keyed_sources, _get_latest_versions)


def merge_priority_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person's priority fields, with each value's source row and a conflict flag."""
    rows = Tables(spark, data_dir).rows(
        REGISTRO, "email", *LOAD_ORDER, *PRIORITY_FIELDS
    )
    values = {
        name: F.nullif(F.col(name).cast("string"), F.lit(PLACEHOLDERS.get(name)))
        for name in PRIORITY_FIELDS
    }
    return (
        melt(rows, ["email", *LOAD_ORDER], values, "field")
        .dropna()
        .groupBy("email", "field", normalize_text("value").alias("folded"))
        .agg(F.max(claim("value")).alias("winner"))
        .groupBy("email", "field")
        .agg(F.max("winner").alias("winner"), F.count("folded").alias("n_values"))
        .select("email", "field", "winner.value", "winner.row_id", "n_values")
        .withColumn("conflict", F.col("n_values") > 1)
    )


def profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each member's email, location and gender.

    Writes `profile_history`. Rows are reduced to one state per member and load before windowing.
    """
    tracked_columns = ["email", "region", "comuna", "genero"]
    member_window = Window.partitionBy("member_id").orderBy("loaded_at")
    history = (
        Tables(spark, data_dir)
        .rows(REGISTRO, "member_id", *LOAD_ORDER, *tracked_columns)
        .filter("member_id IS NOT NULL")
        .withColumns(
            {"region": normalize_text("region"), "comuna": normalize_text("comuna")}
        )
        .groupBy("member_id", "loaded_at")
        .agg(F.max_by(F.struct(*tracked_columns), "row_id").alias("state"))
        .withColumn(
            "unchanged", F.col("state").eqNullSafe(F.lag("state").over(member_window))
        )
        .filter("NOT unchanged")
        .select(
            "member_id",
            F.row_number().over(member_window).alias("version"),
            "state.*",
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(member_window).alias("valid_to"),
        )
    )
    return publish(history, resolve_output_folder(spark, output), "profile_history")


def _get_latest_versions(raw: DataFrame, source: Source) -> DataFrame:
    # Compare versions by hash to avoid shuffling transcripts. The hash skips nulls, so replace
    # them with '', a safe sentinel because cleaned values are never empty.
    content_hash = F.xxhash64(*(F.coalesce(name, F.lit("")) for name in source.columns))
    rows = clean_text(raw, source.columns).select(
        *LOAD_ORDER,
        F.col(source.record_key).alias("record_key"),
        content_hash.alias("content")
    )
    aggs = {"versions": F.count("*"), "changed": F.min("content") != F.max("content")}
    return deduplicate_by_key(rows, "record_key", **aggs).select(
        "row_id", "record_key", *aggs
    )
