"""Monitoring of the weekly loads and referential integrity checks on the loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import SECONDS_PER_DAY, interval_to_seconds
from padron.operators.joins import dimension_join
from padron.operators.metrics import Median, aggregate_metrics
from padron.operators.profiling import AlertLimits, monitor_quality, profile_loads
from padron.operators.reshape import union_all
from padron.operators.staging import clean_text
from padron.operators.validation import find_duplicate_keys, find_orphan_keys
from padron.plans.chat.conversations import split_transcript
from padron.sinks.files import publish
from padron.sinks.keyed import KeyedTable
from padron.sources.programme import MINGA, REGISTRO, SOURCES, TALLERES, ZOOM
from padron.sources.spec import Source
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder


def load_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Track each load's row count and missing values per column, and flag sudden changes.

    Profiles only loads that are absent from `load_profiles` or whose row count has changed. Earlier
    profiles are retained even if their rows were deleted. Uses these aggregates to write
    `quality_history`, and writes its flagged rows to `quality_alerts`.
    """
    output_dir = resolve_output_folder(spark, output)
    profiles = KeyedTable(
        spark, f"{output_dir}/load_profiles", ["source", "loaded_at", "column_name"]
    )
    _profile_new_loads(Tables(spark, data_dir), profiles)
    history = publish(
        monitor_quality(profiles.read(), limits), output_dir, "quality_history"
    )
    publish(history.filter("volume_alert OR null_alert"), output_dir, "quality_alerts")
    return history


def late_arrival_report(
    spark: SparkSession, data_dir: str, late_days: int = 14
) -> DataFrame:
    """Report the arrival delay of new records and the number of repeated records per load."""
    tables = Tables(spark, data_dir)
    load_keys = ["source", "loaded_at"]
    delay = F.col("delay")
    delays = tables.originals(SOURCES, *load_keys, "event_time").select(
        *load_keys,
        interval_to_seconds(F.col("loaded_at") - F.col("event_time")).alias("delay"),
    )
    count_metrics = {
        "n_new": F.count("*"),
        "n_late": F.count_if(delay > late_days * SECONDS_PER_DAY),
        "n_future": F.count_if(delay < 0),
    }
    delay_metrics = {"median_delay": Median("delay"), "max_delay": F.max(delay)}
    return (
        tables.rows(SOURCES, *load_keys)
        .groupBy(*load_keys)
        .count()
        .join(
            aggregate_metrics(
                materialize(delays), load_keys, count_metrics | delay_metrics
            ),
            load_keys,
            "left",
        )
        .fillna(0, list(count_metrics))
        .withColumn("n_repeated", F.col("count") - F.col("n_new"))
        .select(*load_keys, "n_new", "n_repeated", "n_late", "n_future", *delay_metrics)
    )


def stated_figure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported minutes and message counts with values computed from each row, per load.

    Engagement metrics sum the reported values. A Zoom row is `wrong` if its minutes differ by more
    than one from the time between joining and leaving; a chat is `wrong` if its message count
    differs from its transcript. `excess` sums reported minus computed values over those rows.
    """
    tables = Tables(spark, data_dir)
    load_keys = ["source", "loaded_at"]
    computed_minutes = F.ceil(
        interval_to_seconds(F.col("hora_salida") - F.col("hora_entrada")) / 60
    )
    zoom_diffs = tables.rows(
        ZOOM, *load_keys, "minutes", "hora_entrada", "hora_salida"
    ).select(
        *load_keys,
        (F.col("minutes") - computed_minutes).alias("excess"),
        F.lit(1).alias("tolerance"),
    )
    computed_messages = F.array_size(split_transcript("transcript")) - 1
    chat_diffs = tables.rows(MINGA, *load_keys, "messages", "transcript").select(
        *load_keys, F.col("messages") - computed_messages, F.lit(0)
    )
    is_mismatch = F.abs("excess") > F.col("tolerance")
    return (
        zoom_diffs.union(chat_diffs)
        .groupBy(*load_keys)
        .agg(
            F.count("excess").alias("checked"),
            F.count_if(is_mismatch).alias("wrong"),
            F.sum(F.when(is_mismatch, F.col("excess")).otherwise(0)).alias("excess"),
        )
    )


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate record keys and orphaned member, workshop and email references."""
    tables = Tables(spark, data_dir)
    calendar = clean_text(tables.table("calendario"), ["taller_entry_id"])
    registered_emails = tables.rows(REGISTRO, "email")
    foreign_keys = [
        ("orphan_member", TALLERES, "member_id", tables.rows(REGISTRO, "member_id")),
        ("orphan_workshop", TALLERES, "taller_entry_id", calendar),
        *(
            ("orphan_address", s, "email", registered_emails)
            for s in SOURCES
            if s is not REGISTRO
        ),
    ]
    violations = {
        (check, source): find_orphan_keys(tables.rows(source, column), column, parents)
        for check, source, column, parents in foreign_keys
    }
    for source in SOURCES:
        if key := source.record_key:
            violations["duplicate_key", source] = find_duplicate_keys(
                tables.rows(source, key), key
            )
    return union_all(
        df.select(
            F.lit(check).alias("check_name"), F.lit(source.name).alias("source"), "*"
        )
        for (check, source), df in violations.items()
    )


def _profile_new_loads(tables: Tables, profiles: KeyedTable) -> None:
    last_batch_id = profiles.last_batch()
    if last_batch_id is None:
        profiles.upsert(tables.per_source(SOURCES, profile_loads), 0)
        return
    load_keys = ["source", "loaded_at"]
    row_counts = (
        tables.rows(SOURCES, *load_keys)
        .groupBy(*load_keys)
        .agg(F.count("*").alias("n_rows"))
    )
    new_loads = materialize(
        row_counts.join(profiles.read(), row_counts.columns, "left_anti")
    )
    min_loaded_at = dict(
        new_loads.groupBy("source").agg(F.min("loaded_at").cast("string")).collect()
    )

    def profile_source(raw: DataFrame, source: Source) -> DataFrame:
        # This predicate is pushed down, so the scan can skip the files of older loads.
        recent = raw.filter(
            F.col("loaded_at")
            >= F.lit(min_loaded_at[source.name]).cast("timestamp_ntz")
        )
        source_loads = new_loads.filter(F.col("source") == source.name)
        return profile_loads(
            dimension_join(recent, source_loads, ["loaded_at"], "left_semi"), source
        )

    if min_loaded_at:
        sources = [source for source in SOURCES if source.name in min_loaded_at]
        profiles.upsert(tables.per_source(sources, profile_source), last_batch_id + 1)
