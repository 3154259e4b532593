"""Segment people by engagement using k-means clustering."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import start_of_day
from padron.learning.clustering import fit_best_k_means
from padron.plans.dates import REPORTING_DATE
from padron.sinks.files import publish
from padron.sources.programme import MINGA, SOURCES, TALLERES, ZOOM
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder

FEATURE_COLUMNS = ["enrolments", "conversations", "zoom_days", "days_since_last"]


def learned_engagement_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
    k: int = 5,
) -> DataFrame:
    """Assign each person active before `as_of` to one of `k` segments using k-means.

    Features are log-transformed and standardised so that a few highly active email addresses don't
    dominate the clustering. Writes `engagement_segments` with each segment's size and feature means.
    """
    features_df = materialize(
        _compute_activity_features(Tables(spark, data_dir), as_of)
    )
    segmented_df = _assign_segments(features_df, k)
    summary_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("people"),
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS),
    )
    publish(summary_df, resolve_output_folder(spark, output), "engagement_segments")
    return segmented_df


def _compute_activity_features(tables: Tables, as_of: date) -> DataFrame:
    source = F.col("source")
    event_date = F.to_date("event_time")
    return (
        tables.activities(SOURCES, "source", "email", "event_time", keep_copies=True)
        .filter(F.isnotnull("email") & (F.col("event_time") < start_of_day(as_of)))
        .groupBy("email")
        .agg(
            F.count_if(source == TALLERES.name).alias("enrolments"),
            F.count_if(source == MINGA.name).alias("conversations"),
            F.count_distinct(F.when(source == ZOOM.name, event_date)).alias(
                "zoom_days"
            ),
            F.datediff(F.lit(as_of), F.max(event_date)).alias("days_since_last"),
        )
    )


def _assign_segments(features_df: DataFrame, k: int) -> DataFrame:
    feature_stats = features_df.agg(
        *(
            F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in FEATURE_COLUMNS
        )
    ).first()
    scaled_columns = {
        f"scaled_{name}": (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev
    }
    if not scaled_columns:
        return features_df.withColumn("segment", F.lit(0))

    def assemble_features(df: DataFrame) -> DataFrame:
        assembler = VectorAssembler(
            inputCols=list(scaled_columns), outputCol="features"
        )
        return assembler.transform(df.withColumns(scaled_columns))

    # Many people have identical features, so fit on distinct vectors weighted by their counts.
    distinct_df = (
        features_df.groupBy(*FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*FEATURE_COLUMNS)
    )
    train_df = assemble_features(materialize(distinct_df))
    model = fit_best_k_means(train_df, k, weightCol="count", predictionCol="segment")
    return model.transform(assemble_features(features_df)).select(
        *features_df.columns, "segment"
    )
