"""Supervised record matching, trained on manually reviewed registration pairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import start_of_day
from padron.learning.classifier import (
    train_and_score,
    report_quality_metrics,
    categorical_feature,
)
from padron.learning.comparison import (
    COMPARISON_FIELDS,
    agreement_levels,
    get_personal_details,
)
from padron.operators.joins import skew_join
from padron.plans.dates import TRAINING_END
from padron.sinks.files import publish
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder


def learned_record_matcher(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = TRAINING_END,
) -> DataFrame:
    """Score every pair in the review queue with its match probability.

    Pairs labelled before `train_before` form the training set, later ones form the test set, and
    unlabelled pairs are 'open'. Writes `model`, `scores` and `quality` to `record_matcher/`.
    """
    tables = Tables(spark, data_dir)
    output_dir = f"{resolve_output_folder(spark, output)}/record_matcher"
    details = materialize(
        get_personal_details(tables).select("row_id", F.struct(*COMPARISON_FIELDS))
    )
    pairs = tables.table("match_reviews")
    for side in ("left", "right"):
        join_key = f"{side}_row_id"
        pairs = skew_join(
            pairs, details.toDF(join_key, side), [join_key], spread_by=["pair_id"]
        )
    levels = agreement_levels(F.col("left"), F.col("right"))
    split = (
        F.when(F.isnull("is_match"), "open")
        .when(F.col("reviewed_at") < start_of_day(train_before), "train")
        .otherwise("test")
    )
    examples = pairs.select(
        "pair_id",
        split.alias("split"),
        F.col("is_match").cast("int").alias("target"),
        F.concat(
            *(categorical_feature(field, level) for field, level in levels.items())
        ).alias("traits"),
    )
    score = F.col("chances")[1]
    scored = train_and_score(materialize(examples), f"{output_dir}/model").select(
        "pair_id",
        "split",
        score.alias("score"),
        (score >= 0.5).alias("predicted"),
        "target",
    )
    scores = publish(scored, output_dir, "scores")
    report_quality_metrics(
        _compute_quality_metrics(scores.filter("split = 'test'")), output_dir
    )
    return scores.drop("target")


def _compute_quality_metrics(test_df: DataFrame) -> DataFrame:
    is_match = F.col("target") == 1
    true_positives = F.count_if(F.col("predicted") & is_match)
    predicted_positives = F.count_if("predicted")
    actual_positives = F.count_if(is_match)
    return test_df.agg(
        F.count("*").alias("n_rows"),
        F.try_divide(true_positives, predicted_positives).alias("precision"),
        F.try_divide(true_positives, actual_positives).alias("recall"),
        F.try_divide(2 * true_positives, predicted_positives + actual_positives).alias(
            "f1"
        ),
    )
