"""Predict a subsidy for conversations that ended without a recommendation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import normalize_text
from padron.functions.times import start_of_day
from padron.functions.values import read_count
from padron.learning.classifier import (
    bucketized_feature,
    report_quality_metrics,
    categorical_feature,
)
from padron.learning.rules import apply_rules, fit_rules
from padron.plans.dates import TRAINING_END
from padron.sinks.files import publish
from padron.sources.programme import MINGA
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder

# Nationality is deliberately excluded: it should not influence recommendations.
_INPUT_COLUMNS = (
    "ingresos",
    "ahorro",
    "rsh",
    "tiene_propiedad",
    "tiene_subsidio",
    "con_quien_postula",
    "edad_minga",
)
# From 50,000 to 3.2 million pesos, doubling every second step.
_PESO_THRESHOLDS = [int(50_000 * 2 ** (step / 2)) for step in range(13)]


def learned_subsidy_suggestion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = TRAINING_END,
) -> DataFrame:
    """Predict a subsidy for every conversation from its household features.

    Recommendations loaded before `train_before` form the training set and later ones the test set;
    unlabelled conversations go in the 'open' split. Writes `subsidy_suggestion/` with `scores`,
    `quality` and the `model`, a rule table that can predict any label seen in training.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/subsidy_suggestion"
    label = F.col("label")
    split = (
        F.when(label.isNull(), "open")
        .when(F.col("loaded_at") < start_of_day(train_before), "train")
        .otherwise("test")
    )
    chats_df = materialize(
        Tables(spark, data_dir)
        .current(MINGA, "row_id", "loaded_at", "subsidio_recomendado", *_INPUT_COLUMNS)
        .withColumn("label", normalize_text("subsidio_recomendado"))
        .select(
            "row_id", split.alias("split"), label, _build_features().alias("traits")
        )
    )
    rules_df = publish(
        fit_rules(chats_df.filter("split = 'train'")), output_dir, "model"
    )
    predictions_df = apply_rules(chats_df, rules_df).select(
        "row_id", "split", label, "suggested", "confidence"
    )
    scores_df = publish(predictions_df, output_dir, "scores")
    accuracy = F.avg((F.col("suggested") == label).cast("int")).alias("accuracy")
    report_quality_metrics(
        scores_df.filter("split = 'test'").agg(F.count("*").alias("n_rows"), accuracy),
        output_dir,
    )
    return scores_df


def _build_features() -> Column:
    welfare_band = read_count(F.replace("rsh", F.lit("%")))
    return F.concat(
        bucketized_feature("ingresos", F.col("ingresos"), _PESO_THRESHOLDS),
        bucketized_feature("ahorro", F.col("ahorro"), _PESO_THRESHOLDS),
        bucketized_feature("edad", F.col("edad_minga"), (18, 30, 45, 60)),
        categorical_feature("rsh", welfare_band),
        categorical_feature("tiene_propiedad", "tiene_propiedad"),
        categorical_feature("tiene_subsidio", "tiene_subsidio"),
        categorical_feature("con_quien_postula", normalize_text("con_quien_postula")),
    )
