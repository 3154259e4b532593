"""Logistic regression on `traits`, shared by the binary classification jobs.

The `traits` column is an array of string features such as 'status=cancelada' or 'lead_days>=7'.
Features are hashed, so unseen or missing values never break a model. Rows with identical features
are aggregated into one weighted example, so each training iteration processes far fewer rows.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.sinks.files import publish
from padron.storage import materialize

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 2**13
_NUM_SCORE_BINS = 10_000


def categorical_feature(name: str, value: Column | str) -> Column:
    """Encode a value as the one-element array ['name=value'], or ['name'] if it is null."""
    return F.array(F.concat_ws("=", F.lit(name), value))


def bucketized_feature(name: str, value: Column, thresholds: Sequence[int]) -> Column:
    """Encode a value as one feature for its bucket: the highest threshold it reaches, or 0."""
    lower_bounds = (
        F.when(value >= threshold, threshold) for threshold in (0, *thresholds)
    )
    return categorical_feature(f"{name} from", F.greatest(*lower_bounds))


def threshold_features(name: str, value: Column, thresholds: Sequence[int]) -> Column:
    """Emit one feature per threshold reached, so a linear model can fit nonlinear effects."""
    reached = F.filter(F.lit(list(thresholds)), lambda threshold: value >= threshold)
    features = F.transform(
        reached, lambda threshold: F.concat_ws(">=", F.lit(name), threshold)
    )
    return F.when(value.isNull(), F.array(F.lit(name))).otherwise(features)


def train_and_score(
    df: DataFrame, model_path: str, feature_cols: Sequence[str] = ("traits",)
) -> DataFrame:
    """Train on rows whose `split` is 'train' and add class probabilities to all rows as `chances`.

    `df` must have a `target` of 0 or 1 and feature arrays in `feature_cols`. Each column is hashed
    separately, so free text in one can't collide with the features of another. If the training set
    has fewer than two classes, no model is fitted and all rows get the smoothed class priors.
    """
    train_df = materialize(
        df.filter("split = 'train' AND target IS NOT NULL")
        .groupBy(*feature_cols, "target")
        .count()
        .sortWithinPartitions(*feature_cols, "target")
    )
    class_counts = dict(train_df.groupBy("target").sum("count").collect())
    if len(class_counts) < 2:
        total = sum(class_counts.values()) + 2
        priors = [(class_counts.get(target, 0) + 1) / total for target in (0, 1)]
        return df.withColumn("chances", F.lit(priors))

    hashers = [
        HashingTF(
            inputCol=name,
            outputCol=f"{name}_slots",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        )
        for name in feature_cols
    ]
    assembler = VectorAssembler(
        inputCols=[f"{name}_slots" for name in feature_cols], outputCol="features"
    )
    # Use a fixed prior on the weights, so regularization weakens as the training set grows.
    classifier = LogisticRegression(
        labelCol="target",
        weightCol="count",
        regParam=1 / sum(class_counts.values()),
        standardization=False,
        maxIter=40,
    )
    model = Pipeline(stages=[*hashers, assembler, classifier]).fit(train_df)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability")).alias("chances")
    )


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with `n_rows` and `auc`, binning the scores (0 to 1) to four decimals."""
    bins = df.groupBy(F.floor(F.col(score_col) * _NUM_SCORE_BINS).alias("step")).agg(
        F.count_if(label_col).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    # There is only one row per bin, so this unpartitioned window stays small.
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    return bins.withColumn("wins", positives * negatives_below).agg(
        F.coalesce(F.sum(positives + negatives), F.lit(0))
        .cast("bigint")
        .alias("n_rows"),
        F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias("auc"),
    )


def report_quality_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Write a model's single row of evaluation metrics to `quality` and log it."""
    log.info(
        "Quality of %s: %s",
        output_dir,
        publish(metrics, output_dir, "quality").first().asDict(),
    )
