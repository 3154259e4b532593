"""A multiclass classifier whose model is a table of rules.

Each rule predicts the most frequent label among the examples matching a condition of up to two
features. Each row is scored by its highest-confidence matching rule. Training is a count
aggregation and scoring is an equi-join, so neither labels nor features need to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.joins import dimension_join
from padron.storage import materialize

# Added to each rule, spread evenly across labels, to lower the confidence of low-support rules.
_SMOOTHING_PSEUDOCOUNT = 4


def fit_rules(examples: DataFrame) -> DataFrame:
    """Fit rules (`condition`, `suggested` label, `confidence`) from `traits` and `label`."""
    example_counts = materialize(examples.groupBy("traits", "label").count())
    n_labels = example_counts.select("label").distinct().count()
    most_frequent = F.max(F.struct("count", "label"))
    smoothed_count = most_frequent["count"] + _SMOOTHING_PSEUDOCOUNT / max(n_labels, 1)
    return (
        example_counts.withColumn("condition", F.explode(_candidate_conditions()))
        .groupBy("condition", "label")
        .agg(F.sum("count").alias("count"))
        .groupBy("condition")
        .agg(
            most_frequent["label"].alias("suggested"),
            (smoothed_count / (F.sum("count") + _SMOOTHING_PSEUDOCOUNT)).alias(
                "confidence"
            ),
        )
    )


def apply_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `suggested` and `confidence` to rows with `row_id` and `traits`; null if no rule matches."""
    conditions = (
        df.select("traits")
        .distinct()
        .withColumn("condition", F.explode(_candidate_conditions()))
    )
    predictions = (
        dimension_join(conditions, rules, ["condition"], "inner", spread_by=["traits"])
        .groupBy("traits")
        .agg(F.max(F.struct("confidence", "suggested")).alias("surest"))
        .select("traits", "surest.suggested", "surest.confidence")
    )
    return dimension_join(df, materialize(predictions), ["traits"])


def _candidate_conditions() -> Column:
    """Return an array of the empty condition, each single feature, and each pair of features."""
    features = F.array_prepend("traits", F.lit(None).cast("string"))

    def pair_with_subsequent(feature: Column, index: Column) -> Column:
        subsequent = F.slice(features, index + 2, F.size(features))
        return F.transform(subsequent, lambda other: F.concat_ws("\n", feature, other))

    return F.array_prepend(F.flatten(F.transform(features, pair_with_subsequent)), "")
