"""Unsupervised truth discovery: resolve conflicting claims by estimating channel reliability.

A claim is a `channel`'s single `value` for an item. A value's *confidence* is the total reliability
of the channels that claim it, divided by that of all the item's channels. A channel's *reliability*
is the smoothed mean confidence of its claims on items that other channels also claim. The two are
updated alternately for a fixed number of iterations (Yin, Han and Yu, "Truth discovery with
multiple conflicting information providers on the web", KDD 2007).

An item has at most one row per channel. The estimate depends only on which channels agree, not on
the values themselves, so it runs on item counts per *agreement pattern* (`line_up`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.operators.joins import BROADCAST_BYTES, dimension_join, measured_bytes
from padron.storage import materialize, materialize_all

PRIOR_RELIABILITY = 0.5

_TOLERANCE = 1e-9
_UPDATES_PER_PLAN = 2


def learn_reliability(
    claims: DataFrame,
    item_keys: Sequence[str],
    iterations: int = 20,
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Estimate each `channel`'s `reliability` and count its contested claims (`n_contested`).

    The `fixed` channels, such as a placeholder for "unknown", keep the prior reliability.
    """
    patterns = (
        claims.groupBy(*item_keys, "value")
        .agg(F.sort_array(F.collect_list("channel")).alias("side"))
        .groupBy(*item_keys)
        .agg(F.sort_array(F.collect_list("side")).alias("sides"))
        .filter(F.size(F.flatten("sides")) > 1)
        .groupBy("sides")
        .agg(F.count("*").alias("items"))
        .withColumn("line_up", F.unhex(F.sha2(F.to_json("sides"), 224)))
        .select("line_up", "items", F.posexplode("sides").alias("side", "channels"))
        .select("line_up", "items", "side", F.explode("channels").alias("channel"))
    )
    patterns, channels = materialize_all(patterns, claims.select("channel").distinct())
    reliability = channels.withColumns(
        {"reliability": F.lit(PRIOR_RELIABILITY), "n_contested": F.lit(0)}
    )
    can_broadcast = measured_bytes(reliability) <= BROADCAST_BYTES
    for iteration in range(1, iterations + 1):
        prev_reliability = F.broadcast(reliability) if can_broadcast else reliability
        reliability = _update_reliability(patterns, prev_reliability, fixed)
        if iteration % _UPDATES_PER_PLAN == 0:
            reliability = materialize(reliability)
    all_channels = channels.join(reliability, "channel", "left")
    return all_channels.fillna({"reliability": PRIOR_RELIABILITY, "n_contested": 0})


def resolve_claims(
    claims: DataFrame,
    reliability: DataFrame,
    item_keys: Sequence[str],
    recency_col: str,
) -> DataFrame:
    """Return each item's highest-`confidence` `value`, with its best channel's `reliability`.

    Ties on confidence go to the value whose claim has the greatest `recency_col`.
    """
    item_window = Window.partitionBy(*item_keys)
    confidence = F.col("confidence")
    candidate = F.struct("value", confidence, "reliability")
    return (
        dimension_join(claims, reliability, ["channel"], "inner", item_keys)
        .groupBy(*item_keys, "value")
        .agg(
            F.sum("reliability").alias("weight"),
            *(F.max(name).alias(name) for name in ("reliability", recency_col)),
        )
        .withColumn("confidence", F.col("weight") / F.sum("weight").over(item_window))
        .withColumn(
            "leads", confidence >= F.max(confidence).over(item_window) - _TOLERANCE
        )
        .filter("leads")
        .groupBy(*item_keys)
        .agg(F.max_by(candidate, recency_col).alias("verdict"))
        .select(*item_keys, "verdict.*")
    )


def _update_reliability(
    patterns: DataFrame, reliability: DataFrame, fixed: Sequence[str]
) -> DataFrame:
    """Recompute each channel's reliability with Laplace (add-one) smoothing."""
    pattern_window = Window.partitionBy("line_up").orderBy("side")
    value_weight = F.sum("reliability").over(pattern_window.rangeBetween(0, 0))
    total_weight = F.sum("reliability").over(
        pattern_window.rangeBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    smoothed = (1 + F.sum(F.col("items") * F.col("confidence"))) / (2 + F.sum("items"))
    updated = F.when(F.col("channel").isin(*fixed), PRIOR_RELIABILITY).otherwise(
        smoothed
    )
    return (
        patterns.join(reliability, "channel")
        .withColumn("confidence", value_weight / total_weight)
        .groupBy("channel")
        .agg(updated.alias("reliability"), F.sum("items").alias("n_contested"))
    )
