"""Exact top-k item similarity by the Jaccard index of item audiences.

Counting co-occurrences requires pairing each person's items, which is quadratic for someone who
appears in nearly every audience, such as a shared address. Pairs are therefore generated only for
low-degree people. For the rest, items are grouped into equivalence classes by their exact set of
high-degree people. All items in a class have the same high-degree overlap with any given item, so
those with the smallest audiences are the most similar, and only those few can reach the top k
without additional overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.operators.groups import collect_bounded_sets, top_k, with_group_totals
from padron.operators.joins import skew_join
from padron.storage import materialize

LOW_DEGREE_THRESHOLD = 64
# Approximate number of a person's classes on each side of a self-join tile, handled by one task.
CLASSES_PER_TILE = 1_000


def find_similar_audiences(
    memberships: DataFrame,
    k: int,
    min_shared: int = 1,
    degree_threshold: int = LOW_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return the `k` most similar `other` items per `item`, given distinct (`item`, `person`) rows.

    `similarity` is the Jaccard index: the number of `shared` people divided by the number in either
    audience. Pairs sharing fewer than `min_shared` people are dropped. Ties are broken by ascending
    `other`.
    """
    memberships = materialize(memberships)
    baskets = materialize(
        collect_bounded_sets(memberships, ["person"], "item", degree_threshold)
    )
    hot_keys = baskets.filter("values IS NULL")
    high_degree = materialize(
        skew_join(memberships, hot_keys, ["person"], "left_semi", ["item"])
    )
    items = materialize(_describe_items(memberships, high_degree))

    # Keep k + 1 candidates per class because one may be the item itself.
    candidates = top_k(
        items.filter("class IS NOT NULL"), ["size", "item"], k + 1, per=["class"]
    )
    class_overlap = _count_class_overlap(high_degree, candidates.filter("position = 1"))
    pairs_from_classes = (
        items.join(class_overlap.filter(F.col("shared_wide") >= min_shared), "class")
        .join(_as_other(candidates), "other_class")
        .select("item", "other", F.lit(0).alias("shared"))
    )
    pairs_from_baskets = baskets.withColumn("item", F.explode("values")).select(
        "item", F.explode("values").alias("other"), F.lit(1).alias("shared")
    )
    shared = F.col("shared")
    scored = (
        pairs_from_baskets.unionByName(pairs_from_classes)
        .filter("item != other")
        .groupBy("item", "other")
        .agg(F.sum(shared).alias("shared"))
        .join(items, "item")
        .join(_as_other(items), "other")
        .join(class_overlap, ["class", "other_class"], "left")
        .withColumn("shared", shared + F.coalesce("shared_wide", F.lit(0)))
        .filter(shared >= min_shared)
        .withColumn(
            "similarity", shared / (F.col("size") + F.col("other_size") - shared)
        )
    )
    return top_k(scored, [F.desc("similarity"), "other"], k, per=["item"]).select(
        "item", "position", "other", "shared", "similarity"
    )


def pair_classes(members: DataFrame, per_tile: int = CLASSES_PER_TILE) -> DataFrame:
    """Return all (`class`, `other_class`) pairs per `person`, tiling the self-join across tasks."""
    banded = with_group_totals(
        members, ["person"], ["class"], bands=F.ceil(F.count("*") / per_tile)
    )
    band = F.pmod(F.xxhash64("class"), F.col("bands"))
    all_bands = F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    tiled = banded.select("person", "class", band, all_bands)
    tile_keys = ["person", "row", "column"]
    # An explicit partition count stops AQE from coalescing tiles because their input is small.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = tiled.toDF("person", "class", "row", "column").repartition(
        n_partitions, *tile_keys
    )
    right = tiled.toDF("person", "other_class", "column", "row").repartition(
        n_partitions, *tile_keys
    )
    return left.join(right, tile_keys).select("person", "class", "other_class")


def _describe_items(memberships: DataFrame, high_degree: DataFrame) -> DataFrame:
    """Compute each item's audience `size` and `class`, a 128-bit hash of its high-degree people."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "person")) for seed in (1, 2)]
    classes = high_degree.groupBy("item").agg(F.array(*hashes).alias("class"))
    return (
        memberships.groupBy("item")
        .agg(F.count("*").alias("size"))
        .join(classes, "item", "left")
    )


def _count_class_overlap(
    high_degree: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Count the high-degree people shared by each pair of classes, omitting pairs with none."""
    members = high_degree.join(representatives, "item").select("person", "class")
    pairs = pair_classes(members).groupBy("class", "other_class")
    return materialize(pairs.agg(F.count("*").alias("shared_wide")))


def _as_other(items: DataFrame) -> DataFrame:
    return items.select("item", "size", "class").toDF(
        "other", "other_size", "other_class"
    )
