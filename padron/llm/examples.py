"""Build training examples, weighted so a heavily duplicated toxic text doesn't bias all its words.

Identical texts with the same label are deduplicated. Texts that share a MinHash value form a
cluster (`family`) of candidate near-duplicates. Each is compared with the *pivot*, the cluster's
shortest text with the same label. It is a confirmed near-duplicate if most of its shingles occur in
the pivot, ignoring those in the other label's pivot: content shared by both labels is boilerplate,
such as a footer.

Near-duplicates are not dropped. Only the passages shared with the pivot are down-weighted, so all
near-duplicates together contribute about as much as one text. Their remaining words (`own`) keep
full weight.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.arrays import to_list_array
from padron.llm.sampling import bounded_sample
from padron.llm.tasks import store, make_text_udf, whole_text
from padron.llm.words import mix64, hash_shingles, split_words, word_codes

SHINGLE_WORDS = 5

_NUM_HASH_PERMUTATIONS = 4
_CALIBRATION_MODULUS = 5
_TEXTS_PER_TILE = 64
# Weights are multiples of this, so that their sums are exact in any order.
_WEIGHT_PRECISION = 2.0**-20


def build_weighted_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_labels: int
) -> DataFrame:
    """Return `text`, `toxic`, `weight`, `own` and `calibrates` for up to `max_labels` labels.

    `own` is null except for near-duplicates. A fifth of the texts form the calibration split, and
    near-duplicates are assigned to the same split as their pivot.
    """
    doc_labels_df = (
        labels_df.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts_df = store(
        docs_df.select("doc_id", whole_text().alias("text"))
        .join(
            F.broadcast(bounded_sample(doc_labels_df, max_labels, ["doc_id"])), "doc_id"
        )
        .select("text", "toxic")
        .distinct()
        .withColumn(
            "hashes",
            make_text_udf(docs_df.sparkSession, min_hashes, "array<long>")("text"),
        )
    )
    clustered_df = texts_df.join(
        F.broadcast(store(_cluster_similar_texts(texts_df))), "hashes", "left"
    )
    singletons_df = clustered_df.filter("size IS NULL").select(
        "text", "toxic", F.lit(1.0).alias("weight"), F.crc32("text").alias("lot")
    )
    return (
        store(_compute_cluster_weights(clustered_df.filter("size IS NOT NULL")))
        .unionByName(singletons_df, allowMissingColumns=True)
        .withColumn("calibrates", F.col("lot") % _CALIBRATION_MODULUS == 0)
        .drop("lot")
    )


def min_hashes(texts: pa.StringArray) -> pa.ListArray:
    """Return the MinHash signature of each text's shingles, or zeros for a text with no words."""
    hashes, offsets = hash_shingles(word_codes(texts), SHINGLE_WORDS)
    signatures = np.zeros((len(texts), _NUM_HASH_PERMUTATIONS), np.int64)
    has_words = np.diff(offsets) > 0
    for permutation in range(_NUM_HASH_PERMUTATIONS):
        hashes = mix64(hashes)
        signatures[has_words, permutation] = np.minimum.reduceat(
            hashes.view(np.int64), offsets[:-1][has_words]
        )
    return to_list_array(
        signatures.ravel(), np.arange(len(texts) + 1) * _NUM_HASH_PERMUTATIONS
    )


def _cluster_similar_texts(texts_df: DataFrame) -> DataFrame:
    """Cluster signatures (`hashes`) by their most common MinHash value, omitting singletons.

    Each row has the cluster id (`family`), its `size` and its number of toxic texts (`bad`).
    """
    count_aggs = F.count("*").alias("n"), F.count_if("toxic").alias("bad")
    signatures_df = texts_df.groupBy("hashes").agg(*count_aggs)
    candidates_df = signatures_df.withColumn("family", F.explode("hashes"))
    shared_hashes_df = (
        candidates_df.groupBy("family")
        .agg(F.sum("n").alias("reach"))
        .filter("reach > 1")
    )
    assignments_df = store(
        candidates_df.join(F.broadcast(shared_hashes_df), "family")
        .groupBy(*signatures_df.columns)
        .agg(F.max(F.struct("reach", "family"))["family"].alias("family"))
    )
    totals_df = assignments_df.groupBy("family").agg(
        F.sum("n").alias("size"), F.sum("bad").alias("bad")
    )
    return assignments_df.select("hashes", "family").join(
        F.broadcast(totals_df.filter("size > 1")), "family"
    )


def _compute_cluster_weights(members: DataFrame) -> DataFrame:
    """Weight members against their pivots, salting each cluster into tiles of a few dozen texts."""
    n_tiles = F.ceil(F.col("size") / _TEXTS_PER_TILE)
    same_label_count = F.when(F.col("toxic"), F.col("bad")).otherwise(
        F.col("size") - F.col("bad")
    )
    pivots_df = (
        members.groupBy("family", "toxic", "size", same_label_count.alias("alike"))
        .agg(F.min(F.struct(F.length("text"), "text"))["text"].alias("text"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    )
    salted_df = members.select(
        "family", F.pmod(F.hash("text"), n_tiles).alias("tile"), "text", "toxic"
    )
    cogrouped = salted_df.groupBy("family", "tile").cogroup(
        store(pivots_df).groupBy("family", "tile")
    )
    schema = "text string, toxic boolean, weight double, own string, lot long"
    return cogrouped.applyInArrow(_compute_tile_weights, schema)


def _compute_tile_weights(members: pa.Table, pivots: pa.Table) -> pa.Table:
    pivot_by_label = {pivot["toxic"]: pivot for pivot in pivots.to_pylist()}
    pivot_shingles = {
        toxic: set(_shingle_text(pivot["text"])[1])
        for toxic, pivot in pivot_by_label.items()
    }
    results = []
    for text, toxic in zip(members["text"].to_pylist(), members["toxic"].to_pylist()):
        (words, shingles), pivot = _shingle_text(text), pivot_by_label[toxic]
        content_shingles = set(shingles) - pivot_shingles.get(not toxic, set())
        if text == pivot["text"] or 2 * len(
            content_shingles & pivot_shingles[toxic]
        ) <= len(content_shingles):
            results.append((1.0, None, zlib.crc32(text.encode())))
            continue
        overlaps = np.convolve(
            [shingle in pivot_shingles[toxic] for shingle in shingles],
            np.ones(SHINGLE_WORDS),
        )
        residual_text = " ".join(
            word for word, overlap in zip(words, overlaps) if not overlap
        )
        weight = round(1 / pivot["alike"] / _WEIGHT_PRECISION) * _WEIGHT_PRECISION
        results.append((weight, residual_text, zlib.crc32(pivot["text"].encode())))
    weights, residual_texts, split_hashes = zip(*results)
    columns = {
        "weight": weights,
        "own": pa.array(residual_texts, pa.string()),
        "lot": split_hashes,
    }
    return pa.table({"text": members["text"], "toxic": members["toxic"], **columns})


def _shingle_text(text: str) -> tuple[list[str], list[tuple]]:
    words = (
        split_words(pa.array([text])).flatten().to_numpy(zero_copy_only=False).tolist()
    )
    return words, list(zip(*(words[offset:] for offset in range(SHINGLE_WORDS))))
