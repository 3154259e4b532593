"""Cluster near-duplicates by transitively linking texts that share an Order MinHash bucket and align.

Enumerating all pairs in a bucket is quadratic, which is infeasible for a text with a million
variants. Edges are instead found in two steps that together miss no connection within any bucket:

1. Align every text with the best-connected text in each of its buckets, the *pivot*. This takes
   linear time and resolves most clusters. The texts assigned to a pivot form its *pivot group*.
2. Compare a group's *unmatched* members, those outside the pivot's cluster, with all its members
   using compact bitmap sketches, in tiles of bounded size. Words are fetched only for pairs that
   pass the bitmap filter: each pair once, the most likely first, and the rest only while their
   clusters remain separate. Groups with many unmatched members, such as pages from one template,
   are first regrouped by rare shingles, which keeps near-duplicates together and splits the rest.

A cluster is identified by its smallest `doc_id`, whose row is kept; null ids sort last. Identical
texts always share a cluster. Texts without words match only identical texts, and texts shorter than
a shingle match only those with the same words. In scripts without spaces, each character counts as
a word.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.exact_dedup import deduplicate_by_key
from padron.llm.order_minhash import OrderMinHash
from padron.llm.tasks import store, make_text_udf, whole_text
from padron.llm.words import hash_shingles, word_codes
from padron.operators.components import connected_components
from padron.operators.joins import dimension_join, skew_join
from padron.workers import Batches, map_batches

# Approximate number of words per tile side. Each text counts as at least 1/1024 of a block.
BLOCK_WORDS = 2**20
_TEXTS_PER_BLOCK = 1_024
# Initial number of candidates aligned per text in each tile, and its growth factor per round.
_FIRST_PARTNERS, _MORE_PARTNERS = 8, 16
_TEXT_BATCH_SIZE = 256
_COUNT_SKETCH_CELLS = 2**18


def find_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, its cluster's `class_id` and `class_size` in rows, and `kept`.

    Exact duplicates of the representative row are all marked as kept.
    """
    return _with_duplicate_classes(docs, method, block_words).select(
        "doc_id",
        F.coalesce("winner.doc_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("winner").isNull() | _is_representative()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return exactly one row per near-duplicate cluster, with all its columns."""
    clustered = _with_duplicate_classes(docs, method, block_words)
    singletons = clustered.filter("winner IS NULL")
    representatives = deduplicate_by_key(
        clustered.filter(_is_representative()), "text_key"
    )
    return singletons.unionByName(representatives).select("document.*")


def _with_duplicate_classes(
    docs: DataFrame, method: OrderMinHash, block_words: int
) -> DataFrame:
    """Add each `document`'s cluster representative (`winner`) and size; both null for singletons."""
    keyed_docs = docs.select(
        "doc_id",
        whole_text().alias("text"),
        F.unhex(F.left(F.sha2(whole_text(), 256), F.lit(32))).alias("text_key"),
        F.struct("*").alias("document"),
    )
    texts = _distinct_texts(keyed_docs, method)
    candidates = _find_candidates(keyed_docs, texts)
    members = store(
        texts.join(
            _find_duplicate_components(candidates, method, block_words), "node", "left"
        )
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "text_key",
            "doc_id",
            "copies",
            F.coalesce("component", "node").alias("component"),
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_key"
    )
    representatives = members.groupBy("component").agg(
        F.min(sort_key).alias("winner"), F.sum("copies").alias("class_size")
    )
    clusters = _salted_join(members, representatives, "component", "text_key")
    clusters = clusters.select("text_key", "winner", "class_size")
    return _salted_join(keyed_docs.drop("text"), clusters, "text_key", "doc_id", "left")


def _is_representative() -> Column:
    same_text = F.col("text_key") == F.col("winner.text_key")
    return same_text & F.col("doc_id").eqNullSafe(F.col("winner.doc_id"))


def _distinct_texts(keyed_docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return one `node` per distinct text, with its `buckets`, `copies` and minimum `doc_id`."""
    sketch_udf = make_text_udf(keyed_docs.sparkSession, method.sketch, "array<long>")
    return store(
        keyed_docs.select(
            "doc_id", "text_key", sketch_udf(F.col("text")).alias("buckets")
        )
        .groupBy("text_key", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidates(keyed_docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts that share `buckets`, with their `words` and pivot priority (`claim`)."""
    entries = texts.select("node", "text_key", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    candidate_nodes = (
        _salted_join(entries, shared_buckets, "bucket", "node")
        .groupBy("node", "text_key")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.struct(F.sum("count").alias("reach"), "text_key").alias("claim"),
        )
    )
    word_codes_udf = make_text_udf(keyed_docs.sparkSession, word_codes, "array<int>")
    candidate_docs = _salted_join(
        keyed_docs.drop("document"), candidate_nodes, "text_key", "doc_id"
    )
    return store(
        deduplicate_by_key(candidate_docs, "node").select(
            "node", "buckets", "claim", word_codes_udf(F.col("text")).alias("words")
        )
    )


def _find_duplicate_components(
    candidates: DataFrame, method: OrderMinHash, block_words: int
) -> DataFrame:
    """Return the connected `component` of each `node` that has a near-duplicate."""
    words = candidates.select("node", "words")
    entries = candidates.select("node", "claim", F.explode("buckets").alias("bucket"))
    pivot_groups = store(
        _assign_bucket_pivots(entries.withColumn("leads", F.lit(True))).filter(
            "node != pivot"
        )
    )
    sketches = map_batches(
        words,
        partial(_sketch_batches, method=method),
        "node long, length long, outline binary",
    )
    weight = F.greatest(F.col("length") / block_words, F.lit(1 / _TEXTS_PER_BLOCK))
    node_components = _with_components(
        sketches.withColumn("weight", F.least(weight, F.lit(1))),
        _aligned(pivot_groups, words, method),
    )
    members = store(_assign_blocks(pivot_groups, node_components))
    large_group_members = members.filter("active_blocks > 1")
    if not large_group_members.isEmpty():
        rare_shingles = _rare_shingles(
            words.join(large_group_members, "node", "left_semi"), method
        )
        regrouped = store(
            _assign_blocks(store(_assign_bucket_pivots(rare_shingles)), node_components)
        )
        members = members.filter("active_blocks = 1").unionByName(regrouped)

    most = _FIRST_PARTNERS
    checked_pairs = pivot_groups.limit(0)
    while True:
        pairs = store(
            _generate_candidate_pairs(
                members.join(node_components, "node"), method, most
            )
        )
        edges = node_components.select(
            F.col("node").alias("left"), F.col("component").alias("right")
        )
        has_more = pairs.agg(F.bool_or("has_more")).first()[0]
        if has_more is not None:
            new_pairs = pairs.join(checked_pairs, ["node", "pivot"], "left_anti")
            edges = edges.union(_aligned(new_pairs, words, method))
        if not has_more:
            return connected_components(edges)
        node_components = _with_components(node_components, edges)
        most = most * _MORE_PARTNERS
        checked_pairs = pairs


def _aligned(pairs: DataFrame, words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the (`node`, `pivot`) pairs verified as near-duplicates, as `left` and `right`."""
    with_node_words = pairs.select("node", "pivot").join(words, "node")
    with_pivot_words = _join_pivots(with_node_words, words.toDF("pivot", "pivot_words"))
    return map_batches(
        with_pivot_words,
        partial(_align_with_pivots, method=method),
        "left long, right long",
    )


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected `component` in `edges` and materialize the result."""
    joined = nodes.drop("component").join(connected_components(edges), "node", "left")
    return store(joined.withColumn("component", F.coalesce("component", "node")))


def _assign_bucket_pivots(entries: DataFrame) -> DataFrame:
    """Pair each `node` with the `pivot` (highest `claim`) of every `bucket` it shares.

    Two members of a bucket need to be compared only if at least one has `leads` set.
    """
    pivots = (
        entries.groupBy("bucket")
        .agg(F.max_by("node", "claim").alias("pivot"), F.count("*"), F.bool_or("leads"))
        .toDF("bucket", "pivot", "size", "is_led")
        .filter("size > 1 AND is_led")
    )
    assignments = _salted_join(
        entries.drop("claim"), pivots.select("bucket", "pivot"), "bucket", "node"
    )
    return assignments.groupBy("node", "pivot").agg(F.bool_or("leads").alias("leads"))


def _join_pivots(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Join each member to its pivot's row, using a skew join to spread large groups over tasks."""
    return skew_join(members, pivots, ["pivot"], "inner", ["node"])


def _rare_shingles(words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return roughly the rarest fifth of each `node`'s shingles, one `bucket` per shingle.

    Frequencies are estimated with a fixed-size count sketch, so each task selects shingles without
    a join. A poor estimate only makes a pivot group larger.
    """
    words = store(words)
    tally = np.zeros(_COUNT_SKETCH_CELLS, np.int64)
    partial_counts = map_batches(
        words, partial(_count_shingle_hashes, method=method), "cell long, count long"
    )
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    tally[cells.to_numpy()] = counts.to_numpy()
    select_rarest = partial(_select_rarest_shingles, method=method, tally=tally)
    entries = store(
        map_batches(words, select_rarest, "node long, bucket long, leads boolean")
    )
    return entries.withColumn("claim", F.col("node"))


def _assign_blocks(pivot_groups: DataFrame, node_components: DataFrame) -> DataFrame:
    """Split each pivot group that has unmatched members into `blocks`, active blocks first.

    Every relevant pair includes an unmatched member and a leader (a member with `leads` set).
    Whichever of those two sets has the lower total weight is the *active* one.
    """
    pivot_components = node_components.select(
        F.col("node").alias("pivot"), F.col("component").alias("home")
    )
    node_weights = node_components.select("node", "component", "weight")
    members = store(
        _join_pivots(pivot_groups, pivot_components).join(node_weights, "node")
    )
    is_unmatched = F.col("component") != F.col("home")
    is_leader = F.col("leads")
    unmatched_weight, leader_weight = (
        F.sum(F.col("weight") * flag.cast("int")) for flag in (is_unmatched, is_leader)
    )
    active_weight = F.least(unmatched_weight, leader_weight)
    unresolved_groups = (
        members.groupBy("pivot")
        .agg(
            (leader_weight < unmatched_weight).alias("by_leaders"),
            F.ceil(active_weight).alias("active_blocks"),
            F.greatest(F.ceil(F.sum("weight") - active_weight), F.lit(1)).alias(
                "other_blocks"
            ),
            F.count("*").alias("size"),
        )
        .filter("active_blocks > 0 AND size > 1")
    )
    active_blocks = F.col("active_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    is_active = F.when(F.col("by_leaders"), is_leader).otherwise(is_unmatched)
    block = F.when(is_active, F.pmod(node_hash, active_blocks)).otherwise(
        active_blocks + F.pmod(node_hash, other_blocks)
    )
    return _salted_join(members, unresolved_groups, "pivot", "node").select(
        "pivot",
        "node",
        active_blocks,
        (active_blocks + other_blocks).alias("blocks"),
        block.alias("block"),
    )


def _generate_candidate_pairs(
    members: DataFrame, method: OrderMinHash, most: int
) -> DataFrame:
    """Return distinct pairs to align, comparing each active block with every block in its group."""
    block = F.col("block")
    active_blocks = F.col("active_blocks")
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(block < active_blocks, F.col("blocks")).otherwise(active_blocks) - 1,
    )
    pair_type = pa.struct(
        {"left": pa.int64(), "right": pa.int64(), "has_more": pa.bool_()}
    )

    def compare_blocks(key: tuple, tile: pa.Table) -> pa.Table:
        blocks = (
            tile.filter(tile["block"].to_numpy() == block_id.as_py())
            for block_id in key[1:]
        )
        candidate_pairs = pa.array(list(method.hopeful_pairs(*blocks, most)), pair_type)
        return pa.table(candidate_pairs.flatten(), names=pair_type.names)

    return (
        members.withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select(
            "pivot", "low", "high", "block", "node", "component", "length", "outline"
        )
        .groupBy("pivot", "low", "high")
        .applyInArrow(compare_blocks, "left long, right long, has_more boolean")
        .groupBy(
            F.least("left", "right").alias("node"),
            F.greatest("left", "right").alias("pivot"),
        )
        .agg(F.bool_or("has_more").alias("has_more"))
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per `key` to `df`, which may be arbitrarily skewed."""
    return dimension_join(df, store(lookup_df), [key], how, [spread_by])


def _align_with_pivots(batches: Batches, method: OrderMinHash) -> Batches:
    def to_shingle_sequences(words: pa.ListArray) -> list[np.ndarray]:
        hashes, offsets = hash_shingles(words, method.shingle_words)
        return np.split(hashes, offsets[1:-1])

    for pairs in _split_batches(batches):
        is_near_duplicate = map(
            method.are_near,
            to_shingle_sequences(pairs["words"]),
            to_shingle_sequences(pairs["pivot_words"]),
        )
        yield pa.record_batch({"left": pairs["node"], "right": pairs["pivot"]}).filter(
            list(is_near_duplicate)
        )


def _sketch_batches(batches: Batches, method: OrderMinHash) -> Batches:
    for texts in _split_batches(batches):
        yield pa.record_batch({"node": texts["node"], **method.outline(texts["words"])})


def _count_shingle_hashes(batches: Batches, method: OrderMinHash) -> Batches:
    """Count a task's shingles per hash cell and yield the cells with a count above one."""
    counts = np.zeros(_COUNT_SKETCH_CELLS, np.int64)
    for texts in _split_batches(batches):
        counts += method.tally_shingles(texts["words"], _COUNT_SKETCH_CELLS)
    yield pa.record_batch(
        {"cell": np.flatnonzero(counts > 1), "count": counts[counts > 1]}
    )


def _select_rarest_shingles(
    batches: Batches, method: OrderMinHash, tally: np.ndarray
) -> Batches:
    for texts in _split_batches(batches):
        rare_shingles = method.rarest_shingles(texts["words"], tally)
        nodes = texts["node"].take(rare_shingles.value_parent_indices())
        yield pa.record_batch(
            [nodes, *rare_shingles.flatten().flatten()], ["node", "bucket", "leads"]
        )


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            yield batch[start : start + _TEXT_BATCH_SIZE]
