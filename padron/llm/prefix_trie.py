"""Build a trie of shared conversation prefixes and measure the savings from prefix caching.

Conversations are split into blocks of a fixed number of turns and grouped by the 128-bit digest of
the prefix through each block. A block whose first turn differs from those of all its siblings
becomes a single trie *edge*. Blocks are only split into one edge per turn when siblings share a
first turn and diverge within the block.

Every step is an aggregation or a salted join, with no iteration over trie levels. Subtree totals
are aggregated from each node's member conversations. A conversation *owns* the nodes where it has
the smallest `conv_id`. These form a suffix of its path, and every earlier turn is a cache hit.

Turns are rows of `conv_id`, `turn`, `role` and `text`. They are ordered by `turn` (nulls first),
then by role and text, and duplicate rows count as separate turns. A null role or text is treated as
empty, and texts are never truncated. Rows with a null `conv_id` are dropped and other columns are
ignored. Empty input produces no nodes, not even a root.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.tasks import store, whole_text
from padron.operators.joins import skew_join
from padron.operators.running import accumulate
from padron.workers import Batches, map_batches

# Digests are two longs. A prefix digest is the XOR of its turn digests, which include the depth.
_DIGEST_FIELDS = ("high", "low")
# Even a single conversation is sorted in chunks of this many turn numbers or blocks.
_OUTPUT_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class PrefixTrie:
    """The trie `nodes`, the terminal node of each conversation, and the numbered `turns`.

    Each node has a digest (`node`), its smallest member `conv_id`, `depth`, `parent_conv_id`,
    `n_convs` and `n_children`. `n_leaves` and `saved_bytes` are subtree totals, where each node
    saves the byte length of its last turn's text times `n_convs - 1`. `endings` maps each
    `conv_id` to its terminal `node`.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame

    def with_texts(self) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn (null for the root)."""
        return self.nodes.join(self.turns, ["conv_id", "depth"], "left")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids ending there.

        Ids are concatenated in bounded chunks across the cluster, and each node's chunks are hashed
        incrementally, so memory use stays low however many duplicates a conversation has.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        id_chunks = (
            self.endings.groupBy("node", F.shiftright("conv_id", 12).alias("piece"))
            .agg(joined_ids.cast("binary").alias("ids"))
            .repartition("node")
            .sortWithinPartitions("node", "piece")
        )
        digests = map_batches(
            id_chunks, _hash_pieces, "node binary, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": empty_digest}
        )


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, turns_per_block: int = 4
) -> PrefixTrie:
    """Build the prefix trie of `turns`. `conversations` can add `conv_id`s that have no turns."""
    numbered_turns = number_turns(turns)
    conv_ids = turns.select(F.col("conv_id").cast("long"))
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(F.col("conv_id").cast("long")))
    blocks = store(
        _build_turn_blocks(
            numbered_turns, conv_ids.dropna().distinct(), turns_per_block
        )
    )

    last_depth = F.col("depth") + F.size("turns") - 1
    is_leaf = F.col("length") == F.col("n_convs") * last_depth
    owner_stats = (
        find_edges(blocks, length=F.col("length"))
        .groupBy("conv_id")
        .agg(
            F.min("bytes_before").alias("shared_bytes"),
            F.count_if(is_leaf).alias("n_leaves"),
        )
    )
    edges = find_edges(
        blocks.join(store(owner_stats), "conv_id", "left"),
        shared_bytes=F.coalesce("shared_bytes", "all_bytes"),
        n_leaves=F.zeroifnull("n_leaves"),
    )
    last_blocks = blocks.filter(last_depth == F.col("length"))
    endings = last_blocks.select(
        "conv_id", _digest_to_bytes(F.col("node")).alias("node")
    )
    return PrefixTrie(_expand_edges_to_nodes(store(edges)), endings, numbered_turns)


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, `role`, `text` and one-based `depth` in its conversation."""
    turn_struct = F.struct(
        "turn", whole_text("role").alias("role"), whole_text().alias("text")
    )
    valid_turns = turns.select(
        F.col("conv_id").cast("long"),
        turn_struct.alias("said"),
        F.lit(1).alias("depth"),
    ).filter("conv_id IS NOT NULL")
    chunk_id = F.floor(F.col("said.turn") / _OUTPUT_BATCH_SIZE)
    return accumulate(
        valid_turns, ["conv_id"], "said", chunk_id, F.sum, ["depth"]
    ).select("conv_id", F.col("running_depth").alias("depth"), "said.role", "said.text")


def find_edges(blocks: DataFrame, **measures: Column) -> DataFrame:
    """Return the trie edges: runs of `turns` from `parent` to `node` with the same conversations.

    Each edge has `n_convs`, the sum of each measure over its conversations, the smallest
    `conv_id`, and that conversation's measures in the `first` struct.
    """
    sum_columns = ["n_convs", *measures]

    def aggregate_by_node(paths: DataFrame) -> DataFrame:
        constant_columns = ("parent", "depth", "bytes_before", "turns")
        return paths.groupBy("node").agg(
            *(F.first(name).alias(name) for name in constant_columns),
            F.min("first").alias("first"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )

    with_measures = blocks.withColumns({**measures, "n_convs": F.lit(1)})
    distinct_blocks = store(
        aggregate_by_node(
            with_measures.withColumn("first", F.struct("conv_id", *measures))
        ).withColumn(
            "opening", _extend_prefix_digest(F.col("parent"), F.slice("turns", 1, 1))
        )
    )
    branching_prefixes = (
        distinct_blocks.groupBy("opening")
        .agg((F.count("*") > 1).alias("diverges"))
        .filter("diverges")
    )
    flagged_blocks = skew_join(
        distinct_blocks, branching_prefixes, ["opening"], "left", ["node"]
    )
    turn_edges = aggregate_by_node(_explode_turns(flagged_blocks.filter("diverges")))
    block_edges = flagged_blocks.filter("diverges IS NULL").select(*turn_edges.columns)
    return block_edges.union(turn_edges).withColumn("conv_id", F.col("first.conv_id"))


def _build_turn_blocks(
    numbered_turns: DataFrame, conv_ids: DataFrame, turns_per_block: int
) -> DataFrame:
    """Group turns into blocks, whose `turns` start at `depth` and lead from `parent` to `node`.

    Every conversation starts with a block containing only the root. Each block also has its prefix
    size (`bytes_before`) and its conversation's turn count (`length`) and size (`all_bytes`).
    """
    roots = conv_ids.withColumns(
        {"depth": F.lit(0), "role": F.lit(""), "text": F.lit("")}
    )
    serialized_turn = F.concat_ws(":", "depth", F.octet_length("role"), "role", "text")
    digest_halves = [
        F.conv(F.substring("digest", 16 * i + 1, 16), 16, -10).cast("long").alias(name)
        for i, name in enumerate(_DIGEST_FIELDS)
    ]
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("depth", *_DIGEST_FIELDS, "bytes"))
    )

    def aggregate_column(name: str) -> Column:
        return {"bytes": F.sum, "length": F.max}.get(name, F.bit_xor)(name)

    agg_columns = [*_DIGEST_FIELDS, "bytes", "length"]
    blocks = store(
        numbered_turns.unionByName(roots)
        .withColumn("digest", F.sha2(serialized_turn, 256))
        .select(
            "conv_id", "depth", *digest_halves, F.octet_length("text").alias("bytes")
        )
        .withColumn("length", F.col("depth"))
        .groupBy("conv_id", F.ceil(F.col("depth") / turns_per_block).alias("block"))
        .agg(
            F.min("depth").alias("depth"),
            F.transform(sorted_turns, lambda turn: turn.dropFields("depth")).alias(
                "turns"
            ),
            *(aggregate_column(name).alias(name) for name in agg_columns),
        )
    )
    chunk_id = F.floor(F.col("block") / _OUTPUT_BATCH_SIZE)
    return accumulate(
        blocks, ["conv_id"], "block", chunk_id, aggregate_column, agg_columns
    ).select(
        "conv_id",
        "depth",
        "turns",
        _digest_struct(
            F.expr(f"running_{field} ^ {field}") for field in _DIGEST_FIELDS
        ).alias("parent"),
        _digest_struct(F.col(f"running_{field}") for field in _DIGEST_FIELDS).alias(
            "node"
        ),
        (F.col("running_bytes") - F.col("bytes")).alias("bytes_before"),
        F.col("total_length").alias("length"),
        F.col("total_bytes").alias("all_bytes"),
    )


def _explode_turns(paths: DataFrame) -> DataFrame:
    """Explode paths into single-turn paths, each with a zero-based `step` and an `is_last` flag."""
    step = F.col("step")
    preceding_turns = F.slice("turns", 1, step)
    bytes_before = F.aggregate(
        preceding_turns["bytes"], F.col("bytes_before"), lambda acc, x: acc + x
    )
    return (
        paths.select("*", F.posexplode("turns").alias("step", "turn"))
        .withColumns(
            {
                "is_last": step == F.size("turns") - 1,
                "parent": _extend_prefix_digest(F.col("parent"), preceding_turns),
                "depth": F.col("depth") + step,
                "bytes_before": bytes_before,
                "turns": F.array("turn"),
            }
        )
        .withColumn("node", _extend_prefix_digest(F.col("parent"), F.col("turns")))
    )


def _expand_edges_to_nodes(edges: DataFrame) -> DataFrame:
    """Join each edge to its parent's owner and its child count, then explode it into nodes."""
    parent_owners = edges.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("owner_above")
    )
    child_counts = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("edges_below")
    )
    joined_edges = skew_join(edges, parent_owners, ["parent"], "left", ["node"]).join(
        child_counts, "node", "left"
    )
    # Every conversation except the owner saves the bytes from here to the end of its shared prefix.
    non_owner_shared_bytes = F.col("shared_bytes") - F.col("first.shared_bytes")
    parent_conv_id = F.when(F.col("step") == 0, F.col("owner_above")).otherwise(
        F.col("conv_id")
    )
    return _explode_turns(joined_edges).select(
        _digest_to_bytes(F.col("node")).alias("node"),
        "conv_id",
        "depth",
        parent_conv_id.alias("parent_conv_id"),
        "n_convs",
        F.when(F.col("is_last"), F.zeroifnull("edges_below"))
        .otherwise(1)
        .alias("n_children"),
        "n_leaves",
        (non_owner_shared_bytes - (F.col("n_convs") - 1) * F.col("bytes_before")).alias(
            "saved_bytes"
        ),
    )


def _extend_prefix_digest(prefix: Column, turns: Column) -> Column:
    """Return the digest of `prefix` extended by `turns`."""
    return _digest_struct(
        F.aggregate(turns[field], prefix[field], lambda acc, x: acc.bitwiseXOR(x))
        for field in _DIGEST_FIELDS
    )


def _digest_struct(halves: Iterable[Column]) -> Column:
    return F.struct(*(half.alias(name) for half, name in zip(halves, _DIGEST_FIELDS)))


def _digest_to_bytes(digest: Column) -> Column:
    return F.unhex(
        F.concat(*(F.lpad(F.hex(digest[field]), 16, "0") for field in _DIGEST_FIELDS))
    )


def _hash_pieces(batches: Batches) -> Batches:
    def iter_digests():
        chunks = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, lambda chunk: chunk[0]):
            digest = hashlib.sha256(next(node_chunks)[1])
            for _, ids in node_chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    node_digests = iter_digests()
    while rows := list(islice(node_digests, _OUTPUT_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*rows)), names=["node", "ends_sha256"])
