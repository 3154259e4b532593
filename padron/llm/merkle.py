"""Build a Merkle manifest for a dataset: one root hash, plus an inclusion proof for each row.

H is lower-case hex SHA-256, applied to concatenated hex digests. A row's `leaf` is H of its fields,
each encoded as `-` if null and otherwise as its UTF-8 byte length, `:` and its value. Each source's
leaves are sorted by `doc_id`. Every group of `arity` consecutive nodes (the last may be smaller) is
hashed into a parent until one node remains, which is the source's `subroot`. The subroots, sorted
by source in byte order, are combined into the `root` in the same way.

Each level is self-joined once per sibling offset, using the computed sibling index as the join key.
The first node of each group then emits the parent. Proofs propagate top-down from each node to at
most `arity` children, so no join has a hot key even if one source holds all rows.

Null sources and null ids sort first. Rows with the same id are ordered by leaf, and duplicate rows
each get their own leaf. Texts are hashed in full regardless of length. Columns not listed in
`fields` are ignored, and empty input produces no entries and no root.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.tasks import store
from padron.operators.joins import dimension_join
from padron.operators.reshape import union_all

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_KEY_COLUMNS = ["tree", "index"]
# Upper levels have small, known row counts; this target avoids over-partitioning them.
_NODES_PER_TASK = 10_000


@dataclass(frozen=True)
class Manifest:
    """Materialized Merkle trees: per-source `levels`, and the `crown` levels above the subroots.

    Each level holds the nodes of trees not yet reduced to a single node: `tree`, `index`, `digest`,
    and the sibling digests `before` and `after` the node in its group.
    """

    fields: Sequence[str]
    arity: int
    leaves: DataFrame
    levels: list[DataFrame]
    subroots: DataFrame
    crown: list[DataFrame]
    root: str | None

    def entries(self) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for each row.

        A proof has one step per level, from the leaf up, with the `before` and `after` siblings.
        """
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the `entries` with a `folded_root` recomputed from `docs` and a `verified` flag.

        Each entry is matched by leaf digest, falling back to the row with the same id and the
        smallest leaf. Unmatched entries have a null `folded_root` and fail verification.
        """
        doc_digests = store(
            docs.select(
                _null_safe_id(), F.unhex(leaf_digest(self.fields)).alias("digest")
            )
        )
        distinct_digests = doc_digests.select(
            "digest", F.col("digest").alias("intact")
        ).distinct()
        min_digest_by_id = doc_digests.groupBy("id").agg(
            F.min("digest").alias("namesake")
        )
        joined_leaves = (
            self.leaves.select("*", _null_safe_id())
            .join(store(distinct_digests), "digest", "left")
            .join(store(min_digest_by_id), "id", "left")
            .withColumn("shown", _hex(F.coalesce("intact", "namesake")))
        )
        return (
            self._with_proofs(joined_leaves, "shown")
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("shown"), F.col("proof"))
            )
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
            .drop("shown")
        )

    def _with_proofs(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        empty_proof = F.array().cast("array<struct<before: binary, after: binary>>")
        root_node = self.subroots.filter("index = 0").select(
            *_NODE_KEY_COLUMNS,
            F.lit(len(self.crown)).alias("height"),
            empty_proof.alias("proof"),
        )
        source_roots = self.subroots.join(
            _propagate_to_leaves(root_node, self.crown, self.arity), _NODE_KEY_COLUMNS
        ).select(
            F.col("source").alias("tree"),
            F.lit(0).alias("index"),
            "height",
            F.col("digest").alias("subroot"),
            "proof",
        )
        proof = F.transform(
            "proof",
            lambda step: F.struct(
                *(_hex(step[s]).alias(s) for s in ("before", "after"))
            ),
        )
        return leaves.join(
            _propagate_to_leaves(store(source_roots), self.levels, self.arity),
            _NODE_KEY_COLUMNS,
        ).select(
            "doc_id",
            _hex(F.col("digest")).alias("leaf"),
            _hex(F.col("subroot")).alias("subroot"),
            F.lit(self.root).cast("string").alias("root"),
            proof.alias("proof"),
            *extra_columns,
        )


def build_manifest(
    docs: DataFrame, arity: int = 3, fields: Sequence[str] = FIELDS
) -> Manifest:
    """Hash each row's `fields` into one Merkle tree per `source`, then combine them into a root."""
    if arity < 2:
        raise ValueError(f"A node needs room for at least 2 children, not {arity}")
    # The tree key sorts the same way as the source but is never null.
    tree_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    )
    hashed = docs.select(
        tree_key.alias("tree"), "doc_id", F.unhex(leaf_digest(fields)).alias("digest")
    )
    leaves = _with_tree_index(store(hashed), ["doc_id", "digest"])
    levels, source_roots = _build_tree_levels(leaves, arity)
    source_roots = source_roots.withColumnRenamed("tree", "source").withColumn(
        "tree", F.lit("")
    )
    subroots = _with_tree_index(store(source_roots), ["source"])
    upper_levels, root_node = _build_tree_levels(subroots, arity)
    root = next((row.digest.hex() for row in root_node.collect()), None)
    return Manifest(fields, arity, leaves, levels, subroots, upper_levels, root)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's leaf digest. Length prefixes keep the field encoding unambiguous."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, without the rest of the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the sibling digests `before` and `after` each node, using one self-join per offset."""
    index = F.col("index")
    slot = F.col("index") % arity
    offsets = range(1, arity)
    joined = nodes
    for offset in offsets:
        sibling_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + (slot + offset) % arity
        )
        siblings = nodes.select(
            "tree", index.alias("wanted"), F.col("digest").alias(f"at_{offset}")
        )
        joined = joined.withColumn("wanted", sibling_index).join(
            siblings, ["tree", "wanted"], "left"
        )

    # Offsets that wrap past the end of the group select the preceding siblings, in order.
    def concat_siblings(wraps: bool) -> Column:
        digests = (
            F.when((slot + s >= arity) == wraps, F.col(f"at_{s}")) for s in offsets
        )
        return F.concat(*(F.coalesce(digest, F.lit(b"")) for digest in digests))

    return joined.select(
        *nodes.columns,
        concat_siblings(True).alias("before"),
        concat_siblings(False).alias("after"),
    )


def _with_tree_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each row's `index` within its `tree`, and the tree's row count as `width`.

    Large trees are sorted across range partitions. Only per-partition counts need to be combined.
    """
    sorted_df = store(
        df.repartitionByRange(_tasks_for(df.count()), "tree", *order_by)
        .sortWithinPartitions("tree", *order_by)
        .withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    tree_window = Window.partitionBy("tree")
    preceding_count = F.sum("count").over(tree_window.orderBy("range")) - F.col("count")
    partition_offsets = (
        sorted_df.groupBy("tree", "range")
        .agg(F.count("*").alias("count"), F.min("serial").alias("first"))
        .withColumns(
            {
                "shift": preceding_count - F.col("first"),
                "width": F.sum("count").over(tree_window),
            }
        )
    )
    joined = dimension_join(
        sorted_df, store(partition_offsets), ["tree", "range"], "inner", ["serial"]
    )
    index = (F.col("serial") + F.col("shift")).alias("index")
    return store(joined.select(*df.columns, index, "width"))


def _build_tree_levels(
    leaves: DataFrame, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the levels built from indexed leaves, and each `tree`'s root `digest` and `height`."""
    nodes = leaves.select(*_NODE_KEY_COLUMNS, "width", "digest")
    levels = []
    roots = []
    for size in _level_sizes(leaves, arity):
        roots.append(nodes.filter("width = 1").withColumn("height", F.lit(len(levels))))
        level = store(
            with_siblings(nodes.filter("width > 1"), arity).coalesce(_tasks_for(size))
        )
        levels.append(level)
        nodes = level.filter(F.col("index") % arity == 0).select(
            "tree",
            F.expr(f"index div {arity}").alias("index"),
            F.expr(f"(width + {arity - 1}) div {arity}").alias("width"),
            F.unhex(F.sha2(_hex(F.concat("digest", "after")), 256)).alias("digest"),
        )
    roots.append(nodes.withColumn("height", F.lit(len(levels))))
    return levels, union_all(roots).select("tree", "digest", "height")


def _level_sizes(leaves: DataFrame, arity: int) -> list[int]:
    """Return the number of non-root nodes at each level, across all trees."""
    spans = [arity**level for level in range(math.ceil(math.log(2**48, arity)))]
    sizes = (
        F.expr(f"sum(if(width > {span}, ceil(width / {span}), 0))") for span in spans
    )
    return [size for size in leaves.filter("index = 0").agg(*sizes).first() if size]


def _propagate_to_leaves(
    roots: DataFrame, levels: list[DataFrame], arity: int
) -> DataFrame:
    """Propagate each root's columns to its leaves, prepending a step to `proof` at each level."""

    def get_roots_at(height: int) -> DataFrame:
        return roots.filter(F.col("height") == height).drop("height")

    proofs = get_roots_at(len(levels))
    for height, level in reversed(list(enumerate(levels))):
        children = level.select(
            *_NODE_KEY_COLUMNS,
            F.expr(f"index div {arity}").alias("parent"),
            F.array(F.struct("before", "after")).alias("step"),
        )
        proofs = (
            children.join(
                proofs.withColumnRenamed("index", "parent"), ["tree", "parent"]
            )
            .withColumn("proof", F.concat("step", "proof"))
            .drop("parent", "step")
            .unionByName(get_roots_at(height))
        )
    return proofs


def _tasks_for(num_nodes: int) -> int:
    """Return a task count that grows linearly at first, then with the square root of the size."""
    return max(
        min(math.ceil(num_nodes / _NODES_PER_TASK), math.isqrt(num_nodes) // 20), 1
    )


def _null_safe_id() -> Column:
    """Wrap `doc_id` in a struct to make it a null-safe join key."""
    return F.struct("doc_id").alias("id")


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))
