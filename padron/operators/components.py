"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
round rehashes the nodes and maps every node to the one with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of topology, so even a long
chain takes a logarithmic number of rounds, each on less data than the one before.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.joins import skew_join
from padron.storage import materialize

# At or below this many edges, a single-task union-find is faster than scheduling another round.
FINISHING_EDGES = 200_000


def connected_components(
    edges: DataFrame, finishing_edges: int | None = None
) -> DataFrame:
    """Label each `node` of the (`left`, `right`) edges with its `component`'s representative node.

    Nodes that are linked only to themselves or to null are excluded.
    """
    finishing_edges = FINISHING_EDGES if finishing_edges is None else finishing_edges
    edges = _normalize_edges(edges)
    rounds = []
    while edges.count() > finishing_edges:
        leaders = materialize(_choose_leaders(edges, seed=len(rounds)))
        edges = _normalize_edges(
            _relabel_endpoint(
                materialize(_relabel_endpoint(edges, leaders, "left")), leaders, "right"
            )
        )
        rounds.append(leaders)

    labels = _label_with_union_find(edges)
    for leaders in reversed(rounds):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = materialize(
            skew_join(leaders, leader_labels, ["leader"], spread_by=["node"]).select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return materialize(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def with_hash_rank(end: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), end).alias("rank"), F.col(end).alias("node")
        )

    min_endpoint = F.least(with_hash_rank("left"), with_hash_rank("right"))
    return (
        edges.select(
            F.explode(F.array("left", "right")).alias("node"),
            min_endpoint.alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("leader"))
    )


def _relabel_endpoint(edges: DataFrame, leaders: DataFrame, end: str) -> DataFrame:
    joined = skew_join(
        edges, leaders.withColumnRenamed("node", end), [end], "inner", edges.columns
    )
    return joined.drop(end).withColumnRenamed("leader", end)


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The caller must check that `edges` fits in one task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        node_type = None
        for batch in batches:
            node_type = batch.schema.field("left").type
            for left, right in zip(
                batch["left"].to_pylist(), batch["right"].to_pylist()
            ):
                low, high = sorted((find_root(left), find_root(right)))
                parents[high] = low
        if parents:
            nodes = list(parents)
            columns = [
                pa.array(nodes, node_type),
                pa.array(map(find_root, nodes), node_type),
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    schema = edges.select(
        F.col("left").alias("node"), F.col("right").alias("component")
    ).schema
    return edges.coalesce(1).mapInArrow(label_partition, schema)
