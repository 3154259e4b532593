"""Find the bridges of a graph and the node weight on each side, for components of any size.

Each edge gets a random 128-bit label, and each node the XOR of its incident edges' labels. In the
XOR over any set of nodes, internal edges cancel out and only the cut edges remain. So a spanning
tree edge is a bridge if and only if the XOR of the nodes on one side equals its own label
(Pritchard and Thurimella, "Fast computation of small cuts via cycle space sampling", 2011).

For a small component, the spanning tree and subtree aggregates are computed in a single task. A
large one is first shrunk in rounds, each contracting a constant fraction of its nodes into a
neighbour. The rounds are then reversed: a contracted node's side of its contraction edge consists
of that node and the subtrees attached by its other tree edges.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.joins import skew_join
from padron.storage import materialize, materialize_all
from padron.workers import ship_package

# A component with at most this many edges fits comfortably in a single task.
MAX_EDGES_PER_TASK = 100_000

_XOR_LABEL_COLUMNS = ("high", "low")
_AGGREGATE_COLUMNS = ("weight", *_XOR_LABEL_COLUMNS)


@dataclass(frozen=True)
class _Graph:
    """`edges` connect a `left` and a `right` node, and keep their `edge` id through contraction.

    `nodes` hold their weight, their XOR label and the `total` weight of their `component`.
    """

    edges: DataFrame
    nodes: DataFrame

    def within(self, components: DataFrame) -> "_Graph":
        component_ids = components.select("component")
        return _Graph(
            skew_join(self.edges, component_ids, ["component"], "left_semi", ["edge"]),
            skew_join(self.nodes, component_ids, ["component"], "left_semi", ["node"]),
        )


def find_bridges(
    edges: DataFrame,
    weight_fn: Callable[[Column], Column] = lambda node: F.lit(1),
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return the edges whose removal splits a component, with weights `left_side` and `right_side`.

    `edges` must list each node pair once, as `left` and `right`, with its connected `component`.
    Other columns are passed through. `weight_fn` returns a node's integer weight.
    """
    endpoints_json = F.to_json(F.struct("left", "right"))
    edges_with_ids = materialize(
        edges.filter("left != right").withColumn(
            "edge", F.left(F.sha2(endpoints_json, 256), F.lit(32))
        )
    )
    tree = _spanning_tree(
        _Graph(
            edges_with_ids.select("component", "edge", "left", "right"),
            _build_nodes(edges_with_ids, weight_fn),
        ),
        max_edges_per_task,
    )
    bridges = tree.filter(
        F.struct(*_XOR_LABEL_COLUMNS) == F.struct(*_edge_xor_label())
    ).drop(*_XOR_LABEL_COLUMNS)
    return edges_with_ids.join(bridges, "edge").drop("edge")


def _edge_xor_label() -> list[Column]:
    halves = (
        F.conv(F.substring("edge", start, 16), 16, -10).cast("long")
        for start in (1, 17)
    )
    return [half.alias(name) for half, name in zip(halves, _XOR_LABEL_COLUMNS)]


def _weight_and_label_aggregates() -> list[Column]:
    return [
        F.sum("weight").alias("weight"),
        *(F.bit_xor(half).alias(half) for half in _XOR_LABEL_COLUMNS),
    ]


def _build_nodes(edges: DataFrame, weight_fn: Callable[[Column], Column]) -> DataFrame:
    nodes = materialize(
        edges.select(
            "component",
            F.explode(F.array("left", "right")).alias("node"),
            *_edge_xor_label(),
        )
        .groupBy("component", "node")
        .agg(*(F.bit_xor(half).alias(half) for half in _XOR_LABEL_COLUMNS))
        .withColumn("weight", weight_fn(F.col("node")).cast("long"))
    )
    totals = nodes.groupBy("component").agg(F.sum("weight").alias("total"))
    return skew_join(nodes, totals, ["component"], "inner", ["node"])


def _spanning_tree(graph: _Graph, max_edges_per_task: int) -> DataFrame:
    """Return each spanning forest `edge` with `left_side`, `right_side` and its cut's XOR label."""
    rounds, small_trees = [], []
    while True:
        edge_counts = materialize(graph.edges.groupBy("component").count())
        is_small = F.col("count") <= max_edges_per_task
        n_large, n_small_edges = edge_counts.agg(
            F.count_if(~is_small), F.zeroifnull(F.sum(F.when(is_small, F.col("count"))))
        ).first()
        small_components = (
            graph.within(edge_counts.filter(is_small)) if n_large else graph
        )
        n_groups = math.ceil(
            n_small_edges / max(max_edges_per_task, MAX_EDGES_PER_TASK)
        )
        small_trees.append(_solve_in_tasks(small_components, n_groups))
        if not n_large:
            break
        large_components = (
            graph.within(edge_counts.filter(~is_small)) if n_small_edges else graph
        )
        contractions = materialize(
            _choose_contractions(large_components, seed=len(rounds))
        )
        rounds.append((graph.edges, contractions))
        graph = _contract_graph(large_components.edges, contractions)

    tree = small_trees.pop()
    for edges, contractions in reversed(rounds):
        tree = materialize(tree)
        tree = tree.union(_expand_contractions(tree, edges, contractions)).union(
            small_trees.pop()
        )
    return tree


def _choose_contractions(graph: _Graph, seed: int) -> DataFrame:
    """Pick random leaders and add a contraction edge, `way`, to each non-leader adjacent to one."""

    def is_leader(endpoint: str) -> Column:
        return F.xxhash64(F.lit(seed), endpoint) > 0

    leader = F.when(is_leader("left"), F.col("left")).otherwise(F.col("right"))
    follower = F.when(is_leader("left"), F.col("right")).otherwise(F.col("left"))
    contraction = F.struct(
        "edge", leader.alias("leader"), is_leader("right").alias("from_left")
    )
    contractions = (
        graph.edges.filter(is_leader("left") != is_leader("right"))
        .groupBy(follower.alias("node"))
        .agg(F.min(contraction).alias("way"))
    )
    return graph.nodes.join(contractions, "node", "left")


def _contract_graph(edges: DataFrame, contractions: DataFrame) -> _Graph:
    """Apply one round of contractions.

    Parallel edges can be deduplicated because their labels are already XORed into the nodes.
    """
    for endpoint in ("left", "right"):
        leaders = contractions.select(
            F.col("node").alias(endpoint), "way.leader"
        ).dropna()
        joined = skew_join(edges, leaders, [endpoint], "left", ["edge"])
        edges = joined.withColumn(endpoint, F.coalesce("leader", endpoint)).drop(
            "leader"
        )
    edges = (
        edges.filter("left != right")
        .groupBy(F.least("left", "right"), F.greatest("left", "right"))
        .agg(F.min(F.struct("component", "edge", "left", "right")).alias("kept"))
        .select("kept.*")
    )
    node = F.coalesce("way.leader", "node").alias("node")
    return _Graph(
        *materialize_all(
            edges,
            contractions.groupBy("component", "total", node).agg(
                *_weight_and_label_aggregates()
            ),
        )
    )


def _expand_contractions(
    tree: DataFrame, edges: DataFrame, contractions: DataFrame
) -> DataFrame:
    """Return the tree edges contracted in one round, given the contracted graph's spanning tree."""

    def endpoint_weight(endpoint: str, opposite_side: str) -> Column:
        return F.struct(
            F.col(endpoint).alias("node"), F.col(opposite_side).alias("weight")
        )

    endpoints = F.inline(
        F.array(
            endpoint_weight("left", "right_side"), endpoint_weight("right", "left_side")
        )
    )
    side_weights = F.array("weight", F.col("total") - F.col("weight"))
    side_weights = F.when(F.col("way.from_left"), side_weights).otherwise(
        F.reverse(side_weights)
    )
    return (
        tree.join(edges, "edge")
        .select(endpoints, *_XOR_LABEL_COLUMNS)
        .unionByName(contractions.filter("way IS NOT NULL"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *_weight_and_label_aggregates(),
            F.max("way").alias("way"),
            F.max("total").alias("total"),
        )
        .filter("way IS NOT NULL")
        .select(
            "way.edge",
            side_weights[0].alias("left_side"),
            side_weights[1].alias("right_side"),
            *_XOR_LABEL_COLUMNS,
        )
    )


def _solve_in_tasks(graph: _Graph, n_groups: int) -> DataFrame:
    """Hash components into `n_groups` groups and build each group's spanning forest in one task."""
    spark = graph.edges.sparkSession
    schema = "edge string, left_side long, right_side long, high long, low long"
    if not n_groups:
        return spark.createDataFrame([], schema).limit(0)
    ship_package(spark)
    edges, nodes = (
        df.select(
            F.pmod(F.xxhash64("component"), F.lit(n_groups)).alias("group"), *columns
        )
        for df, columns in (
            (graph.edges, ("edge", "left", "right")),
            (graph.nodes, ("node", "total", *_AGGREGATE_COLUMNS)),
        )
    )
    return (
        edges.groupBy("group")
        .cogroup(nodes.groupBy("group"))
        .applyInArrow(_bfs_spanning_forest, schema)
    )


def _bfs_spanning_forest(edges: pa.Table, nodes: pa.Table) -> pa.Table:
    """Build a BFS spanning forest, then aggregate subtree weights and XOR labels bottom-up."""
    node_index = {node: index for index, node in enumerate(nodes["node"].to_pylist())}
    adjacency = defaultdict(list)
    endpoints = zip(edges["left"].to_pylist(), edges["right"].to_pylist())
    for edge, (left, right) in enumerate(endpoints):
        adjacency[node_index[left]].append((node_index[right], edge, False))
        adjacency[node_index[right]].append((node_index[left], edge, True))
    visited, tree_edges = set(), []
    for root in adjacency:
        queue = [] if root in visited else [root]
        visited.add(root)
        for parent in queue:
            for child, edge, is_left in adjacency[parent]:
                if child not in visited:
                    visited.add(child)
                    queue.append(child)
                    tree_edges.append((parent, child, edge, is_left))

    total, weight, high, low = (
        nodes[name].to_pylist() for name in ("total", *_AGGREGATE_COLUMNS)
    )
    edge_ids, records = edges["edge"].to_pylist(), []
    for parent, child, edge, is_left in reversed(tree_edges):
        weight[parent] += weight[child]
        high[parent] ^= high[child]
        low[parent] ^= low[child]
        left_side = weight[child] if is_left else total[child] - weight[child]
        records.append(
            (
                edge_ids[edge],
                left_side,
                total[child] - left_side,
                high[child],
                low[child],
            )
        )
    return pa.table(
        list(zip(*records)),
        names=["edge", "left_side", "right_side", *_XOR_LABEL_COLUMNS],
    )
