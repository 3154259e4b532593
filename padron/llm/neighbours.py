"""Approximate nearest neighbour search by Euclidean distance over a `VectorIndex`.

A query first scans its nearest inverted lists to establish a search radius. It then probes its
remaining lists, where partial-distance tests prune most candidates early. Lists and queries are
cogrouped in tiles of bounded size, so neither a skewed list nor a large query set ends up in one
task. Tiles hold only rotated vectors; the originals are fetched to rerank the final shortlist.

A query is compared only with vectors of the same dimension, since distance is otherwise undefined.
Rows with the same id are separate candidates, but are deduplicated to one query using their minimum
vector. Other columns are ignored regardless of name. The result is empty if there are no queries or
no candidates.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.dimension_scan import (
    split_column_blocks,
    scan_nearest,
    squared_distances,
    add_rounding_tolerance,
)
from padron.llm.sampling import bounded_sample
from padron.llm.tasks import store
from padron.llm.vector_index import (
    TILE_VALUES,
    VectorIndex,
    group_by_dimension,
    to_matrix,
    cogroup_tiles,
    filter_valid_vectors,
    with_nearest_cells,
)
from padron.operators.groups import top_k
from padron.operators.joins import dimension_join, skew_join
from padron.workers import Batches, map_batches

_INITIAL_PROBE_LISTS = 2
_NUM_TUNING_QUERIES = 256
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "key": pa.int64(), "distance": pa.float64()}
)


class Probes(NamedTuple):
    """The number of nearest `cells` to probe per query, and of nearest `lists` within them."""

    cells: int
    lists: int


EXHAUSTIVE_PROBES = Probes(2**31 - 1, 2**31 - 1)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    probes: Probes | None = None,
    margin: float = 2.1,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id`, `score`.

    The score is the distance between the original vectors, and ties go to the smaller id. A query
    never matches its own id, and returns fewer than `k` rows only if no more exist. More `probes`
    than `tune_probes` suggests, or a wider pruning `margin`, improve recall at the cost of speed.
    """
    probes = probes or tune_probes(index, k)
    id_counts = index.originals.groupBy("vec_id").count()
    distinct_queries = (
        filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .join(id_counts, "vec_id", "left")
        .select("vec_id", "vector", F.zeroifnull("count") + k)
        .toDF("query_id", "vector", "wanted")
    )
    # Cells and lists are never empty, so probing `wanted` of them yields at least that many vectors.
    n_cells, n_lists = (F.greatest("wanted", F.lit(count)) for count in probes)
    prepared_queries = store(
        with_nearest_cells(distinct_queries, index.quantizers, n_cells)
    )
    ranked_lists = index.rank_lists(prepared_queries).join(
        prepared_queries.select("query_id", "wanted"), "query_id"
    )
    probe_lists = store(ranked_lists.filter(F.col("position") <= n_lists))
    is_initial_probe = F.col("position") <= _INITIAL_PROBE_LISTS

    def scan_lists(list_filter: Column, query_df: DataFrame) -> DataFrame:
        query_df = query_df.select("query_id", "rotated", "radius")
        query_list_pairs = probe_lists.filter(list_filter).join(query_df, "query_id")
        scan_tile = _make_tile_scanner(margin)
        schema = "query_id long, key long, distance double"
        return cogroup_tiles(
            query_list_pairs,
            index.rows,
            "list",
            scan_tile,
            schema,
            index.sizes,
            tile_values,
        )

    initial_hits = store(
        _select_top_hits(
            scan_lists(
                is_initial_probe, prepared_queries.withColumn("radius", F.lit(math.inf))
            ),
            prepared_queries,
        )
    )
    radii = initial_hits.groupBy("query_id").agg(F.min("radius").alias("radius"))
    remaining_hits = scan_lists(
        ~is_initial_probe,
        prepared_queries.join(radii, "query_id", "left").fillna({"radius": math.inf}),
    )
    shortlist = store(
        _select_top_hits(
            initial_hits.drop("radius").unionByName(remaining_hits), prepared_queries
        )
    )
    return _rerank_by_exact_distance(shortlist, prepared_queries, index.originals, k)


def tune_probes(index: VectorIndex, k: int = 10, recall: float = 0.97) -> Probes:
    """Return the fewest probes that reach the target `recall` on 256 sampled indexed vectors.

    The true neighbours come from one full scan of the index, so the result fits its real density.
    """
    trials = bounded_sample(index.originals, _NUM_TUNING_QUERIES, ["vec_id", "key"])
    trials = trials.select(F.col("key").alias("query_id"), "vector").dropDuplicates(
        ["query_id"]
    )
    trials = store(
        with_nearest_cells(
            trials.coalesce(1), index.quantizers, F.lit(EXHAUSTIVE_PROBES.cells)
        )
    )
    find_nearest = partial(
        _nearest_lists, trials=trials.select("query_id", "rotated").toArrow(), k=k
    )
    hits = map_batches(
        index.rows, find_nearest, "query_id long, list long, distance double"
    )
    neighbours = top_k(hits, ["distance", "list"], k, per=["query_id"]).drop("position")
    probe_ranks = neighbours.join(
        index.rank_lists(trials), ["query_id", "list"]
    ).toArrow()
    if not len(probe_ranks):
        return EXHAUSTIVE_PROBES
    # Allocate a third of the allowed misses to cell selection and the rest to list selection.
    quantiles = {"cell_position": (2 + recall) / 3, "position": (1 + 2 * recall) / 3}
    return Probes(
        *(
            int(np.quantile(probe_ranks[n], q, method="higher"))
            for n, q in quantiles.items()
        )
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Return the recall of `results`, using an exhaustive search as ground truth."""
    exact = search(index, queries, k, EXHAUSTIVE_PROBES, margin=math.inf)
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    recall_df = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return next((value for value in recall_df.first() if value is not None), 1.0)


def _select_top_hits(hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep the hits that may rank in each query's top `wanted`, adding the cutoff as `radius`."""
    query_window = Window.partitionBy("query_id")
    is_cutoff = F.row_number().over(query_window.orderBy("distance")) == F.col("wanted")
    norm = _l2_norm(F.col("rotated").cast("array<double>")).alias("norm")
    return (
        hits.join(queries.select("query_id", "wanted", norm), "query_id")
        .withColumn("radius", F.when(is_cutoff, F.col("distance")).otherwise(math.inf))
        .withColumn("radius", F.min("radius").over(query_window))
        .filter(
            F.col("distance") <= add_rounding_tolerance(F.col("radius"), F.col("norm"))
        )
        .select(*_HITS_SCHEMA.names, "radius")
    )


def _rerank_by_exact_distance(
    shortlist: DataFrame, queries: DataFrame, originals: DataFrame, k: int
) -> DataFrame:
    """Rerank the shortlist by exact distance. Only a vector's `k` + 1 lowest ids can qualify."""
    keys = store(shortlist.select("key").distinct())
    candidates = dimension_join(originals, keys, ["key"], "left_semi", ["vec_id"])
    capped_candidates = top_k(
        candidates, ["vec_id"], k + 1, per=["key", "vector"]
    ).drop("position")
    differences = F.zip_with("vector", "asked", lambda x, y: x.cast("double") - y)
    pairs = shortlist.select("query_id", "key").distinct()
    scored = (
        skew_join(pairs, capped_candidates, ["key"], "inner", ["query_id"])
        .join(queries.select("query_id", F.col("vector").alias("asked")), "query_id")
        .filter(
            (F.col("vec_id") != F.col("query_id"))
            & (F.size("vector") == F.size("asked"))
        )
        .withColumn("score", _l2_norm(differences))
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
        )
    )
    return top_k(scored, ["score", "vec_id"], k, per=["query_id"]).select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda total, value: total + value * value)
    )


def _make_tile_scanner(margin: float):
    def scan_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return _HITS_SCHEMA.empty_table()
        query_blocks, candidate_blocks = (
            split_column_blocks(to_matrix(table["rotated"]))
            for table in (queries, candidates)
        )
        radii, hit_limits = (queries[name].to_numpy() for name in ("radius", "wanted"))
        hits = scan_nearest(query_blocks, radii, hit_limits, candidate_blocks, margin)
        id_columns = queries["query_id"].take(hits.queries), candidates["key"].take(
            hits.candidates
        )
        return pa.table([*id_columns, hits.distances], schema=_HITS_SCHEMA)

    return scan_tile


def _nearest_lists(batches: Batches, trials: pa.Table, k: int) -> Batches:
    """Yield the `list` and `distance` of each tuning query's `k` nearest other vectors per batch."""
    queries_by_dim = dict(group_by_dimension(trials, "rotated"))
    for batch in batches:
        for dim, rows in group_by_dimension(batch, "rotated"):
            if dim not in queries_by_dim:
                continue
            query_ids = queries_by_dim[dim]["query_id"].to_numpy()
            keys = rows["key"].to_numpy()
            distances = squared_distances(
                *(to_matrix(table["rotated"]) for table in (queries_by_dim[dim], rows))
            )
            nearest = distances.argpartition(min(k, len(rows) - 1), axis=1)[:, : k + 1]
            query_idx, neighbour_idx = np.nonzero(keys[nearest] != query_ids[:, None])
            row_idx = nearest[query_idx, neighbour_idx]
            columns = [
                query_ids[query_idx],
                rows["list"].take(row_idx),
                distances[query_idx, row_idx],
            ]
            yield pa.record_batch(columns, names=["query_id", "list", "distance"])
