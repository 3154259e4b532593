import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from padron.llm.dimension_scan import split_column_blocks, prune_candidates
from padron.llm.jobs.corpus import nearest_neighbour_report
from padron.llm.neighbours import EXHAUSTIVE_PROBES, measure_recall, search, tune_probes
from padron.llm.vector_index import build_index, assign_tiles
from tests.support import assert_same_rows, make_df, written_plans


def table(spark, rows: list[tuple]):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "list": "string"}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force(rows: list[tuple], query_stride: int, k: int = 10) -> list[tuple]:
    neighbours = []
    for query_id, query_vector in {
        vec_id: vector for vec_id, vector in rows if vec_id % query_stride == 0
    }.items():
        candidates = [
            row
            for row in rows
            if row[0] != query_id and len(row[1]) == len(query_vector)
        ]
        ranked = sorted(
            (math.dist(query_vector, vector), vec_id) for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def generate_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = 3 * rng.standard_normal((20, dimensions))
    return centroids[np.arange(count) % 20] + rng.standard_normal((count, dimensions))


def test_recall_against_brute_force(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet").to_pydict()
    ground_truth = brute_force(
        list(zip(embeddings["vec_id"], embeddings["embedding"])), 100
    )
    distances = {
        (query_id, vec_id): distance for query_id, _, vec_id, distance in ground_truth
    }
    results = nearest_neighbour_report(spark, large_dir).collect()
    hits = [row for row in results if (row.query_id, row.vec_id) in distances]
    assert len(results) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert all(
        row.score == pytest.approx(distances[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )


def test_small_tiles_and_heavily_duplicated_vector_preserve_recall(spark):
    vectors = generate_clustered_vectors(900, 40)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(table(spark, rows), sample_size=600)
    queries = table(spark, rows[::10])
    sizes = [size for _, size in index.sizes.collect()]
    probes = tune_probes(index)
    assert (
        sum(sizes) == len(np.unique(vectors, axis=0)) and probes.lists < len(sizes) / 2
    )
    exact_df = search(
        index, queries, probes=EXHAUSTIVE_PROBES, margin=math.inf, tile_values=1000
    )
    assert_same_rows(exact_df, brute_force(rows, 10))
    assert measure_recall(index, queries, search(index, queries, probes=probes)) >= 0.9


def test_list_count_exceeds_sample_size_and_lists_replicate_on_demand_without_raw_vectors(
    spark,
):
    rows = list(enumerate(generate_clustered_vectors(3_000, 8).tolist()))
    index = build_index(table(spark, rows), sample_size=64)
    sizes = dict(index.sizes.collect())
    assert len(sizes) > 64
    hot_list, cold_list, *_ = sizes
    probes_df = make_df(
        spark,
        "query_id list",
        [(0, cold_list), *((query_id, hot_list) for query_id in range(250))],
    )
    _, candidates_df = assign_tiles(
        probes_df, index.rows, "list", index.sizes, tile_values=800
    )
    expected = [(hot_list, 3 * sizes[hot_list]), (cold_list, sizes[cold_list])]
    assert_same_rows(candidates_df.groupBy("list").count(), expected)
    with written_plans(spark) as plans:
        search(index, table(spark, rows[:1]), probes=EXHAUSTIVE_PROBES)
    scan_plans = [plan for plan in plans[None] if "scan_tile" in plan]
    assert len(scan_plans) == 2 and not re.search(r"\bvector#", "".join(scan_plans))


def test_distant_candidates_are_pruned_after_first_block():
    vectors = generate_clustered_vectors(400, 64)
    # Later blocks are identical to the query's, so only the first block can prune a candidate.
    blocks = split_column_blocks(
        np.hstack([vectors[:, :16], np.tile(vectors[0, 16:], (400, 1))])
    )
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    radius = np.sort(distances)[10:11]
    candidates = prune_candidates(
        split_column_blocks(vectors[:1]), radius, blocks, 2.1
    ).candidates
    assert (
        set(np.flatnonzero(distances <= radius)) <= set(candidates)
        and len(candidates) < 40
    )


def test_skips_invalid_vectors_and_searches_each_dimensionality_separately(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [0, 1]),
        (2, [0, -1]),
        (3, [1, 0]),
        (4, [1e30, 1]),
    ]
    valid_rows += [(5, [1, 2, 3]), (6, [1, 2, 4]), (7, [9])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    vectors = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
    )
    assert_same_rows(
        search(build_index(vectors, sample_size=2), vectors), brute_force(valid_rows, 1)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert search(build_index(table(spark, rows)), table(spark, rows)).collect() == []
