"""Two-level inverted file (IVF) index over rotated vectors.

Each vector is assigned to a `cell` by the nearest of a few coarse centroids shared by all tasks.
Each cell is clustered into inverted lists (`list`) in its own task, and the list centroids stay in
a DataFrame, so the index has about 2 * sqrt(n) lists for any number of vectors n. Duplicate
vectors are indexed once, under a `key` that joins back to their source rows.

Input tables have `vec_id` and `embedding` columns. A row is dropped if its id is null, or if its
vector is null, zero, or has a null or non-finite component. Each vector dimension gets separate
cells. Other columns are ignored regardless of name, and an empty table produces an empty index.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.arrays import to_list_array, lengths_to_offsets
from padron.llm.dimension_scan import squared_distances
from padron.llm.quantizer import (
    MIN_SAMPLES_PER_CENTROID,
    Quantizer,
    k_means,
    find_nearest_centroids,
)
from padron.llm.sampling import bounded_sample, draw
from padron.llm.tasks import store, get_column_type
from padron.operators.joins import dimension_join
from padron.workers import Batches, map_batches

# Approximate number of vector components on each side of a tile.
TILE_VALUES = 2**20

# Bits per level in packed ids: a cell id is (dimension, index) and a list id is (cell id, index).
_NUMBER_BITS = 20
_MIN_LIST_SIZE = 32
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class VectorIndex:
    """The materialized tables of an index.

    `originals` maps each `vec_id` to its `vector`, `key` and number of `copies`. `rows` maps each
    `key` to its `rotated` vector and `list`. `centres` holds each list's `cell` and `rotated`
    centroid, and `sizes` holds its `size`.
    """

    quantizers: dict[int, Quantizer]
    originals: DataFrame
    rows: DataFrame
    centres: DataFrame
    sizes: DataFrame

    def rank_lists(self, queries: DataFrame) -> DataFrame:
        """Rank the lists in each query's `cells` by centroid distance.

        Returns `query_id`, `list`, the list's rank (`position`) and its cell's (`cell_position`).
        """
        cells = F.posexplode("cells").alias("turn", "cell")
        probes = queries.select("query_id", "rotated", cells)
        schema = "query_id long, turn int, list long, distance double"
        by_distance = Window.partitionBy("query_id").orderBy("distance", "list")
        return cogroup_tiles(
            probes, self.centres, "cell", _compute_list_distances, schema
        ).select(
            "query_id",
            "list",
            F.row_number().over(by_distance).alias("position"),
            (F.col("turn") + 1).alias("cell_position"),
        )


def build_index(vectors: DataFrame, sample_size: int = 20_000) -> VectorIndex:
    """Build an index over all valid vectors.

    Cell centroids are trained on at most `sample_size` vectors, and each list centroid on about 32.
    """
    grouped = (
        filter_valid_vectors(vectors)
        .groupBy("vec_id", "vector")
        .agg(F.count("*").alias("copies"))
    )
    originals = store(grouped.withColumn("key", F.xxhash64("vector")))
    total = originals.count()
    list_size = max(math.sqrt(total) / 2, _MIN_LIST_SIZE)
    sample = (
        bounded_sample(originals, sample_size, ["vec_id", "key"])
        .select("vector")
        .toArrow()
    )
    quantizers = {
        dim: Quantizer.fit(
            to_matrix(group["vector"]), total * len(group) / len(sample) / list_size
        )
        for dim, group in group_by_dimension(sample, "vector")
    }
    distinct = originals.select("key", "vector").distinct()
    assigned = store(
        with_nearest_cells(distinct, quantizers, F.lit(1)).select(
            "key", "rotated", F.col("cells")[0].alias("cell")
        )
    )
    centres = store(_fit_lists(assigned, list_size))
    schema = f"key long, rotated {get_column_type(assigned, 'rotated')}, list long"
    rows = store(cogroup_tiles(assigned, centres, "cell", _assign_lists, schema))
    sizes = store(rows.groupBy("list").agg(F.count("*").alias("size")))
    return VectorIndex(quantizers, originals, rows, centres, sizes)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows. Single precision is preserved to halve storage and shuffle size."""
    vector = F.col("embedding")
    if get_column_type(vectors, "embedding") != "array<float>":
        vector = vector.cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def with_nearest_cells(
    rows: DataFrame, quantizers: dict[int, Quantizer], n_cells: Column
) -> DataFrame:
    """Add the `rotated` form of each `vector` and its `n_cells` nearest `cells`, nearest first."""
    schema = (
        f"{rows.schema.toNullable().toDDL()}, rotated {get_column_type(rows, 'vector')}"
    )
    assign = partial(_assign_cells, quantizers=quantizers)
    return map_batches(
        rows.withColumn("n_cells", n_cells), assign, f"{schema}, cells array<long>"
    )


def cogroup_tiles(
    probes: DataFrame,
    indexed: DataFrame,
    join_key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    sizes: DataFrame | None = None,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Cogroup probe and indexed rows by tile (see `assign_tiles`) and apply `func` to each tile."""
    left, right = assign_tiles(probes, indexed, join_key, sizes, tile_values)
    tile_keys = [join_key, "shard", "group"]
    return (
        left.groupBy(*tile_keys)
        .cogroup(right.groupBy(*tile_keys))
        .applyInArrow(func, schema)
    )


def assign_tiles(
    probes: DataFrame,
    indexed: DataFrame,
    join_key: str,
    sizes: DataFrame | None,
    tile_values: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign probe and indexed rows to tiles, replicating each row for every tile it belongs to.

    Within one `join_key` value (a cell or list), a tile pairs one `group` of probes with one
    `shard` of indexed rows. Indexed rows are sharded only if `sizes` is given. Rows are
    hash-partitioned on their first column. A key without probes has no tiles.
    """
    dim = F.shiftright(join_key, _NUMBER_BITS * (2 if join_key == "list" else 1))
    counts = probes.groupBy(join_key).count()
    counts = (
        counts.withColumn("size", F.lit(1))
        if sizes is None
        else counts.join(sizes, join_key)
    )
    n_groups, n_shards = (
        F.ceil(counts[name] * dim / tile_values) for name in ("count", "size")
    )
    plan = store(
        counts.select(join_key, n_groups.alias("groups"), n_shards.alias("shards"))
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        id_col = rows.columns[0]
        return (
            dimension_join(rows, plan, [join_key], "inner", [id_col])
            .withColumn(salt_col, F.pmod(F.xxhash64(id_col), F.col(f"{salt_col}s")))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .drop("groups", "shards")
        )

    return salt_and_replicate(probes, "group", "shard"), salt_and_replicate(
        indexed, "shard", "group"
    )


def group_by_dimension(rows: pa.Table | pa.RecordBatch, column: str) -> Iterator[tuple]:
    """Yield (dimension, rows) for each distinct vector dimension in `column`."""
    dims = pc.list_value_length(rows[column])
    return (
        (dim, rows.filter(pc.equal(dims, dim))) for dim in dims.unique().to_pylist()
    )


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _assign_cells(batches: Batches, quantizers: dict[int, Quantizer]) -> Batches:
    slices = (
        b[i : i + _BATCH_ROWS] for b in batches for i in range(0, len(b), _BATCH_ROWS)
    )
    for dim, rows in (
        group for rows in slices for group in group_by_dimension(rows, "vector")
    ):
        quantizer = quantizers.get(dim) or Quantizer.blank(dim)
        rotated = quantizer.rotate(to_matrix(rows["vector"]))
        cells = squared_distances(rotated, quantizer.centres).argsort(axis=1)
        mask = np.arange(cells.shape[1]) < rows["n_cells"].to_numpy()[:, None]
        values = pa.array(rotated.ravel(), rows["vector"].type.value_type, safe=False)
        cell_ids = cells[mask] + (dim << _NUMBER_BITS)
        yield (
            rows.drop_columns(["n_cells"])
            .append_column(
                "rotated", to_list_array(values, np.arange(len(rows) + 1) * dim)
            )
            .append_column(
                "cells", to_list_array(cell_ids, lengths_to_offsets(mask.sum(axis=1)))
            )
        )


def _fit_lists(assigned: DataFrame, list_size: float) -> DataFrame:
    fraction = min(2 * MIN_SAMPLES_PER_CENTROID / list_size, 1)
    # Include each cell's minimum-key vector so that small cells are never missing from the sample.
    fallbacks = assigned.groupBy("cell").agg(
        F.min_by("rotated", "key").alias("rotated")
    )

    def fit(sample: pa.Table) -> pa.Table:
        centres = k_means(
            to_matrix(sample["rotated"]), len(sample) / fraction / list_size
        )
        cell_ids = np.full(len(centres), sample["cell"][0].as_py())
        list_ids = (cell_ids << _NUMBER_BITS) + np.arange(len(centres))
        return pa.table({"list": list_ids, "cell": cell_ids, "rotated": list(centres)})

    sampled = (
        assigned.filter(draw("key") < fraction)
        .select("cell", "rotated")
        .union(fallbacks)
    )
    return sampled.groupBy("cell").applyInArrow(
        fit, "list long, cell long, rotated array<double>"
    )


def _assign_lists(rows: pa.Table, centres: pa.Table) -> pa.Table:
    centres = centres.sort_by("list")
    nearest = (
        find_nearest_centroids(
            to_matrix(rows["rotated"]), to_matrix(centres["rotated"])
        )
        if len(rows)
        else []
    )
    list_ids = centres["list"].take(pa.array(nearest, pa.int64()))
    return rows.select(["key", "rotated"]).append_column("list", list_ids)


def _compute_list_distances(queries: pa.Table, centres: pa.Table) -> pa.Table:
    distances = np.zeros((0, len(centres)))
    if len(queries):
        distances = squared_distances(
            to_matrix(queries["rotated"]), to_matrix(centres["rotated"])
        )
    query_idx, centre_idx = np.divmod(np.arange(distances.size), len(centres))
    pairs = queries.select(["query_id", "turn"]).take(query_idx)
    return pairs.append_column("list", centres["list"].take(centre_idx)).append_column(
        "distance", pa.array(distances.ravel())
    )
