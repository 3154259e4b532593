"""Change point detection: split count series into constant-level segments at minimum penalised cost.

A segment's cost is the sum of squared deviations of its square-rooted counts from their mean; the
square root stabilises the variance across large and small counts. Each segment also incurs a
penalty, so only a sustained shift starts a new one. The optimal segmentation is found with PELT,
dynamic programming that prunes candidates that can no longer be optimal (Killick, Fearnhead and
Eckley, "Optimal detection of changepoints with a linear computational cost", JASA 2012).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.workers import Batches, map_batches

# Mean squared difference between successive square-rooted counts under Poisson noise alone.
_MIN_NOISE = 0.5
_TOLERANCE = 1e-9


def find_periods(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per segment: the series `keys`, `start` step, `length` and `total` count.

    `counts` has one row per non-empty, zero-based `step`, with its `count` and the series length
    `n_steps`. Each series is collected into a single row, so steps should be calendar periods.
    """
    points = F.sort_array(F.collect_list(F.struct("step", "count"))).alias("points")
    series = counts.groupBy(*keys, "n_steps").agg(points)
    keys_ddl = counts.select(*keys).schema.toNullable().toDDL()
    return map_batches(
        series, _segment_batches, f"{keys_ddl}, start long, length long, total long"
    )


def find_optimal_starts(levels: np.ndarray, penalty: float) -> list[int]:
    """Return the optimal segment starts, breaking ties by fewest segments, then earliest starts.

    No segment starts inside a run of equal levels, since the cost is concave in the start position
    there. So the years of empty steps caused by one mistyped date count as a single candidate.
    """
    run_starts = np.flatnonzero(np.diff(levels, prepend=np.inf))
    values = levels[run_starts]
    lengths = np.diff(run_starts, append=len(levels))
    n_runs = len(run_starts)
    # For the suffix starting at each run: minimum cost, segment count and second segment's start.
    cost = np.zeros(n_runs + 1)
    n_segments = np.zeros(n_runs + 1, int)
    next_start = np.zeros(n_runs, int)
    ends = np.array([n_runs])
    for run in reversed(range(n_runs)):
        offsets, weights = values[run : ends[-1]] - values[run], lengths[run : ends[-1]]
        size, total, sum_squares = (
            np.cumsum(weights * offsets**p)[ends - run - 1] for p in range(3)
        )
        candidate_costs = sum_squares - total**2 / size + cost[ends]
        tied = np.flatnonzero(candidate_costs <= candidate_costs.min() + _TOLERANCE)
        best = tied[n_segments[ends[tied]].argmin()]
        next_start[run], cost[run] = ends[best], candidate_costs[best] + penalty
        n_segments[run] = n_segments[ends[best]] + 1
        ends = np.append(run, ends[candidate_costs <= cost[run] + _TOLERANCE])
    starts = [0]
    while next_start[starts[-1]] < n_runs:
        starts.append(next_start[starts[-1]])
    return run_starts[starts].tolist()


def estimate_penalty(levels: np.ndarray) -> float:
    """Return log(series length) times the noise, estimated from successive differences."""
    noise = (np.diff(levels) ** 2).sum() / max(len(levels) - 1, 1)
    return math.log(len(levels)) * max(noise, _MIN_NOISE)


def _segment_batches(batches: Batches) -> Batches:
    for batch in batches:
        segments = [
            (row_index, *segment)
            for row_index, (points, n_steps) in enumerate(
                zip(batch["points"], batch["n_steps"])
            )
            for segment in _segment_series(points.values, n_steps.as_py())
        ]
        row_indices, *segment_columns = map(list, zip(*segments))
        output_batch = batch.drop_columns(["points", "n_steps"]).take(row_indices)
        for name, values in zip(("start", "length", "total"), segment_columns):
            output_batch = output_batch.append_column(
                name, pa.array(values, pa.int64())
            )
        yield output_batch


def _segment_series(points: pa.StructArray, n_steps: int) -> zip:
    counts = np.zeros(n_steps, np.int64)
    counts[points.field("step").to_numpy()] = points.field("count").to_numpy()
    levels = np.sqrt(counts)
    starts = find_optimal_starts(levels, estimate_penalty(levels))
    return zip(starts, np.diff(starts, append=n_steps), np.add.reduceat(counts, starts))
