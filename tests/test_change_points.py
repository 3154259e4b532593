"""Test change point detection. The series with injected shifts are synthetic."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from padron.operators.change_points import find_optimal_starts, estimate_penalty
from padron.plans.engagement.shifts import activity_change_points
from tests.support import assert_result_schema, assert_same_rows, query, write_tables


def exhaustive_change_points(levels: np.ndarray, penalty: float) -> list[int]:
    n = len(levels)
    segmentations = [
        [0, *change_points]
        for count in range(n)
        for change_points in combinations(range(1, n), count)
    ]
    costs = [
        sum(
            segment.var() * len(segment) + penalty
            for segment in np.split(levels, starts[1:])
        )
        for starts in segmentations
    ]
    return next(
        starts
        for starts, cost in zip(segmentations, costs)
        if cost <= min(costs) + 1e-9
    )


def unpruned_change_points(counts: list[int]) -> list[int]:
    levels, n = np.sqrt(counts), len(counts)
    penalty = math.log(n) * max(
        0.5, sum((a - b) ** 2 for a, b in pairwise(levels)) / max(n - 1, 1)
    )
    costs, segmentations = np.zeros(n + 1), {n: []}
    for start in reversed(range(n)):
        suffix = levels[start:]
        total_costs = np.cumsum(suffix**2) - np.cumsum(suffix) ** 2 / np.arange(
            1, len(suffix) + 1
        )
        total_costs += costs[start + 1 :] + penalty
        costs[start] = total_costs.min()
        tied = [
            segmentations[end]
            for end in start + 1 + np.flatnonzero(total_costs <= costs[start] + 1e-9)
        ]
        segmentations[start] = [start, *min(tied, key=len)]
    return segmentations[0]


def test_segmentation_matches_exhaustive_search_including_ties():
    rng = Random(1)
    for _ in range(250):
        levels = np.sqrt(rng.choices([0, 0, 1, 1, 4, 9, 30], k=rng.randint(1, 8)))
        for penalty in (estimate_penalty(levels), 0.5, 1.0):
            assert find_optimal_starts(levels, penalty) == exhaustive_change_points(
                levels, penalty
            )


def test_detects_injected_shifts_in_noise_and_none_in_stationary_series():
    rng = np.random.default_rng(1)
    stationary, shifted = (
        np.sqrt(rng.poisson(np.repeat(means, [400, 250, 350])))
        for means in ([50] * 3, [50, 120, 20])
    )
    assert find_optimal_starts(stationary, 2 * estimate_penalty(stationary)) == [0]
    assert find_optimal_starts(shifted, 2 * estimate_penalty(shifted)) == [0, 400, 650]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_job_matches_unpruned_search(spark, request, folder):
    folder = request.getfixturevalue(folder)
    series = defaultdict(Counter)
    expected = []
    columns = "source, home_region, date_trunc('week', event_time)::DATE"
    for source, region, week in query(
        folder, f"SELECT {columns} FROM placed_activities"
    ):
        series[source, region][week] += 1
        series[source, "ALL"][week] += 1
    for (source, region), counts_by_week in series.items():
        first_week, last_week = min(series[source, "ALL"]), max(series[source, "ALL"])
        weeks = [
            first_week + timedelta(days)
            for days in range(0, (last_week - first_week).days + 1, 7)
        ]
        counts = [counts_by_week[week] for week in weeks]
        for start, end in pairwise([*unpruned_change_points(counts), len(weeks)]):
            length = end - start
            total = sum(counts[start:end])
            expected.append(
                (source, region, weeks[start], length, total, total / length)
            )
    segments_df = activity_change_points(spark, folder)
    assert_result_schema("activity_change_points", segments_df)
    assert_same_rows(segments_df, expected)


def test_locates_chat_volume_shift_and_treats_single_week_as_one_segment(
    spark, tmp_path
):
    monday = date(2025, 1, 6)
    chats = [
        {"fecha_conversacion": str(monday + timedelta(weeks=week))}
        for week in range(20)
        for _ in range((30 if week >= 12 else 4) + week % 2)
    ]
    data_dir = write_tables(tmp_path, minga=chats, zoom=[{"hora_entrada": "12/1/2025"}])
    assert_same_rows(
        activity_change_points(spark, data_dir)
        .filter("region = 'ALL'")
        .drop("region", "n_events"),
        [
            ("minga", monday, 12, 4.5),
            ("minga", date(2025, 3, 31), 8, 30.5),
            ("zoom", monday, 1, 1),
        ],
    )
