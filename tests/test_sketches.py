"""Tests that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from padron.plans.chat.finances import approx_income_quantiles
from padron.plans.publishing.dashboard import approx_reach_rollup
from padron.plans.quality.columns import (
    approx_column_cardinality,
    approx_heavy_addresses,
)
from tests.support import query


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that keys and counts match exactly and distinct counts are within tolerance.

    Each row holds two keys, an exact count and a distinct count.
    """
    estimated, exact = sorted(map(tuple, estimated.collect())), sorted(exact)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_approx_reach_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT s, period, count(*), count(DISTINCT email)
        FROM all_rows, unnest([source, 'ALL']) a(s),
            unnest([strftime(event_time, '%Y-%m'), strftime(event_time, '%Y'), 'ALL']) b(period)
        WHERE email IS NOT NULL AND event_time IS NOT NULL AND NOT waiting GROUP BY ALL"""
    assert_close_counts(approx_reach_rollup(spark, folder), query(folder, exact_sql))


def test_approx_column_cardinality_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT source, column_name, count(value), count(DISTINCT value) FROM cells GROUP BY ALL"""
    assert_close_counts(
        approx_column_cardinality(spark, folder), query(folder, exact_sql)
    )


def test_approx_heavy_addresses_are_within_tolerance(spark, folder):
    heavy_hitters = {
        row[:2]: row[2:] for row in approx_heavy_addresses(spark, folder).collect()
    }
    exact_sql = """
        SELECT source, email, count(*), sum(count(*)) OVER (PARTITION BY source)
        FROM all_rows WHERE email IS NOT NULL GROUP BY source, email"""
    for source, email, n_rows, total in query(folder, exact_sql):
        if (source, email) in heavy_hitters:
            source_rows, estimate = heavy_hitters.pop((source, email))
            assert source_rows == total
            assert n_rows >= 0.005 * total >= abs(estimate - n_rows)
        else:
            assert n_rows < 0.01 * total
    assert not heavy_hitters


def test_approx_income_quantiles_are_within_rank_tolerance(spark, folder):
    exact_sql = """
        SELECT home, measure, list(amount ORDER BY amount) FROM (
            SELECT coalesce(home_region, 'sin_region') AS home, ingresos, ahorro
            FROM current_rows LEFT JOIN people USING (email)
        ) UNPIVOT (amount FOR measure IN (ingresos, ahorro)) GROUP BY ALL"""
    groups = {
        (region, measure): amounts
        for region, measure, amounts in query(folder, exact_sql)
    }
    rows = approx_income_quantiles(spark, folder).collect()
    assert len(rows) == 5 * len(groups)
    for region, measure, percentile, n_values, amount in rows:
        amounts = groups[region, measure]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 1 + n_values / 100
        assert n_values == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_values * percentile / 100 <= max_rank + tolerance
        )
