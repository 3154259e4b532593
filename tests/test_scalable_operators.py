"""Verify that the scalable operators return the same results as naive implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, permutations, product
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from padron.operators import similarity
from padron.operators.affinity import pair_classes, find_similar_audiences
from padron.operators.components import connected_components
from padron.operators.groups import collect_bounded_sets, top_k
from padron.operators.intervals import merge_intervals
from padron.operators.joins import dimension_join, skew_join
from padron.operators.metrics import Median, aggregate_metrics
from padron.operators.running import as_of_join
from padron.operators.similarity import (
    SMALL_BLOCK_SIZE,
    fuzzy_match,
    find_similar_rows,
    find_similar_texts,
)
from padron.session import changed_settings
from tests import brute_force
from tests.support import assert_same_rows, make_df, get_executed_plan

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
START = datetime(2024, 9, 5)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(90_000).select(F.col("id").alias("row_id"), key.alias("key"))


@pytest.fixture(params=[1_000, 1])
def listed_keys(request, monkeypatch):
    """Run once with hot keys inlined in the query plan and once with too many keys to inline."""
    monkeypatch.setattr("padron.operators.joins._MOST_LISTED_KEYS", request.param)


@pytest.mark.usefixtures("listed_keys")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, skewed, how):
    right_df = make_df(spark, "key label", [(0, "a"), (0, "b"), (4, "c"), (None, "d")])
    right_df = right_df.withColumn("key", F.col("key").cast("int"))
    checksum_exprs = [F.count("*"), F.bit_xor(F.xxhash64("*"))]
    expected_df = skewed.join(right_df, ["key"], how)
    with changed_settings(spark, NO_BROADCAST):
        salted_df = skew_join(skewed, right_df, ["key"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert_same_rows(salted_df.agg(*checksum_exprs), expected_df.agg(*checksum_exprs))


@pytest.mark.usefixtures("listed_keys")
def test_skew_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    key_counts_df = skewed.groupBy("key").count()
    with changed_settings(spark, NO_BROADCAST):
        by_partition = skew_join(skewed, key_counts_df, ["key"]).groupBy(
            F.spark_partition_id()
        )
        max_partition_size = max(
            n for _, n, _ in by_partition.agg(F.count("*"), F.max("count")).collect()
        )
    assert max_partition_size < 90_000 / 4


def test_dimension_join_broadcasts_only_below_size_threshold(spark, skewed):
    dimension_df = make_df(spark, "key label", [(0, "x" * 100)])
    with changed_settings(spark, NO_BROADCAST):
        broadcast_df = dimension_join(skewed, dimension_df, ["key"], "inner")
        shuffled_df = dimension_join(
            skewed, dimension_df, ["key"], "inner", broadcast_bytes=100
        )
        assert "Broadcast" in get_executed_plan(
            broadcast_df
        ) and "Broadcast" not in get_executed_plan(shuffled_df)
        assert broadcast_df.count() == shuffled_df.count() == 30_000


def test_top_k_applies_group_limit_before_shuffle(skewed):
    top_df = top_k(
        skewed.filter("key = 0 OR key = 1"), [F.desc("row_id")], 2, per=["key"]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert_same_rows(top_df, [(89_997, 0, 1), (89_994, 0, 2), (1, 1, 1)])


def test_collect_bounded_sets_returns_null_for_oversized_groups(spark):
    rows = [("few", 2), ("few", 1), ("few", 1), ("few", None), ("none", None)]
    rows += [("many", n) for n in (None, 1, 2, 3)]
    groups_df = collect_bounded_sets(
        make_df(spark, "key n", rows), ["key"], "n", most=2
    )
    assert_same_rows(groups_df, [("few", [1, 2]), ("none", []), ("many", None)])


def test_medians_are_exact(spark):
    rng = Random(1)
    population = [0, 1, 1, -1, 10**15, -(10**9), *range(10**6, 10**6 + 5)]
    groups = {
        key: rng.choices(population, k=rng.randrange(1, 12))
        for key in [None, *range(60)]
    }
    rows = [(key, n) for key, values in groups.items() for n in [*values, None]] + [
        (99, None)
    ]
    df = make_df(spark, "key n", rows)
    metrics = {"middle": Median("n"), "filled": F.count("n")}
    expected = [
        (key, float(median(values)), len(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        aggregate_metrics(df, ["key"], metrics), [*expected, (99, None, 0)]
    )
    values = [n for _, n in rows if n is not None]
    expected_overall = [(float(median(values)), len(values))]
    assert_same_rows(aggregate_metrics(df, [], metrics), expected_overall)


@pytest.mark.parametrize("within", [None, timedelta(hours=12)])
def test_as_of_join_finds_latest_event(spark, within):
    rng = Random(2)

    def make_random_rows(n):
        timestamps = [None, *(START + timedelta(hours=6 * step) for step in range(40))]
        return [
            (rng.choice([None, *"aaabc"]), rng.choice(timestamps), i) for i in range(n)
        ]

    def find_latest_event(key, time):
        candidates = [
            (t, n)
            for k, t, n in events
            if key and time and t and k == key and t <= time
        ]
        return max(
            (e for e in candidates if not within or time - e[0] <= within), default=None
        )

    rows = make_random_rows(150)
    events = make_random_rows(50)
    left_df = make_df(spark, "key time row_id", rows)
    right_df = make_df(spark, "key time n", events)
    assert_same_rows(
        as_of_join(left_df, right_df, ["key"], "time", "event", within),
        [
            (key, time, row_id, find_latest_event(key, time))
            for key, time, row_id in rows
        ],
    )


def test_intervals_merge_across_any_number_of_days(spark):
    rng = Random(3)
    intervals = [
        (rng.randrange(8), rng.randrange(60), rng.choice([1, 1, 2, 9]))
        for _ in range(99)
    ]
    expected = []
    for key, start, length in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            expected[-1][2:] = max(expected[-1][2], start + length), expected[-1][3] + 1
        else:
            expected.append([key, start, start + length, 1])

    def to_timestamp(step):
        return START + timedelta(hours=6 * step)

    intervals_df = make_df(
        spark,
        "key start end",
        [(k, to_timestamp(s), to_timestamp(s + n)) for k, s, n in intervals],
    )
    assert_same_rows(
        merge_intervals(intervals_df, ["key"]),
        [(k, to_timestamp(s), to_timestamp(e), n) for k, s, e, n in expected],
    )


@pytest.mark.parametrize("finishing_edges", [0, 100, 10_000])
def test_connected_components_match_brute_force_on_chains_stars_and_cycles(
    spark, finishing_edges
):
    nodes = [f"n{i}" for i in Random(4).sample(range(1000), 300)]
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[61], leaf) for leaf in nodes[62:150]),
    ]
    edges += [*permutations(nodes[150:155], 2), *zip(nodes[160::2], nodes[161::2])]
    edges_df = make_df(
        spark, "left right", [*edges, ("alone", "alone"), ("alone", None)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df, finishing_edges).collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        brute_force.components(edges).values()
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def random_texts(seed, n):
    """Generate (id, block, text) rows of varying text length in one large and a few small blocks."""
    rng = Random(seed)
    blocks = [*["crowd"] * 12, "a", "b", None]
    return [
        (row_id, rng.choice(blocks), "".join(rng.choices("aañ🌻", k=rng.randrange(13))))
        for row_id in range(n)
    ]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_find_similar_texts_matches_brute_force(spark, limit):
    left, right = random_texts(5, 120), random_texts(6, 120)
    assert (
        len({text for _, block, text in right if block == "crowd"}) > SMALL_BLOCK_SIZE
    )
    pairs = {
        (block, a, b, brute_force.edit_distance(a, b))
        for (_, block, a), (_, other_block, b) in product(left, right)
        if block and block == other_block
    }
    left, right = (make_df(spark, "id block text", rows) for rows in (left, right))
    result_df = find_similar_texts(left, right, ["block"], "text", limit)
    assert_same_rows(result_df, [pair for pair in pairs if pair[3] <= limit])


@pytest.mark.parametrize(
    ("many", "limit"), [(1_000, 2), *((SMALL_BLOCK_SIZE, k) for k in (1, 2, 3))]
)
def test_only_very_large_blocks_shuffle_segments(spark, monkeypatch, many, limit):
    monkeypatch.setattr(similarity, "MANY_TEXTS", many)
    rows = random_texts(8, 160)
    pairs = {
        (block, a, b, brute_force.edit_distance(a, b))
        for (_, block, a), (_, other_block, b) in product(rows, rows)
        if block and block == other_block
    }
    df = make_df(spark, "id block text", rows)
    result_df = find_similar_texts(df, df, ["block"], "text", limit)
    assert ("signature" in get_executed_plan(result_df)) == (many == SMALL_BLOCK_SIZE)
    assert_same_rows(result_df, [pair for pair in pairs if pair[3] <= limit])


def test_find_similar_rows_returns_each_pair_once(spark):
    rows = random_texts(7, 150)
    pairs = [
        (a[0], b[0], brute_force.edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] and a[1] == b[1]
    ]
    result_df = find_similar_rows(
        make_df(spark, "id block text", rows), "id", ["block"], "text", 2
    )
    assert_same_rows(
        result_df.select("left.id", "right.id", "distance"),
        [p for p in pairs if p[2] <= 2],
    )


def test_fuzzy_match_counts_distinct_keys_and_leaves_ties_unresolved(spark):
    reference_rows = [
        (1, "anna"),
        (1, "anya"),
        (2, "luis"),
        (3, "luis"),
        (4, "luisa"),
        (None, "rosa"),
    ]
    query_df = make_df(spark, "name", [("ana",), ("luiz",), ("luisa",), ("rosa",)])
    assert_same_rows(
        fuzzy_match(
            query_df, make_df(spark, "id name", reference_rows), [], "name", "id", 2
        ),
        [("ana", 1, 1, 1), ("luiz", 1, 2, None), ("luisa", 0, 1, 4)],
    )


@pytest.mark.parametrize("few_items", [1, 4])
def test_find_similar_audiences_is_exact_with_skewed_basket_sizes(spark, few_items):
    rng = Random(8)
    baskets = [rng.sample(range(40), n) for n in (40, 38, 30, 6, *[1, 2, 3, 4] * 12)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in item_counts:
        candidates = [
            (-n / (item_counts[a] + item_counts[b] - n), b, n)
            for (a, b), n in pair_counts.items()
            if a == item
        ]
        top_matches = sorted(entry for entry in candidates if entry[2] >= 2)[:3]
        expected += [
            (item, rank, b, n, -score)
            for rank, (score, b, n) in enumerate(top_matches, 1)
        ]
    rows = [(item, person) for person, basket in enumerate(baskets) for item in basket]
    assert_same_rows(
        find_similar_audiences(make_df(spark, "item person", rows), 3, 2, few_items),
        expected,
    )


def test_pair_classes_distributes_hot_key_pairs_across_partitions(spark):
    members_df = spark.range(400).select(
        F.lit("sala").alias("person"), F.col("id").alias("class")
    )
    pairs_df = pair_classes(members_df, per_tile=50)
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        pairs_df.distinct().count() == sum(partition_sizes) == 400**2
        and max(partition_sizes) < 400**2 / 3
    )
