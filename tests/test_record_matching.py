"""Tests for graph bridges, reviews, weighted name matching and truth discovery on synthetic data."""

import math
from collections import Counter
from datetime import datetime
from itertools import pairwise, product
from random import Random

import pytest

from padron.operators.bridges import find_bridges
from padron.operators.word_sets import (
    count_document_frequency,
    build_prefix_index,
    find_similar_sets,
    add_idf_weights,
)
from padron.plans.identity.names import weighted_name_matches
from padron.plans.identity.review import identity_bridge_links, merged_member_master
from padron.plans.identity.truth import field_truth_discovery
from padron.plans.people import build_profiles
from padron.sinks.releases import Release
from padron.sources.tables import Tables
from tests import brute_force
from tests.support import assert_same_rows, make_df, write_tables


def bridges_by_removal(edges: list[tuple]):
    for edge in edges:
        components = brute_force.components(
            [*(other for other in edges if other != edge), *zip(edge)]
        )
        if edge[1] not in components[edge[0]]:
            yield *edge, *(
                sum(node % 3 for node in components[endpoint]) for endpoint in edge
            )


@pytest.mark.parametrize("task_edges", [1_000, 12])
def test_find_bridges_matches_brute_force_on_chains_stars_and_cycles(spark, task_edges):
    rng = Random(1)
    chain = [*pairwise(range(60)), (10, 20), (45, 40)]
    star = [
        *((100, leaf) for leaf in range(101, 140)),
        (101, 102),
        (140, 103),
        (59, 100),
    ]
    cycle = [*pairwise(range(200, 230)), (229, 200)]
    random_edges = {tuple(sorted(rng.sample(range(300, 380), 2))) for _ in range(85)}
    edges = [*chain, *star, *cycle, *random_edges, (500, 501)]
    components = brute_force.components(edges)
    edges_df = make_df(
        spark,
        "left right component",
        [(*edge, min(components[edge[0]])) for edge in edges],
    )
    bridges_df = find_bridges(edges_df, lambda node: node % 3, task_edges)
    assert_same_rows(bridges_df.drop("component"), bridges_by_removal(edges))


def test_mistyped_email_is_detected_as_bridge_between_families(spark, tmp_path):
    def make_links(*pairs):
        return [
            {"member_id": member_id, "email": f"{name}@correo.example"}
            for member_id, name in pairs
        ]

    family_links = make_links(
        *product("12", "ab"), *product("345", "cd"), ("1", "solo")
    )
    shared_email_links = make_links(*((member_id, "sala") for member_id in "123456"))
    mistyped_links = make_links(("2", "c"), ("2", "C"))
    input_dir = write_tables(
        tmp_path, registro=family_links + shared_email_links, talleres=mistyped_links
    )
    expected = [("2", "c@correo.example", "email:a@correo.example", 2, 2, 3)]
    assert_same_rows(identity_bridge_links(spark, input_dir), expected)


def test_latest_review_determines_merge_and_never_removes_existing_links(
    spark, tmp_path
):
    def make_review(left_id, right_id, is_match, day=None):
        reviewed_at = day and datetime(2025, 1, day)
        return dict(
            left_row_id=left_id,
            right_row_id=right_id,
            is_match=is_match,
            reviewed_at=reviewed_at,
        )

    accounts = [{"member_id": str(n), "nombre": f"n{n}"} for n in range(1, 8)]
    accounts += [
        {"member_id": member_id, "email": "a@correo.example"} for member_id in "67"
    ]
    reviews = [
        make_review(1, 2, False),
        make_review(2, 1, True, 1),
        make_review(1, 2, None, 2),
    ]
    reviews += [
        make_review(2, 3, True),
        make_review(4, 5, True, 1),
        make_review(5, 4, False, 1),
    ]
    reviews += [make_review(6, 7, False), make_review(4, 99, True)]
    input_dir = write_tables(tmp_path, registro=accounts, match_reviews=reviews)
    master_df = merged_member_master(spark, input_dir, f"{tmp_path}/out")
    unmerged_rows = [("member:4", 1, 1, "n4"), ("member:5", 1, 1, "n5")]
    assert_same_rows(
        master_df.select("person_id", "n_accounts", "n_groups", "nombre"),
        [
            ("member:1", 3, 3, "n3"),
            *unmerged_rows,
            ("email:a@correo.example", 2, 1, "n7"),
        ],
    )
    identity_map_df = Release.current(spark, f"{tmp_path}/out").table("identity_map")
    assert_same_rows(
        identity_map_df.filter("person_id = 'member:1'").select("row_id"),
        zip([1, 2, 3]),
    )


def random_names(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    vocabulary = [f"w{rank}" for rank in range(1, 80)]
    weights = [1 / rank for rank in range(1, 80)]
    samples = (
        rng.choices(vocabulary, weights, k=rng.randint(1, 6)) for _ in range(count)
    )
    return [" ".join(sorted(set(tokens))) for tokens in samples]


@pytest.mark.parametrize(
    ("threshold", "common_from"), [(0.55, 20), (0.2, 0), (1 - 1e-9, 1_000)]
)
def test_weighted_similarity_join_matches_brute_force(spark, threshold, common_from):
    member_names = random_names(1, 400)
    query_names = [*random_names(2, 200), "nadie w1", "nadie"]
    doc_freq = Counter(token for name in member_names for token in name.split())

    def sum_idf(tokens):
        return sum(
            math.log(1 + len(member_names) / max(doc_freq[token], 1))
            for token in tokens
        )

    def weighted_jaccard(*names):
        left_tokens, right_tokens = (set(name.split()) for name in names)
        return sum_idf(left_tokens & right_tokens) / sum_idf(left_tokens | right_tokens)

    scored_pairs = (
        (*pair, weighted_jaccard(*pair))
        for pair in product(set(query_names), set(member_names))
    )
    names_df = make_df(spark, "member set", enumerate(member_names))
    doc_freq_df = count_document_frequency(names_df, "member")
    input_dfs = (make_df(spark, "set", zip(query_names)), names_df)
    left_df, right_df = (
        add_idf_weights(df, doc_freq_df, len(member_names)) for df in input_dfs
    )
    result_df = find_similar_sets(left_df, right_df, threshold, common_from)
    assert_same_rows(result_df, [pair for pair in scored_pairs if pair[2] >= threshold])


def test_prefix_index_splits_common_surname_by_second_token(spark):
    token_ids = product(range(20), range(10), range(10))
    names_df = make_df(
        spark, "member set", enumerate(f"a{a} b{b} c{c}" for a, b, c in token_ids)
    )
    weighted_df = add_idf_weights(
        names_df, count_document_frequency(names_df, "member"), 2_000
    )
    max_unsplit_size, max_split_size = (
        max(
            size
            for _, size in build_prefix_index(weighted_df, 0.55, freq_cutoff)
            .groupBy("label")
            .count()
            .collect()
        )
        for freq_cutoff in (2_000, 32)
    )
    assert (max_unsplit_size, max_split_size) == (200, 20)


def test_reordered_and_partial_names_match_but_duplicate_names_are_ambiguous(
    spark, tmp_path
):
    members = [
        ("1", "Ana", "Huenchumán Soto"),
        ("1", "Ana", "Huenchumán"),
        ("2", "Ana", "Soto"),
    ]
    members += [("3", "Luis", "Soto"), ("4", "Luis", "Soto"), ("5", "Ana", "Rojas")]
    input_dir = write_tables(
        tmp_path,
        registro=[
            dict(zip(("member_id", "nombre", "apellido"), member)) for member in members
        ],
        zoom=[
            {"nombre_zoom": n}
            for n in ("HUENCHUMAN, Ana", "Huenchumán", "Soto Luis", "Ana")
        ],
    )
    expected_matches = [("huenchuman ana", 1, "1"), ("huenchuman", 1, "1")]
    assert_same_rows(
        weighted_name_matches(spark, input_dir).drop("similarity"),
        [*expected_matches, ("soto luis", 2, None), ("ana", 0, None)],
    )


def test_truth_discovery_outperforms_last_write_wins_on_injected_errors(
    spark, tmp_path
):
    rng = Random(1)
    error_rates = {"oficina": 0.03, "web": 0.25, "feria": 0.6}
    rows = []
    for person_id in range(600):
        for channel in rng.sample(list(error_rates), rng.choice([2, 3])):
            is_wrong = rng.random() < error_rates[channel]
            comuna = f"otra {rng.randrange(9)}" if is_wrong else "cierta"
            email = f"p{person_id}@correo.example"
            rows.append(
                {"email": email, "proveedor_registro": channel, "comuna": comuna}
            )
    input_dir = write_tables(tmp_path, registro=rows)
    resolved_df = field_truth_discovery(spark, input_dir, f"{tmp_path}/out")
    baseline_errors_df = build_profiles(Tables(spark, input_dir), "comuna").filter(
        "comuna != 'cierta'"
    )
    assert resolved_df.count() == 600
    assert (
        resolved_df.filter("value != 'cierta'").count() < baseline_errors_df.count() / 3
    )
    reliability_df = spark.read.parquet(f"{tmp_path}/out/channel_reliability").orderBy(
        "reliability"
    )
    assert [row.channel for row in reliability_df.collect()] == [
        "feria",
        "web",
        "oficina",
    ]
