"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from padron.llm import prefix_trie
from padron.llm.jobs.corpus import conversation_trie
from padron.llm.prefix_trie import build_trie
from tests.support import assert_same_rows, make_df

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int32", "role": "string", "text": "string"}
)


def table(spark, rows: list[tuple]):
    turns = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for conflicting_column in ("depth", "node", "said", "a.b"):
        turns = turns.append_column(conflicting_column, turns["role"])
    return spark.createDataFrame(turns).repartition(3)


def group_ordered_turns(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force(conversations: dict[int, tuple]):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_stats = ids_by_prefix[prefix], children[prefix]
        leaf_count = sum(leaf_count for leaf_count, _ in child_stats) or 1
        bytes_saved = sum(bytes_saved for _, bytes_saved in child_stats)
        if prefix:
            bytes_saved += (len(conv_ids) - 1) * len(prefix[-1][1].encode())
            children[prefix[:-1]].append((leaf_count, bytes_saved))
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == prefix
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        yield conv_ids[0], len(prefix), parent, len(conv_ids), len(
            child_stats
        ), leaf_count, bytes_saved, digest


def test_job_matches_brute_force_and_includes_last_turn_of_each_prefix(
    spark, sample_dir
):
    turns = pq.read_table(f"{sample_dir}/conversations.parquet", columns=SCHEMA.names)
    conversations = group_ordered_turns(list(zip(*turns.to_pydict().values())))
    expected = [
        (
            *node[:-1],
            *(conversations[node[0]][node[1] - 1] if node[1] else (None, None)),
        )
        for node in brute_force(conversations)
    ]
    assert_same_rows(conversation_trie(spark, sample_dir).drop("node"), expected)


@pytest.mark.parametrize("block_turns", [1, 4])
def test_branching_deep_and_edge_case_conversations_match_brute_force(
    spark, block_turns
):
    rng = random.Random(block_turns)
    rows = [
        (37 * i - 900, 3_000 * turn, "user", rng.choice(["sí", "sí", "sí", "no", ""]))
        for i in range(400)
        for turn in range(rng.randint(1, 11))
    ]
    rows += [
        (10**12 + copy_idx, turn, "user", "otra vez")
        for copy_idx in (0, 1)
        for turn in range(300)
    ]
    rows += [
        (1, None, None, None),
        (1, None, "a", "bc"),
        (2, 0, "", ""),
        (2, 1, "ab", "c"),
    ]
    rows += [(3, 5, "user", "x" * 300_000)] * 2
    rows += [(4, -1, "user", "x" * 300_000), (None, 0, "", "")]
    trie = build_trie(
        table(spark, rows), make_df(spark, "conv_id", [(-999,), (3,)]), block_turns
    )
    expected = brute_force({-999: (), **group_ordered_turns(rows)})
    assert_same_rows(trie.with_ending_digests().drop("node"), expected)


def test_refines_only_blocks_where_siblings_diverge(spark):
    conversations = {1: "abcdefghijkl", 2: "abcdefXY", 3: "ZYXW"}
    turns = table(
        spark,
        [
            (n, turn, "", text)
            for n in conversations
            for turn, text in enumerate(conversations[n])
        ],
    )
    conv_ids = turns.select("conv_id").distinct()
    blocks = prefix_trie._build_turn_blocks(
        prefix_trie.number_turns(turns), conv_ids, 4
    )
    edges = prefix_trie.find_edges(blocks).filter("size(turns) > 1")
    assert_same_rows(
        edges.select("conv_id", "depth", "n_convs"), [(1, 1, 2), (1, 9, 1), (3, 1, 1)]
    )


def test_trie_without_turns_is_empty_or_root_only(spark):
    assert build_trie(table(spark, [])).with_ending_digests().collect() == []
    trie = build_trie(table(spark, []), make_df(spark, "conv_id", [(10,), (9,)]))
    assert_same_rows(
        trie.with_ending_digests().drop("node"), brute_force({9: (), 10: ()})
    )
