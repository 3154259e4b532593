import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from padron.llm import near_dedup
from padron.llm.jobs.corpus import near_copy_report
from padron.llm.near_dedup import (
    BLOCK_WORDS,
    drop_near_duplicates,
    find_near_duplicates,
)
from padron.llm.order_minhash import OrderMinHash, banded_lcs_length
from padron.llm.outlines import SketchTable, build_sketches
from padron.session import changed_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, written_plans


def lcs_length(left: list, right: list) -> int:
    dp_row = np.zeros(len(right) + 1, int)
    right_values = np.array(right)
    for value in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right_values == value))
        )
    return dp_row[-1]


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    sequences, inverted_index = {}, defaultdict(set)
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+|(?<!\S)[!-~](?!\S)", text.lower()) or [text]
        sequences[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        ]
        for shingle in sequences[doc_id]:
            inverted_index[shingle].add(doc_id)
    classes = {doc_id: doc_id for doc_id in sequences}
    counts = {doc_id: Counter(sequence) for doc_id, sequence in sequences.items()}
    groups = set(map(frozenset, inverted_index.values()))
    for left_id, right_id in {
        pair for group in groups for pair in combinations(group, 2)
    }:
        left = sequences[left_id]
        right = sequences[right_id]
        low, high = sorted((classes[left_id], classes[right_id]))
        min_overlap = 4 * (len(left) + len(right)) / 9
        overlap = (counts[left_id] & counts[right_id]).total()
        if (
            low < high
            and overlap >= min_overlap
            and lcs_length(left, right) >= min_overlap
        ):
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return list(classes.items())


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.random()}"[:9:2]] * rng.randint(
            0, 1
        )
    return " ".join(words)


def test_banded_lcs_matches_full_lcs():
    rng = random.Random(1)
    for length, alphabet_size in [
        (0, 2),
        (30, 2),
        (700, 3),
        (1500, 2),
        (1500, 1000),
    ] * 4:
        left = rng.choices(range(alphabet_size), k=length)
        right = [value for value in left if rng.random() > 0.05]
        right[length // 2 : length // 2] = rng.choices(
            range(alphabet_size), k=rng.randint(1, 90)
        )
        exact = lcs_length(left, right)
        band = max(len(left), len(right)) - exact
        assert banded_lcs_length(np.array(left), np.array(right), int(band)) == exact
        assert banded_lcs_length(np.array(right), np.array(left), 1) <= exact


def test_order_minhash_is_sensitive_to_order_and_repetition():
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    texts = [
        f"{first} {second}",
        apply_random_edits(f"{first} {second}", 4, 0),
        f"{second} {first}",
    ]
    texts += [f"{first} {second} " * 3, "..."]
    base, *variants, wordless = (
        OrderMinHash(bands=400).sketch(pa.array(texts)).to_pylist()
    )
    edited_sim, swapped_sim, repeated_sim = (
        len(set(base) & set(variant)) / 400 for variant in variants
    )
    assert (
        edited_sim > 0.7
        and swapped_sim < 0.2
        and repeated_sim < 0.05
        and wordless == []
    )


def test_similarity_threshold_is_inclusive():
    minhash = OrderMinHash()
    shingles = np.arange(1000, dtype=np.uint64)
    assert minhash.are_near(shingles, shingles[200:])
    assert not minhash.are_near(shingles, shingles[201:])


def test_long_repetitive_texts_are_aligned_without_truncation():
    left = np.arange(300_000, dtype=np.uint64) % 3
    right = np.insert(left, [1_000, 200_000], 7)
    assert OrderMinHash().are_near(left, right)
    assert not OrderMinHash().are_near(
        left, np.append(left[:250_000], left[250_000:] + 3)
    )


def test_sample_duplicate_classes_match_brute_force(spark, sample_dir, sample_rows):
    result_df = near_copy_report(spark, sample_dir).select("doc_id", "class_id")
    assert_same_rows(result_df, brute_force_classes(sample_rows))


@pytest.mark.parametrize("block_words", [1500, BLOCK_WORDS])
def test_sparse_clusters_edit_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, block_words
):
    monkeypatch.setattr(near_dedup, "_FIRST_PARTNERS", 1)
    base = generate_text("base", 100)
    passage = generate_text("passage", 80)
    texts = [apply_random_edits(base, seed % 9, seed) for seed in range(120)]
    texts += [apply_random_edits(text, 1, text) for text in texts[::3]]
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], 2, seed))
    quoting_texts = [f"{passage} {generate_text(seed, 25)}" for seed in range(80)]
    rows = list(
        enumerate(
            texts
            + quoting_texts
            + [apply_random_edits(text, 1, text) for text in quoting_texts[::8]]
        )
    )
    result_df = find_near_duplicates(documents(spark, rows), block_words=block_words)
    assert_same_rows(result_df.select("doc_id", "class_id"), brute_force_classes(rows))


def test_sketches_never_overestimate_symmetric_difference():
    pool = np.random.default_rng(1).integers(2**63, size=1_200).astype(np.uint64)
    sets = [pool[start:end] for start in (0, 7, 60) for end in (61, 130, 270, 1_200)]
    offsets = np.cumsum([0, *map(len, sets)])
    sketches = build_sketches(np.concatenate(sets), offsets).to_pylist()
    for values, sketch in zip(sets, sketches):
        exact = np.array([len(np.setxor1d(values, other)) for other in sets])
        estimated = SketchTable(sketches).differences(sketch)
        assert all(estimated <= exact) and all(
            estimated >= np.minimum(0.7 * exact, 100)
        )


def test_templated_pages_require_few_alignments(spark, monkeypatch):
    def make_page(seed):
        rng = random.Random(seed)
        words = generate_text("template", 300).split()
        for slot in rng.sample(range(50), 8):
            words[6 * slot + 3] = f"v{rng.randrange(20)}"
        return " ".join(words)

    def count_and_align(pairs, *args):
        pair_counts.append(pairs.count())
        return original_align(pairs, *args)

    original_align = near_dedup._aligned
    pair_counts = []
    monkeypatch.setattr(near_dedup, "_aligned", count_and_align)
    texts = [make_page(seed) for seed in range(300)]
    rows = list(
        enumerate(texts + [apply_random_edits(text, 2, text) for text in texts[::10]])
    )
    result_df = find_near_duplicates(documents(spark, rows), block_words=30_000)
    assert_same_rows(result_df.select("doc_id", "class_id"), brute_force_classes(rows))
    assert sum(pair_counts[1:]) < len(rows) / 4


def test_single_character_edit_in_text_without_spaces_is_near_duplicate(spark):
    def make_cjk_text(seed, changed=False):
        rng = random.Random(seed)
        characters = [chr(0x4E00 + rng.randrange(500)) for _ in range(900)]
        characters[450] = "瓜" if changed else characters[450]
        return "。".join("".join(characters[i : i + 30]) for i in range(0, 900, 30))

    docs = documents(
        spark, [(n, make_cjk_text(n // 2, changed=n % 2)) for n in range(40)]
    )
    result_df = find_near_duplicates(docs).select("doc_id", "class_id")
    assert_same_rows(result_df, [(n, n - n % 2) for n in range(40)])


def test_reports_class_id_size_and_keep_flag_for_edge_cases(spark):
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, None, -7, 2**62)]
    empty_text_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    result_df = find_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        result_df, [*singletons, *empty_text_rows, (6, 6, 2, True), (6, 6, 2, True)]
    )


def test_alignment_of_large_cluster_is_partitioned_by_salted_pivot(spark):
    base = generate_text("much varied", 150)
    docs = documents(spark, [(doc_id, f"{base} v{doc_id}") for doc_id in range(4000)])
    broadcast_disabled = changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, written_plans(spark) as plans:
        result_df = find_near_duplicates(docs)
    assert_same_rows(
        result_df.groupBy("class_id", "class_size").count(), [(0, 4000, 4000)]
    )
    (alignment_plan,) = [plan for plan in plans[None] if "_align_with_pivots" in plan]
    assert re.search(r"hashpartitioning\(pivot#\w+, _salt#", alignment_plan)


def test_deduplicates_edge_cases_when_lookups_are_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("padron.operators.joins.measured_bytes", lambda df: 2**40)
    long_text = EDGE_CASE_ROWS[4][1]
    null_id_text = EDGE_CASE_ROWS[8][1]
    different_ending = " ".join(long_text.split()[:40_000]) + generate_text(
        "ending", 20_000
    )
    extra_rows = [
        (20, apply_random_edits(long_text, 50, 0)),
        (21, different_ending),
        (22, null_id_text.upper()),
        (23, "123"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [1, 3, 4, 5, 6, 6, -7, 2**62, 21, 22]
    assert_same_rows(deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
