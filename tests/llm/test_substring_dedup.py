import hashlib
import random
import re

import numpy as np
import pytest

from padron.llm import suffix_array
from padron.llm.jobs.corpus import repeated_passage_report, texts_without_repeats
from padron.llm.stretches import Windows
from padron.llm.substring_dedup import (
    shard_chunks,
    remove_duplicate_substrings,
    materialize_blocks,
)
from padron.session import changed_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, get_executed_plan, written_plans


def brute_force(rows: list[tuple], length: int = 50):
    docs = [
        (n, 2**63 - 1 if n is None else n, (text or "").encode()) for n, text in rows
    ]
    first_rank = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for pos in range(len(data) - length + 1):
            first_rank.setdefault(data[pos : pos + length], rank)
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if first_rank[data[pos : pos + length]] < rank:
                duplicate_mask[pos : pos + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


@pytest.mark.parametrize("alphabet", [b"\0", b"\0\1", b"ab\xff", bytes(range(256))])
def test_suffix_array_matches_comparison_sort(alphabet, monkeypatch):
    monkeypatch.setattr(suffix_array, "_RUN", 16)
    rng = random.Random(0)
    for size in (0, 1, 2, 6, 7, 8, 50, 700):
        data = bytes(rng.choices(alphabet, k=size))
        data += data[: size // 2]
        array = np.frombuffer(data, np.uint8)
        expected = sorted(range(len(data)), key=lambda pos: data[pos:])
        assert suffix_array.build_suffix_array(array).tolist() == expected
        prefixes = [
            data[pos : pos + 20] for pos in suffix_array.build_suffix_array(array, 20)
        ]
        assert prefixes == sorted(prefixes)


def test_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force(sample_rows)
    ]
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected)
    assert_same_rows(repeated_passage_report(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_match_boundaries(spark):
    passage = generate_text("passage", 60)
    long_text = dict(EDGE_CASE_ROWS)[5]
    rows = [
        *EDGE_CASE_ROWS,
        (10, passage[:30]),
        (11, passage[30:60]),
        (12, passage),
        (13, f"<{passage[:49]}>{passage[100:150]}|{passage[160:210]}{passage[5:55]}"),
        (14, generate_text("twice", 20) * 2),
        (15, long_text[100_000:170_000] + "!" + long_text[-50:]),
        (16, "é" * 25 + "ab" * 500 + "\0" * 60),
        (17, "è" + "é" * 24 + "è" + "ba" * 40 + "\0" * 51),
        (None, generate_text("repeated", 30)),
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)), brute_force(rows)
    )


@pytest.mark.parametrize("length", [8, 21, 600])
def test_matches_brute_force_across_match_lengths_and_shard_sizes(spark, length):
    rng = random.Random(length)
    parts = [
        "".join(rng.choices("ab\0", k=rng.randint(1, 2 * length))) for _ in range(30)
    ]
    texts = [
        "".join(rng.choices(parts, k=8)) for _ in range(min(200, 12_000 // length))
    ]
    rows = [(rng.randrange(60), text) for text in texts]
    for shard_size in (8, 10_000):
        deduped_df = remove_duplicate_substrings(
            documents(spark, rows), length, shard_size
        )
        assert_same_rows(deduped_df, brute_force(rows, length))


def test_shared_footer_causes_no_shard_skew_and_unique_text_is_not_shuffled(spark):
    def unique_text(seed):
        return hashlib.sha256(b"%d" % seed).hexdigest()

    rows = [
        (n, f"{unique_text(n)} {generate_text('footer', 40)} {unique_text(-n)}")
        for n in range(1, 3_000)
    ]
    sharded_df = shard_chunks(
        materialize_blocks(documents(spark, rows)), Windows(50), 500
    )
    shard_sizes = [
        size for _, size in sharded_df.groupBy("shard").sum("count").collect()
    ]
    assert max(shard_sizes) < 2 * sum(shard_sizes) / len(shard_sizes) < len(rows)
    broadcast_disabled = changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, written_plans(spark) as plans:
        deduped_df = remove_duplicate_substrings(
            documents(spark, rows), shard_stretches=500
        )
        assert re.findall(
            r"Exchange hashpartitioning\((\w+)", get_executed_plan(deduped_df)
        ) == ["for_origin"]
    assert len(re.findall(r"Exchange \w+\(.*shard", "".join(plans[None]))) == 2
    assert_same_rows(deduped_df, brute_force(rows))
    unique_blocks = materialize_blocks(
        documents(spark, [(n, unique_text(n) + unique_text(-n)) for n in range(1, 500)])
    )
    assert shard_chunks(unique_blocks, Windows(50), 500).isEmpty()


def test_self_repeating_text_causes_no_shard_skew(spark):
    rows = [
        (1, "a" * 2_000_000),
        (2, "b" + "a" * 70),
        (3, "ja " * 400_000),
        (0, "ja " * 17),
    ]
    sharded_df = shard_chunks(
        materialize_blocks(documents(spark, rows)), Windows(50), 2_000
    )
    assert (
        max(size for _, size in sharded_df.groupBy("shard").sum("count").collect())
        < 4_000
    )
    expected_spans = [(0, []), (1, []), (2, [(1, 71)]), (3, [(0, 1_200_000)])]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)).select("doc_id", "spans"),
        expected_spans,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_preserves_partially_matched_multibyte_characters(spark, tmp_path):
    # In UTF-8, the two letters share their last byte and the two emoji share their first three.
    passage = "a passage that is long enough to count as a repeat, año tras año"
    rows = [(1, f"é{passage}😀"), (2, f"ĩ{passage}😁"), (3, None), (4, f"¿{passage}")]
    documents(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    deduped_df = texts_without_repeats(spark, str(tmp_path))
    assert_same_rows(deduped_df, [rows[0], (2, "ĩ😁"), (3, ""), (4, "¿")])
