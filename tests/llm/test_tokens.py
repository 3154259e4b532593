"""Test encoding, decoding, counting and packing against the tokenizers library on full texts."""

import hashlib
import json
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tokenizers

from padron.llm import bpe
from padron.llm.jobs.corpus import (
    context_limit_report,
    encoding_round_trip,
    packing_plan,
    token_length_report,
    token_quantile_report,
)
from padron.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_pieces,
    plan_best_fit,
)
from padron.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from padron.llm.tokenizer import (
    DEFAULT_TOKENIZER_FILE,
    SAFE_CHARACTER_RANGES,
    Tokenizer,
)
from padron.session import changed_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, get_executed_plan


def random_text_rows() -> list[tuple]:
    """Generate random texts for every safe character, mixing edge-case strings into half."""
    characters = pa.array([chr(code_point) for code_point in range(0x2100)])
    safe_chars = characters.filter(
        pc.match_substring_regex(characters, f"[{SAFE_CHARACTER_RANGES}]")
    )
    common = [*"  \n'.,sStTe1", "'ll", "'RE"]
    edge_cases = [*"İΣ́̌  \x85\x1c日👍", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng, rows = random.Random(1), []
    for index, character in enumerate(safe_chars.to_pylist() * 2):
        pool = common + [character] * 6 + edge_cases * (index >= len(safe_chars))
        rows.append((1000 + index, "".join(rng.choices(pool, k=40))))
    return rows


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def gapless_loads(placements: list[tuple]) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@pytest.mark.parametrize(
    ("file", "frequent_words"),
    [
        (DEFAULT_TOKENIZER_FILE, 0),
        (DEFAULT_TOKENIZER_FILE, 200),
        ("byte_bpe_50k.json", 200),
    ],
)
def test_encode_and_decode_match_tokenizers_library(spark, file, frequent_words):
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    rows = EDGE_CASE_ROWS + random_text_rows()
    tokenizer = Tokenizer(path)
    library = tokenizers.Tokenizer.from_file(path)
    texts = [text or "" for _, text in rows]
    ids = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode_texts(pa.array(texts)).to_pylist() == ids
    encoded_df = bpe.encode(
        documents(spark, rows), tokenizer, frequent_words, block_bytes=5_000
    )
    decoded_texts = library.decode_batch(ids, skip_special_tokens=False)
    expected = zip((row[0] for row in rows), decoded_texts, map(packed, ids))
    assert_same_rows(bpe.decode(encoded_df, tokenizer), expected)


def test_encode_does_not_shuffle_blocks(spark, tokenizer):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            bpe.encode(documents(spark, EDGE_CASE_ROWS), tokenizer, frequent_words=5)
        )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["for_origin"]


def test_round_trip_report_digests_match_tokenizers_library(
    spark, sample_dir, sample_rows, library, library_ids
):
    def count_and_hash(ids):
        payloads = packed(ids), library.decode(ids, skip_special_tokens=False).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *count_and_hash(library_ids(text))) for doc_id, text in sample_rows
    ]
    assert_same_rows(encoding_round_trip(spark, sample_dir), expected)


def test_null_and_unknown_ids_decode_to_empty_text(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [0, None, 99_999, 1])], "doc_id int, ids array<int>"
    )
    expected = [(1, "", b""), (2, '! "', packed([0, 99_999, 1]))]
    assert_same_rows(bpe.decode(encoded_df, tokenizer), expected)


def test_rejects_tokenizer_that_can_merge_across_words(tmp_path):
    config = json.loads(tokenizers.Tokenizer(tokenizers.models.BPE()).to_str())
    (tmp_path / "bare.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neither"):
        Tokenizer(str(tmp_path / "bare.json"))


def test_length_report_matches_per_document_token_counts(
    spark, sample_dir, sample_rows, library_ids
):
    lengths = [len(library_ids(text)) for _, text in sample_rows]
    expected = [
        (
            limit,
            count,
            limit * count,
            sum(length <= limit for length in lengths) / len(lengths),
        )
        + (
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        + (len(lengths), sum(lengths))
        for limit, count in Counter(lengths).items()
    ]
    assert_same_rows(token_length_report(spark, sample_dir), expected)


def test_quantiles_and_truncated_totals_on_edge_case_rows(
    spark, tokenizer, library_ids
):
    lengths = sorted(len(library_ids(text)) for _, text in EDGE_CASE_ROWS)
    profile_df = length_profile(
        length_histogram(documents(spark, EDGE_CASE_ROWS), tokenizer)
    )
    limits = [0, 1, lengths[6], 2048, 10**9]
    assert_same_rows(
        truncated_totals(profile_df, limits),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                sum(min(n, limit) for n in lengths),
            )
            for limit in limits
        ],
    )
    expected = [
        (0.25, lengths[2]),
        (0.5, lengths[5]),
        (0.51, lengths[6]),
        (1.0, lengths[-1]),
    ]
    assert_same_rows(length_quantiles(profile_df, [0.25, 0.5, 0.51, 1]), expected)


def test_jobs_parse_comma_separated_limits_and_quantiles(spark, tmp_path):
    documents(spark, [(1, "a"), (2, "a b c d e")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        context_limit_report(spark, str(tmp_path), "2,9"), [(2, 1, 3), (9, 0, 6)]
    )
    assert_same_rows(
        token_quantile_report(spark, str(tmp_path), "0.5,1"), [(0.5, 1), (1.0, 5)]
    )


def test_histogram_plan_matches_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=6), k=rng.randint(0, 80)
        )
        placements = [
            (
                slots.first_sequence + sequence_index,
                slots.first_offset + slot_index * slots.length,
                slots.length,
            )
            for slots in plan_best_fit(Counter(lengths), capacity)
            for piece_index in range(slots.end_rank - slots.first_rank)
            for sequence_index, slot_index in [divmod(piece_index, slots.per_sequence)]
        ]
        assert gapless_loads(placements) == best_fit_loads(lengths, capacity)


def test_packing_plan_places_every_piece_without_gaps(
    spark, sample_dir, sample_rows, library_ids
):
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(packed(piece)))
        for doc_id, ids in (
            (doc_id, library_ids(text) + [0]) for doc_id, text in sample_rows
        )
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    rows = packing_plan(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    loads = gapless_loads([(row.sequence_id, row.offset, row.length) for row in rows])
    assert loads == best_fit_loads([row.length for row in rows], 2048)


def test_sequences_preserve_ids_for_edge_case_rows_and_skewed_lengths(
    spark, tokenizer, library_ids
):
    rows = EDGE_CASE_ROWS + [(doc_id, "same length") for doc_id in range(100, 600)]
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer, 64, end_id=7, with_ids=True
    )
    sequences = assemble_sequences(pieces_df).collect()
    assert max(len(seq.ids) for seq in sequences) == 64
    assert_same_rows(
        [
            (doc_id, seq.ids[start:end])
            for seq in sequences
            for doc_id, start, end in zip(
                seq.doc_ids, seq.offsets, [*seq.offsets[1:], None]
            )
        ],
        [
            (doc_id, ids[start : start + 64])
            for doc_id, ids in (
                (doc_id, library_ids(text) + [7]) for doc_id, text in rows
            )
            for start in range(0, len(ids), 64)
        ],
    )


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        place_pieces(spark.range(9, 10).toDF("length"), 8)


def test_empty_input_returns_no_rows(spark, tokenizer):
    docs_df = documents(spark, [])
    profile_df = length_profile(length_histogram(docs_df, tokenizer))
    assert bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect() == []
    assert profile_df.collect() == pack_documents(docs_df, tokenizer).collect() == []
    assert_same_rows(truncated_totals(profile_df, [8]), [(8, 0, 0)])
