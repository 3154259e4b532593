"""Test WARC reading and writing. All pages and archives are synthetic; corruption is deliberate."""

import gzip
import hashlib
import random
import zlib
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from padron.llm import gzip_members
from padron.llm.jobs.corpus import archive_round_trip
from padron.llm.warc import (
    build_page_index,
    quarantined_gaps,
    read_warc,
    require_intact,
    write_warc,
)
from padron.llm.warc_records import Gap, Record, serialize_record, scan_records
from padron.llm.warc_splits import chain, find_split_boundaries
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(number: int, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": number,
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return serialize_record(
        fields,
        (
            generate_text(number, 40 + 900 * (number % 2)).encode()
            if block is None
            else block
        ),
    )


def read(content: bytes, largest: int = 10**6) -> list[Record | Gap]:
    return list(scan_records(pa.BufferReader(content), largest))


def numbers(entries: list[Record | Gap]) -> list[int]:
    return [
        int(entry.fields["warc-record-id"])
        for entry in entries
        if isinstance(entry, Record)
    ]


def build_index_rows(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    rows = []
    for page_id, payload in payloads:
        canonical_id = max(
            (n for n, other in payloads if other == payload and n is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return rows


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert_same_rows(
        archive_round_trip(spark, sample_dir).drop("url"), build_index_rows(pages)
    )


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    pages = [
        *[
            (page_id, f"http://example.org/{page_id}", "é" * 500)
            for page_id in (None, 1, 2, 3, 3)
        ],
        *[(page_id, "http://example.org/", "x" * 999) for page_id in (4, 5)],
        (6, None, None),
        (7, "http://example.org/a b\r\nWARC-Type: x", ""),
        (8, "http://example.org/ñ", record(1).decode() + "\0\r\n\r\n"),
        (9, "http://example.org/long", "long " * 3_500_000),
        *[(None, "http://example.org/", "y" * 1000)] * 2,
    ]
    conflicting_columns = {
        name: F.lit(name) for name in ("payload", "content", "original")
    }
    write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(conflicting_columns),
        f"{tmp_path}/archives",
    )
    entries_df = read_warc(spark, f"{tmp_path}/archives")
    assert_same_rows(build_page_index(entries_df).drop("url"), build_index_rows(pages))
    assert quarantined_gaps(entries_df).collect() == []
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert [type(entry) for entry in read(decompressed, 10**8)] == [Record] * len(pages)


def test_reads_archives_not_renamed_by_writer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("padron.llm.warc.rename", lambda *_: None)
    pages = [(1, "http://example.org/", "hola")]
    write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), f"{tmp_path}/archives")
    entries_df = read_warc(spark, f"{tmp_path}/archives")
    assert_same_rows(build_page_index(entries_df).drop("url"), build_index_rows(pages))


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/archives")
    assert build_page_index(read_warc(spark, f"{tmp_path}/archives")).collect() == []


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_corrupt_record_does_not_affect_other_records(wrap):
    rng = random.Random(1)
    intact_parts = [wrap(record(record_id)) for record_id in range(6)]
    for _ in range(400):
        corrupt_index, parts = rng.randrange(6), list(intact_parts)
        start = rng.randrange(len(parts[corrupt_index]))
        end = rng.choice([start, start + 1, start + 50, len(parts[corrupt_index])])
        random_bytes = rng.randbytes(rng.choice([0, 1, 5000]))
        parts[corrupt_index] = (
            parts[corrupt_index][:start] + random_bytes + parts[corrupt_index][end:]
        )
        entries = read(b"".join(parts))
        blocks = {entry.block for entry in entries if isinstance(entry, Record)}
        assert {
            read(part)[0].block
            for part in intact_parts
            if part != intact_parts[corrupt_index]
        } <= blocks
        assert blocks <= {read(part)[0].block for part in intact_parts}
        boundaries = list(accumulate((entry.length for entry in entries), initial=0))
        assert boundaries == [
            *(entry.offset for entry in entries),
            sum(map(len, parts)),
        ]


def test_wrong_content_length_does_not_skip_later_records():
    corrupt_record = record(0, b"abc").replace(
        b"Content-Length: 3", b"Content-Length: %d" % (3 + len(record(1)))
    )
    entries = read(corrupt_record + record(1) + record(2))
    assert entries[0] == Gap(0, len(corrupt_record), "wrong block digest") and numbers(
        entries
    ) == [1, 2]


def test_gzip_member_allows_multiple_records_but_not_oversized_records():
    assert numbers(read(gzip.compress(record(0) + record(1)))) == [0, 1]
    entries = read(gzip.compress(record(0, bytes(10**7))) + gzip.compress(record(1)))
    assert entries[0].damage == "oversized record" and numbers(entries) == [1]


@pytest.mark.parametrize("page_bytes", [777, len(record(0)), 10**7])
def test_reads_whole_file_gzip_larger_than_record_size_limit(monkeypatch, page_bytes):
    monkeypatch.setattr(gzip_members, "PAGE_BYTES", page_bytes)
    uncompressed = b"".join(map(record, range(60)))
    for content in (
        gzip.compress(uncompressed),
        gzip.compress(gzip.compress(uncompressed)),
    ):
        entries = read(content + gzip.compress(record(0)), largest=10_000)
        assert [entry[2:] for entry in entries] == [
            entry[2:] for entry in read(uncompressed + record(0))
        ]


@pytest.mark.parametrize("page_bytes", [777, 10**7])
@pytest.mark.parametrize("level", [0, 6])
def test_recovers_leading_records_from_truncated_gzip_member(
    monkeypatch, page_bytes, level
):
    monkeypatch.setattr(gzip_members, "PAGE_BYTES", page_bytes)
    member = gzip.compress(b"".join(map(record, range(20))) * 3, level)
    for cutoff in random.Random(1).sample(range(9000, len(member)), 20):
        required_ids, recoverable_ids = (
            numbers(read(zlib.decompressobj(31).decompress(member[:end])))
            for end in (cutoff - 4096, cutoff)
        )
        entries = read(member[:cutoff])
        assert numbers(entries) == recoverable_ids and isinstance(entries[-1], Gap)
        assert entries[0].length + entries[-1].length == cutoff
        *leading_ids, last_id = numbers(
            read(member[:cutoff] + gzip.compress(record(99)))
        )
        assert (
            last_id == 99
            and leading_ids == recoverable_ids[: len(leading_ids)]
            and len(leading_ids) >= len(required_ids)
        )


def test_excessive_gzip_nesting_is_reported_as_gap():
    content = record(0)
    for _ in range(600):
        content = gzip.compress(content)
    entries = read(content + record(1))
    assert (
        entries[0].damage == "gzip members nested too deeply"
        and numbers(entries)[-1] == 1
    )


@pytest.mark.parametrize("streamed_from", [0, 10**6])
def test_reports_gaps_with_and_without_streaming(spark, tmp_path, streamed_from):
    first, second, third = (gzip.compress(record(record_id)) for record_id in range(3))
    (tmp_path / "torn copy.warc.gz").write_bytes(
        first + second[:-30] + third + b"rubbish"
    )
    entries_df = read_warc(spark, str(tmp_path), streamed_from=streamed_from)
    assert_same_rows(entries_df.select("record_id").dropna(), [("0",), ("2",)])
    assert_same_rows(
        quarantined_gaps(entries_df).select("offset", "length"),
        [(len(first), len(second) - 30), (len(first + second + third) - 30, 7)],
    )
    with pytest.raises(Exception, match=f"has a gap at offset {len(first)}"):
        build_page_index(require_intact(entries_df))


def tangled_archive(seed: int) -> bytes:
    """Build an archive of uncompressed, gzipped and corrupt records, some embedding archives."""
    rng, parts = random.Random(seed), []
    for record_id in range(30):
        embedded_archive = b"".join(
            rng.choice([bytes, gzip.compress])(record(n)) for n in (100, 102, 104)
        )
        wrap = rng.choice(
            [bytes, gzip.compress, partial(gzip.compress, compresslevel=0)]
        )
        intact = wrap(record(record_id, rng.choice([None, embedded_archive])))
        truncated = intact[: rng.randrange(len(intact))]
        parts.append(
            rng.choice([intact, intact, intact, truncated, rng.randbytes(3000)])
        )
    return b"".join(parts)


@pytest.mark.parametrize("split_bytes", [211, 1000, 9000, 10**6])
def test_split_reads_match_sequential_read(split_bytes):
    for content in map(tangled_archive, range(12)):
        file, starts = pa.BufferReader(content), range(0, len(content), split_bytes)
        boundaries = [
            find_split_boundaries(file, 10**6, start, start + split_bytes)
            for start in starts
        ]
        parts = [
            scan_records(file, 10**6, *byte_range)
            for byte_range in chain(file, 10**6, boundaries)
        ]
        assert [entry for part in parts for entry in part] == read(content)


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(tangled_archive(0))
    (tmp_path / "small.warc").write_bytes(record(0))
    unsplit_df = read_warc(spark, str(tmp_path))
    split_df = read_warc(spark, str(tmp_path), streamed_from=0, split_bytes=2000)
    assert_same_rows(split_df.drop("fields"), unsplit_df.drop("fields"))
    tasks_df = split_df.withColumn("task", F.spark_partition_id()).filter(
        "file LIKE '%large.warc.gz'"
    )
    assert tasks_df.select("task").distinct().count() > 3
