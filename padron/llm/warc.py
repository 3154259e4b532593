"""Write web pages as WARC archives and read archives with corruption recovery.

Extra input columns are ignored regardless of name. Empty input produces a directory with no
records, which reads back as an empty DataFrame.
"""

import gzip
import logging
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.tasks import store
from padron.llm.warc_records import (
    Gap,
    Record,
    labelled_digest,
    serialize_record,
    scan_records,
)
from padron.llm.warc_splits import open_archive, stretches
from padron.operators.joins import dimension_join
from padron.session import run_concurrently
from padron.storage import glob_paths, rename
from padron.workers import Batches, map_batches

_log = logging.getLogger(__name__)

# Splitting an archive costs a second pass, so typical 1 GB archives are left unsplit.
SPLIT_BYTES = 1536 * 1024 * 1024

# part-*.txt matches files left behind if `write_warc` is interrupted before renaming them.
_ARCHIVE_GLOB = "{*.warc,*.warc.gz,part-*.txt}"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 8 * 1024 * 1024

_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_ENTRY_DDL = """file string, offset long, length long, damage string,
    fields map<string, string>, http_head string, payload binary"""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 1000,
    records_per_file: int = 20_000,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to archives in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is
    written as a response and the others as revisits of it. Duplicates of that row are also
    responses, as are all pages sharing a payload if none has an id. Null html becomes an empty
    payload, a null url becomes about:blank, and characters not allowed in a URL are
    percent-encoded. `captured_at` is in UTC.

    Each record is a gzip member. Spark's own writer is used, so a failed task leaves no output.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).cast("binary").alias("url"),
        payload.alias("payload"),
        # WARC digests use SHA-1, but its collisions can be crafted, so deduplicate on SHA-256.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    captures = dimension_join(rows, store(originals), ["content"], "left", ["page_id"])
    compress = partial(_compress_records, date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    members = map_batches(captures, compress, "member binary")
    lines = members.select(F.col("member").cast("string"))
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="none", lineSep="\0")

    spark = pages.sparkSession
    parts = glob_paths(spark, f"{output_dir}/part-*.txt")
    renames = {part: part.removesuffix(".txt") + ".warc.gz" for part in parts}
    run_concurrently(
        spark, [partial(rename, spark, *paths) for paths in renames.items()]
    )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 * 1024 * 1024,
    streamed_from: int = 64 * 1024 * 1024,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read records and gaps (corrupt byte ranges) from the .warc and .warc.gz files at `path`.

    Every row has `file`, `offset` and `length`. Records also have `record_type`, `record_id`,
    `url`, all header `fields`, `payload` and, for HTTP messages, `http_head`. Gaps add only
    `damage` and are also logged; reading resumes at the next valid gzip member or version line.
    A single record larger than `max_record_bytes` is reported as a gap.

    Spark loads small files whole. Files of at least `streamed_from` bytes are streamed with one
    task per `split_bytes`, which requires an Arrow-supported file system. Neither threshold
    affects the result.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=_ARCHIVE_GLOB, recursiveFileLookup=True
    )
    is_small = F.col("length") < streamed_from
    small_files = files.filter(is_small).select("path", "content")
    read_ranges = stretches(files.filter(~is_small), split_bytes, max_record_bytes)
    sources = small_files.unionByName(read_ranges, allowMissingColumns=True)
    entries = map_batches(
        sources, partial(_read_files, largest=max_record_bytes), _ENTRY_DDL
    )
    headers = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    return entries.withColumns(
        {name: F.col("fields")[field] for name, field in headers.items()}
    )


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the `file`, `offset`, `length` and `damage` of each corrupt byte range."""
    return entries.filter("damage IS NOT NULL").select(
        "file", "offset", "length", "damage"
    )


def require_intact(entries: DataFrame) -> DataFrame:
    """Guard `record_type` so that evaluating it for a gap fails the job with the reason."""
    message = F.format_string(
        "%s has a gap at offset %d: %s", "file", "offset", "damage"
    )
    type_if_valid = F.when(F.isnull("damage"), F.col("record_type"))
    return entries.withColumn(
        "record_type", type_if_valid.otherwise(F.raise_error(message))
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return `page_id`, payload size and SHA-1, and record metadata per response or revisit.

    A revisit takes its payload size and digest from the referenced response, whose page id is in
    `refers_to`. If that response is missing, all three columns are null.
    """
    is_response = F.col("record_type") == "response"
    records = store(
        entries.filter(F.col("record_type").isin("response", "revisit")).select(
            F.col("fields")["warc-page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            F.when(is_response, F.col("record_id"))
            .otherwise(F.col("fields")["warc-refers-to"])
            .alias("response_id"),
            "url",
            "offset",
        )
    )
    responses = records.filter(is_response)
    revisits = records.filter(~is_response)
    payload_cols = ["payload_bytes", "payload_digest"]
    revisited = (
        responses.join(
            revisits.select("response_id").distinct(), "response_id", "left_semi"
        )
        .select("response_id", F.col("page_id").alias("refers_to"), *payload_cols)
        .dropDuplicates(["response_id"])
    )
    resolved = dimension_join(
        revisits.drop(*payload_cols),
        store(revisited),
        ["response_id"],
        "left",
        ["page_id", "offset"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _compress_records(batches: Batches, date: str) -> Batches:
    for batch in batches:
        members = [
            _strip_trailing_zero(
                gzip.compress(_serialize_page(date=date, **page), 6, mtime=0)
            )
            for start in range(0, len(batch), 256)
            for page in batch[start : start + 256].to_pylist()
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's final zero byte, which the text writer restores as the line separator.

    Members under 16 MiB always end in zero. If a larger one does not, append an empty member first.
    """
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[
        :-1
    ]


def _serialize_page(
    page_id: int | None,
    url: bytes,
    payload: bytes,
    content: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    def make_record_id(target_page_id: int | None, target_url: bytes) -> str:
        name = f"{quote(target_url)} {target_page_id} {content.hex()} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(payload)
    if original is None or original["page_id"] == page_id:
        return serialize_record(fields, http_head + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original["page_id"], original["url"]),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(fields, http_head)


def _read_files(batches: Batches, largest: int) -> Batches:
    rows, buffered_bytes = [], 0
    for path, entry in _scan_files(batches, largest):
        rows.append({"file": path, **_to_entry(entry)})
        buffered_bytes += entry.length + len(rows[-1].get("payload", b""))
        if buffered_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _scan_files(batches: Batches, largest: int) -> Iterator[tuple[str, Record | Gap]]:
    for batch in batches:
        read_ranges = zip(*batch.select(["path", "start", "stop"]).to_pydict().values())
        for (path, start, stop), content in zip(read_ranges, batch["content"]):
            file = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_archive(path)
            )
            with file:
                for entry in scan_records(file, largest, start or 0, stop):
                    if isinstance(entry, Gap):
                        _log.warning(
                            "%s: at offset %d, %d bytes quarantined: %s", path, *entry
                        )
                    yield path, entry


def _to_entry(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    row = {**entry._asdict(), "payload": entry.block}
    if entry.fields.get("content-type", "").startswith("application/http"):
        http_head, _, row["payload"] = entry.block.partition(b"\r\n\r\n")
        row["http_head"] = http_head.decode("latin-1")
    return row
