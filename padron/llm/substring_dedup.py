"""Exact substring deduplication across documents, using a sharded suffix array.

A byte is removed if it lies in a window of `length` bytes that also occurs in a document with a
smaller `doc_id`. Windows never cross documents and are matched on the input, before any removal.

1. The texts are materialized in blocks, which are never shuffled again.
2. The suffixes are assigned to q-gram buckets, and only the bucket hashes are shuffled and counted.
   Most buckets contain a single chunk of text and need no further work.
3. The chunks of the other buckets are routed to shards of bounded size and sorted by bucket-pointer
   refinement. Equal windows end up adjacent and are compared byte for byte, never by hash alone.
4. The runs of duplicate windows are joined back to their blocks and removed.

A hot bucket that would skew its shard, such as one for a passage in a third of all documents, is
first deduplicated map-side. Each task emits one copy of each window, in a bucket of its own.

A null text is treated as empty, and a text shorter than `length` is unchanged. A null id is treated
as the maximum 64-bit integer. Rows with the same id, including duplicate rows, are not deduplicated
against each other, and each produces an output row. Texts of any length are processed in full, in
slices. Other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets, owners
from padron.llm.stretches import MAX_RANK, Windows
from padron.llm.tasks import LOW_DISK_USAGE_CONF, store, text_slices, get_column_type
from padron.llm.words import utf8_bytes
from padron.session import changed_settings
from padron.storage import materialize_bucketed
from padron.workers import Batches, map_batches

# About 30 MB. A task holds at most one shard when sorting, and the same amount when reading.
CHUNKS_PER_SHARD = 300_000

# A bucket is hot if it alone would fill this fraction of a shard.
_HOT_BUCKET_FRACTION = 1 / 8
# A bucket hash and its chunk count are packed into one integer, with the count in the low bits.
_COUNT_BITS = 16
_MAX_COUNT = 2**_COUNT_BITS - 1
_RUN = np.dtype([("start", "i4"), ("twin", "i4"), ("windows", "i4")])


class _TextBlock(NamedTuple):
    """A block of concatenated texts, with the packed messages from the previous stage in `news`."""

    number: int
    ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray
    news: bytes


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    shard_stretches: int = CHUNKS_PER_SHARD,
    whole_characters: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes for each row.

    A span is the byte range [`start`, `end`) and may split a character, so `kept` is binary.
    With `whole_characters`, partially duplicated characters are preserved, so UTF-8 remains valid.
    `shard_stretches` (chunks per shard) bounds task memory and doesn't affect the result.
    """
    windows = Windows(length)
    blocks = materialize_blocks(docs)

    def find_duplicate_runs(shard: pa.Table) -> pa.Table:
        sizes = shard["count"].to_numpy() * windows.layout.itemsize
        decompressed = b"".join(
            pa.decompress(payload.as_buffer(), size, "zstd", asbytes=True)
            for payload, size in zip(shard["parcel"], sizes)
        )
        runs = windows.repeats(np.frombuffer(decompressed, windows.layout))
        return pa.table(
            _group_by_destination(
                runs[list(_RUN.names)].astype(_RUN), runs["block"], "block"
            )
        )

    shards = shard_chunks(blocks, windows, shard_stretches).groupBy("shard")
    return map_batches(
        _join_messages(
            blocks,
            shards.applyInArrow(find_duplicate_runs, "block long, numbers binary"),
        ),
        partial(_remove_spans, length, whole_characters),
        f"doc_id {get_column_type(docs, 'doc_id')}, n_bytes long,"
        " spans array<struct<start: long, end: long>>, kept binary",
    )


def materialize_blocks(docs: DataFrame) -> DataFrame:
    """Materialize texts as rows of `block`, `ids`, `sizes` and `data`, bucketed by partition id."""

    def concat_texts(batches: Batches) -> Batches:
        for ids, texts in (
            b[part].columns for b in batches for part in text_slices(b["text"])
        ):
            (data, offsets), block_offsets = utf8_bytes(texts), np.array([0, len(ids)])
            list_columns = {
                "ids": to_list_array(ids, block_offsets),
                "sizes": to_list_array(np.diff(offsets), block_offsets),
            }
            yield pa.record_batch(
                {**list_columns, "data": to_binary_array(data, offsets[block_offsets])}
            )

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    schema = (
        f"ids array<{get_column_type(docs, 'doc_id')}>, sizes array<int>, data binary"
    )
    blocks = map_batches(docs.select("doc_id", text), concat_texts, schema)
    with changed_settings(docs.sparkSession, LOW_DISK_USAGE_CONF):
        blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
        return materialize_bucketed(_with_origin(blocks_with_id), "origin")


def shard_chunks(
    blocks: DataFrame, windows: Windows, shard_stretches: int
) -> DataFrame:
    """Partition chunks that share a bucket by `shard`, with `count` per compressed `parcel`."""
    n_bytes = (
        blocks.select(F.explode("sizes").alias("size")).agg(F.sum("size")).first()[0]
        or 0
    )
    n_chunks = 2 * n_bytes / (windows.most + 1)
    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(math.ceil(n_chunks / shard_stretches), shuffle_partitions)
    hot_threshold = min(_HOT_BUCKET_FRACTION * n_chunks / n_shards, _MAX_COUNT - 1)
    count_chunks = partial(_count_chunks_per_bucket, windows, n_shards)
    route_chunks = partial(_route_to_shards, windows, n_shards, hot_threshold)

    def map_to_shards(df: DataFrame, func: Callable, columns_ddl: str) -> DataFrame:
        # Hash partitioning would give some tasks several shards and others none.
        routed_df = map_batches(df, func, f"shard long, {columns_ddl}")
        keyed_df = routed_df.withColumn("shard", F.col("shard").cast("int"))
        return keyed_df.repartitionById(n_shards, "shard")

    bucket_counts = map_to_shards(blocks, count_chunks, "numbers binary, block long")
    shared_buckets = bucket_counts.groupBy("shard").applyInArrow(
        _find_shared_buckets, "block long, numbers binary"
    )
    return map_to_shards(
        _join_messages(blocks, shared_buckets),
        route_chunks,
        "count long, parcel binary",
    )


def _with_origin(df: DataFrame) -> DataFrame:
    return df.withColumn("origin", F.shiftright("block", 33))


def _join_messages(blocks: DataFrame, messages: DataFrame) -> DataFrame:
    """Left-join each block to the `numbers` addressed to it, which are fewer than its bytes."""
    messages_by_block = messages.groupBy("block").agg(
        F.collect_list("numbers").alias("news")
    )
    stored_messages = store(_with_origin(messages_by_block))
    # With the block as a second join key, Spark would no longer use the table's bucketing.
    join_condition = F.expr("origin = for_origin AND block - for_block = 0")
    return blocks.join(
        stored_messages.toDF("for_block", "news", "for_origin"), join_condition, "left"
    )


def _count_chunks_per_bucket(
    windows: Windows, n_shards: int, batches: Batches
) -> Batches:
    """Emit each block's chunk count per bucket, keyed by the bucket's shard."""
    for block in _iter_blocks(batches):
        for chunk_buckets in _coalesce_arrays(
            chunked_slice.buckets
            for chunked_slice in windows.cut(block.data, block.bounds)
        ):
            buckets, counts = np.unique(chunk_buckets, return_counts=True)
            counts_by_shard = _group_by_destination(
                _pack_bucket_counts(buckets, counts), buckets % n_shards, "shard"
            )
            yield pa.record_batch(
                {
                    **counts_by_shard,
                    "block": [block.number] * len(counts_by_shard["shard"]),
                }
            )


def _find_shared_buckets(tallies: pa.Table) -> pa.Table:
    """Return each block's buckets that have multiple chunks overall, with their total counts."""
    data, offsets = utf8_bytes(tallies["numbers"].combine_chunks())
    buckets, counts = np.divmod(data.view(np.int64), 2**_COUNT_BITS)
    _, bucket_indices = np.unique(buckets, return_inverse=True)
    totals = np.bincount(bucket_indices, counts).astype(np.int64)[bucket_indices]
    block_ids = tallies["block"].to_numpy()[owners(offsets // 8)]
    is_shared = totals > 1
    return pa.table(
        _group_by_destination(
            _pack_bucket_counts(buckets, totals)[is_shared],
            block_ids[is_shared],
            "block",
        )
    )


def _route_to_shards(
    windows: Windows, n_shards: int, crowd: float, batches: Batches
) -> Batches:
    def iter_candidate_chunks() -> Iterator[np.ndarray]:
        for block in _iter_blocks(batches):
            packed_counts = np.sort(np.frombuffer(block.news, np.int64))
            buckets, totals = np.divmod(packed_counts, 2**_COUNT_BITS)
            ranks = block.ids.cast(pa.int64()).fill_null(MAX_RANK).to_numpy()
            for chunked_slice in (
                windows.cut(block.data, block.bounds) if len(buckets) else ()
            ):
                indices = np.searchsorted(buckets[:-1], chunked_slice.buckets)
                is_shared = buckets[indices] == chunked_slice.buckets
                chunks = windows.spell(chunked_slice, is_shared, ranks)
                chunks["block"], chunks["crowded"] = (
                    block.number,
                    totals[indices[is_shared]] > crowd,
                )
                yield chunks

    def deduplicate_hot_buckets() -> Iterator[np.ndarray]:
        for chunks in _coalesce_arrays(iter_candidate_chunks()):
            yield chunks[~chunks["crowded"]]
            yield from windows.thin_out(chunks[chunks["crowded"]])

    for chunks in _coalesce_arrays(deduplicate_hot_buckets()):
        shard_ids = chunks["bucket"] % n_shards
        order, (shards, counts) = shard_ids.argsort(kind="stable"), np.unique(
            shard_ids, return_counts=True
        )
        payloads = [
            pa.compress(chunks.take(order[start:end]).tobytes(), "zstd", asbytes=True)
            for start, end in pairwise(lengths_to_offsets(counts))
        ]
        yield pa.record_batch({"shard": shards, "count": counts, "parcel": payloads})


def _remove_spans(length: int, whole_characters: bool, batches: Batches) -> Batches:
    for block in _iter_blocks(batches):
        text_indices, starts, ends = _merge_windows_into_spans(
            _mark_duplicate_windows(block), block.bounds, length
        )
        if whole_characters:
            starts, ends = _trim_to_char_boundaries(
                block.data, starts, ends, block.bounds[text_indices + 1]
            )
        deltas = np.zeros(len(block.data) + 1, np.int8)
        deltas[starts] += 1
        deltas[ends] -= 1
        retained_bytes = block.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0]
        span_offsets = np.searchsorted(text_indices, np.arange(len(block.bounds)))
        relative_bounds = [
            starts - block.bounds[text_indices],
            ends - block.bounds[text_indices],
        ]
        yield pa.record_batch(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.bounds),
                "spans": to_list_array(
                    pa.StructArray.from_arrays(relative_bounds, ["start", "end"]),
                    span_offsets,
                ),
                "kept": to_binary_array(
                    retained_bytes,
                    block.bounds - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def _mark_duplicate_windows(block: _TextBlock) -> np.ndarray:
    """Return a mask of the byte positions in a block where a duplicate window starts.

    Runs with a nonzero `twin` copy the result at that relative offset, so they are resolved last.
    """
    runs = np.frombuffer(block.news, _RUN)
    is_duplicate = np.zeros(len(block.data), bool)
    for is_reference in (False, True):
        starts, ref_offsets, counts = (
            runs[field][(runs["twin"] != 0) == is_reference] for field in _RUN.names
        )
        for step in range(counts.max(initial=0)):
            positions = starts[counts > step] + step
            is_duplicate[positions] = (
                is_duplicate[positions + ref_offsets[counts > step]]
                if is_reference
                else True
            )
    return is_duplicate


def _merge_windows_into_spans(
    is_duplicate: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each maximal span of duplicate windows, in order."""
    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] + length - 1
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_new_span = (starts > np.append(-1, ends[:-1])) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    return (
        text_indices[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )


def _trim_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim partial UTF-8 characters, at most three bytes each, from both ends of the spans."""

    def is_continuation_byte(positions: np.ndarray) -> np.ndarray:
        return (positions < text_ends) & (
            data.take(positions, mode="clip") >> 6 == 0b10
        )

    for _ in range(3):
        starts = starts + is_continuation_byte(starts)
        ends = ends - is_continuation_byte(ends)
    return starts, ends


def _iter_blocks(batches: Batches) -> Iterator[_TextBlock]:
    for batch in batches:
        for row in range(len(batch)):
            messages = (
                batch["news"][row].as_py() if "news" in batch.column_names else None
            )
            yield _TextBlock(
                batch["block"][row].as_py(),
                batch["ids"][row].values,
                np.frombuffer(batch["data"][row].as_buffer(), np.uint8),
                lengths_to_offsets(batch["sizes"][row].values.to_numpy()),
                b"".join(messages or ()),
            )


def _pack_bucket_counts(buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return buckets << _COUNT_BITS | np.minimum(counts, _MAX_COUNT)


def _group_by_destination(
    values: np.ndarray, destinations: np.ndarray, key_column: str
) -> dict:
    """Return columns with one row per destination and its values packed as bytes in `numbers`."""
    keys, counts = np.unique(destinations, return_counts=True)
    packed = values[destinations.argsort()].view(np.uint8)
    return {
        key_column: keys,
        "numbers": to_binary_array(
            packed, values.itemsize * lengths_to_offsets(counts)
        ),
    }


def _coalesce_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate the parts into non-empty arrays of about `CHUNKS_PER_SHARD` elements."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= CHUNKS_PER_SHARD:
            combined = np.concatenate(buffer)
            buffer = []
            size = 0
            yield combined
    if size:
        yield np.concatenate(buffer)
