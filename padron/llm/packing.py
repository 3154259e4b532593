"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", ICML 2024). Pieces of equal length are interchangeable, so best-fit-decreasing runs on a
histogram of at most `capacity` lengths, regardless of corpus size, and fills whole ranges of
sequences at a time. Each piece is then assigned a slot by its rank among pieces of the same length.
The packing is as tight as running best-fit-decreasing over the whole corpus on a single machine.

Every row is packed, including duplicates and null ids. An empty text yields only the end token.
"""

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.arrays import get_list_offsets
from padron.llm.tasks import store, make_text_udf, whole_text
from padron.llm.tokenizer import Tokenizer

SEQUENCE_CAPACITY = 2048

_PIECES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.list_(pa.int32())}
    )
)
_PIECES_SPARK_TYPE = "array<struct<length: long, ids_crc32: long, ids: array<int>>>"


class SlotRange(NamedTuple):
    """Slots for the pieces of a given length with ranks in [`first_rank`, `end_rank`).

    Each sequence from `first_sequence` on holds `per_sequence` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack it into sequences of `capacity` tokens.

    Returns one row per piece: `doc_id`, the zero-based `piece` index, its `start` in the document,
    `length`, `ids_crc32` (over the token ids as little-endian int32), `sequence_id` and `offset`.
    Set `with_ids` to include the token `ids`, which `assemble_sequences` requires.
    """
    split_fn = partial(
        _encode_and_split,
        tokenizer=tokenizer,
        capacity=capacity,
        end_id=end_id,
        with_ids=with_ids,
    )
    split_udf = make_text_udf(docs.sparkSession, split_fn, _PIECES_SPARK_TYPE)
    pieces = docs.select(
        "doc_id", F.posexplode_outer(split_udf(whole_text())).alias("piece", "cut")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        "cut.*",
    )
    return place_pieces(pieces if with_ids else pieces.drop("ids"), capacity)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `capacity`.

    The assignment depends only on the row values and the number of shuffle partitions.
    """
    pieces = store(pieces)
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    slots = _create_dataframe(
        pieces, SlotRange._fields, plan_best_fit(histogram, capacity)
    )
    slot_index = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Compute a best-fit-decreasing packing plan from a histogram of piece lengths.

    Each length opens at most two new runs of sequences, and a run holds at most sqrt(2 * capacity)
    distinct lengths, so the plan size is bounded by the capacity alone.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    plan, n_sequences = [], 0
    runs: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, sequence count), sorted.
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            index = bisect_left(runs, (length,))
            if index < len(runs):
                free_space, first_sequence, n_available = runs.pop(index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                n_available = -(-remaining // (capacity // length))
                n_sequences += n_available
            per_sequence = min(free_space // length, remaining)
            n_used = min(n_available, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(runs, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_available:
                insort(
                    runs, (free_space, first_sequence + n_used, n_available - n_used)
                )
            rank += n_used * per_sequence
    return plan


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each piece as a `row` struct, with its `length` and zero-based `rank` in that length.

    Frequent lengths are salted into buckets of about a quarter of a partition. Each bucket is
    ranked separately and then offset by the sizes of the preceding buckets. There is at most one
    bucket per length plus four per partition.
    """
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_bucket_size = max(sum(histogram.values()) / (4 * n_partitions), 1)
    buckets_per_length = [
        (length, math.ceil(count / target_bucket_size))
        for length, count in histogram.items()
    ]
    salted = (
        pieces.select("length", F.struct("*").alias("row"))
        .join(
            F.broadcast(
                _create_dataframe(pieces, ("length", "n_shares"), buckets_per_length)
            ),
            "length",
        )
        .select(
            "length", "row", F.pmod(F.xxhash64("row"), F.col("n_shares")).alias("share")
        )
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    bucket_sizes = salted.groupBy("length", "share").count()
    bucket_offsets = bucket_sizes.select(
        "length", "share", (running_count - F.col("count")).alias("before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "share").orderBy("row")
    )
    return (
        salted.withColumn("in_share", rank_in_bucket)
        .join(F.broadcast(bucket_offsets), ["length", "share"])
        .select(
            "length", "row", (F.col("before") + F.col("in_share") - 1).alias("rank")
        )
    )


def _create_dataframe(
    reference_df: DataFrame, column_names: tuple[str, ...], rows: list[tuple]
) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return reference_df.sparkSession.createDataFrame(
        pa.table(columns, names=column_names)
    )


def _encode_and_split(
    texts: pa.StringArray,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> pa.ListArray:
    def split_document(ids: np.ndarray) -> list[tuple]:
        document = np.append(ids, end_id).astype("<i4")
        pieces = (
            document[start : start + capacity]
            for start in range(0, len(document), capacity)
        )
        return [
            (len(piece), zlib.crc32(piece), piece if with_ids else None)
            for piece in pieces
        ]

    encoded = tokenizer.encode_texts(texts)
    documents = np.split(encoded.flatten().to_numpy(), get_list_offsets(encoded)[1:-1])
    return pa.array([split_document(ids) for ids in documents], _PIECES_ARROW_TYPE)
