"""Byte-pair encoding and decoding using lookup tables of distinct words and token pieces.

Texts are split once into dictionary-encoded *blocks*. Each block holds the distinct words of a few
megabytes of text and, for each text, the indices of its words in that dictionary. Each distinct
word in the corpus is encoded once, and its token ids are joined back to every block containing it.

A plain join would shuffle "the" once per block, so a bounded number of short, frequent words use a
broadcast join. Only the rare words are shuffled. The blocks are bucketed, so the rare words' ids
can be joined to them without shuffling the corpus.

Each input row produces one output row, including duplicates and rows with null ids. An empty text
produces no token ids.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.arrays import to_list_array, get_list_offsets, places
from padron.llm.tasks import LOW_DISK_USAGE_CONF, store, get_column_type, whole_text
from padron.llm.tokenizer import Tokenizer, concat_token_ids
from padron.session import changed_settings
from padron.storage import materialize_bucketed
from padron.workers import Batches, map_batches

BLOCK_BYTES = 4 * 1024 * 1024

_MAX_FREQUENT_WORD_LENGTH = 64


def encode(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    frequent_words: int = 500_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, without adding special tokens.

    At most `frequent_words` words are broadcast. Neither that nor `block_bytes` changes the result.
    """
    blocks_df = _materialize_blocks(docs_df, tokenizer, block_bytes)
    words_df = store(build_word_table(blocks_df, tokenizer))
    is_frequent = _frequent_word_filter(words_df, frequent_words)
    frequent_words_df = F.broadcast(words_df.filter(is_frequent).select("word", "ids"))
    rare_words_df = store(
        blocks_df.select(
            "origin", "block", F.posexplode("words").alias("position", "word")
        )
        .join(frequent_words_df, "word", "left_anti")
        .join(words_df.filter(~is_frequent), "word")
        .drop("word", "count")
    )
    rare_ids_df = store(
        rare_words_df.groupBy("origin", F.col("block").alias("for_block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"].alias(
                "rare_ids"
            )
        )
        .withColumnRenamed("origin", "for_origin")
    )
    # Using the block as a second join key would prevent Spark from using the buckets.
    join_condition = F.expr("origin = for_origin AND block - for_block = 0")
    entries_df = (
        _explode_entries(
            blocks_df.join(rare_ids_df, join_condition, "left"),
            F.col("words"),
            "texts",
            "rare_ids",
        )
        .join(frequent_words_df.withColumnRenamed("word", "entry"), "entry", "left")
        .withColumn(
            "ids", F.when(F.isnull("entry"), F.lit(b"")).otherwise(F.col("ids"))
        )
        .drop("entry")
    )
    return map_batches(
        entries_df,
        _collect_ids,
        f"doc_id {get_column_type(docs_df, 'doc_id')}, ids array<int>",
    )


def build_word_table(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `word` in the `words` arrays with its `count` and packed token `ids`."""

    def encode_words(batches: Batches) -> Batches:
        return (
            batch.append_column("ids", tokenizer.encode_words(batch["word"]))
            for batch in batches
        )

    word_counts_df = df.select(F.explode("words").alias("word")).groupBy("word").count()
    return map_batches(
        word_counts_df, encode_words, "word string, count long, ids binary"
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id`, `text` and `packed_ids`.

    Packed ids are little-endian 32-bit integers, as in a token file. Special tokens are included
    in the text, null ids are dropped, and unknown ids produce no text. Each row's distinct ids are
    broadcast-joined to the token pieces, whose number depends on the vocabulary, not the corpus.
    """
    pieces_df = encoded_df.sparkSession.createDataFrame(tokenizer.pieces()).toDF(
        "entry", "piece"
    )
    ids_df = encoded_df.select("doc_id", F.col("ids").cast("array<int>"))
    entries_df = _explode_entries(
        ids_df, F.array_distinct("ids"), "doc_id", "ids"
    ).join(F.broadcast(pieces_df), "entry", "left")
    schema = f"doc_id {get_column_type(encoded_df, 'doc_id')}, text string, packed_ids binary"
    return map_batches(
        entries_df, partial(_collect_pieces, separator=tokenizer.separator), schema
    )


def _frequent_word_filter(words_df: DataFrame, word_budget: int) -> Column:
    """Build a filter for short words, using the lowest count threshold that fits `word_budget`."""
    is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    histogram_df = words_df.filter(is_short).groupBy("count").agg(F.count("*"))
    for count, n_words in (
        histogram_df.orderBy(F.desc("count")).limit(word_budget + 1).collect()
    ):
        word_budget -= n_words
        if word_budget < 0:
            return is_short & (F.col("count") > count)
    return is_short


def _explode_entries(
    df: DataFrame, entries: Column, *passthrough_columns: str
) -> DataFrame:
    """Explode an array into `position` and `entry` rows; a null or empty array yields one row.

    Only each array's first row holds the `passthrough_columns`, to avoid repeating large values.
    """
    singleton_arrays = (F.array(name).alias(name) for name in passthrough_columns)
    zipped = F.arrays_zip(
        F.coalesce(entries, F.array()).alias("entry"), *singleton_arrays
    )
    exploded_df = df.select(F.posexplode_outer(zipped).alias("position", "zipped"))
    # Spark takes quadratic time to convert consecutive null arrays to Arrow.
    array_columns = [
        name
        for name in passthrough_columns
        if get_column_type(df, name).startswith("array")
    ]
    return exploded_df.select("position", "zipped.*").withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )


def _materialize_blocks(
    docs_df: DataFrame, tokenizer: Tokenizer, block_bytes: int
) -> DataFrame:
    """Materialize each `block` with its `words` and `texts`, bucketed by `origin` partition id."""

    def serialize_blocks(batches: Batches) -> Batches:
        return (_serialize_block(batch, tokenizer) for batch in batches)

    texts_df = docs_df.select("doc_id", whole_text().alias("text"))
    blocks_df = map_batches(
        texts_df, serialize_blocks, "words array<string>, texts binary"
    ).withColumns(
        {"origin": F.spark_partition_id(), "block": F.monotonically_increasing_id()}
    )
    batch_size_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(block_bytes)}
    with changed_settings(docs_df.sparkSession, LOW_DISK_USAGE_CONF | batch_size_conf):
        return materialize_bucketed(blocks_df, "origin")


def _serialize_block(batch: pa.RecordBatch, tokenizer: Tokenizer) -> pa.RecordBatch:
    """Dictionary-encode a batch, storing `texts` as compressed Parquet that is opaque to Spark."""
    words = tokenizer.split(batch["text"])
    sink = pa.BufferOutputStream()
    dict_encoded = words.flatten().dictionary_encode()
    positions = to_list_array(dict_encoded.indices, get_list_offsets(words))
    pq.write_table(
        pa.table({"doc_id": batch["doc_id"], "positions": positions}),
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=["positions.list.element"],
    )
    distinct_words = to_list_array(
        dict_encoded.dictionary, np.array([0, len(dict_encoded.dictionary)])
    )
    return pa.record_batch(
        {"words": distinct_words, "texts": [sink.getvalue().to_pybytes()]}
    )


def _collect_ids(batches: Batches) -> Batches:
    for batch, offsets in _rebatch_on_list_boundaries(batches):
        for block in (batch[start:end] for start, end in pairwise(offsets)):
            word_token_ids = pc.replace_with_mask(
                block["ids"], block["ids"].is_null(), block["rare_ids"].flatten()
            )
            parquet_file = pq.ParquetFile(
                pa.BufferReader(block["texts"][0].as_buffer())
            )
            for texts in parquet_file.iter_batches(use_threads=False):
                ids = concat_token_ids(
                    word_token_ids.take(texts["positions"].flatten()),
                    get_list_offsets(texts["positions"]),
                )
                yield pa.record_batch({"doc_id": texts["doc_id"], "ids": ids})


def _collect_pieces(batches: Batches, separator: bytes) -> Batches:
    for batch, offsets in _rebatch_on_list_boundaries(batches):
        ids = _drop_null_elements(
            batch["ids"].flatten(), get_list_offsets(batch["ids"])[offsets]
        )
        pieces = batch["piece"].take(pc.index_in(ids.flatten(), batch["entry"]))
        text_bytes = pc.binary_join(
            _drop_null_elements(pieces, get_list_offsets(ids)), separator
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(offsets[:-1]),
                "text": [
                    text.decode(errors="replace") for text in text_bytes.to_pylist()
                ],
                "packed_ids": [
                    token_ids.values.to_numpy().astype("<i4").tobytes()
                    for token_ids in ids
                ],
            }
        )


def _drop_null_elements(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    null_indices = np.flatnonzero(values.is_null())
    return to_list_array(
        values.drop_null(), offsets - np.searchsorted(null_indices, offsets)
    )


def _rebatch_on_list_boundaries(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch `_explode_entries` output so no list is split, yielding batches and list offsets.

    A broadcast join preserves row order, so regrouping the rows needs no shuffle.
    """

    def concat_with_offsets(
        parts: list[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        if any(map(len, parts)):
            combined = pa.concat_batches(parts)
            positions = combined["position"].to_numpy()
            offsets = np.append(np.flatnonzero(positions == 0), len(combined))
            if offsets[0] or not np.array_equal(positions, places(offsets)):
                raise RuntimeError("The entries of a list arrived out of order")
            yield combined, offsets

    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["position"].to_numpy() == 0)
        if len(starts):
            yield from concat_with_offsets([*pending, batch[: starts[-1]]])
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    yield from concat_with_offsets(pending)
