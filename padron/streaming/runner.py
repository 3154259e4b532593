"""Helpers for reading file streams and writing their micro-batches to stored tables."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from padron.session import STATE_STORE_SETTINGS, fallback_settings
from padron.sinks.keyed import KeyedTable
from padron.sources.spec import Source
from padron.sources.tables import stored_schema
from padron.storage import scratch_scope

BatchUpdater = Callable[[KeyedTable, DataFrame, int], None]

# A streaming query copies the session config on startup, so queries must start one at a time.
_START_LOCK = Lock()


def read_inbox_stream(spark: SparkSession, inbox: str, source: Source) -> DataFrame:
    """Stream raw rows from the Parquet files that arrive in `<inbox>/<source>`."""
    # By default, Spark skips files that are more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "100000d").schema(
        stored_schema(source)
    )
    return reader.parquet(f"{inbox}/{source.name}", recursiveFileLookup=True)


def drain(
    stream: DataFrame,
    output: str,
    name: str,
    keys: Sequence[str],
    mode: str = "update",
    update: BatchUpdater | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Write all available data from `stream` to the table `name`, and return the table.

    Each micro-batch is upserted as is, or passed to `update`, which may write a different `schema`.
    The checkpoint is stored alongside the table, so the next call resumes where this one stopped.
    A batch committed just before an interruption is skipped on replay. Unless the session
    configures its own state store, state is kept on disk rather than on the heap.
    """
    path = f"{output}/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch_df.sparkSession, path, keys)
        if table.has_applied(batch_id):
            # A replayed batch must still be evaluated so that Spark commits the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(batch_df.sparkSession):
                (update or KeyedTable.upsert)(table, batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/checkpoints/{name}")
        .trigger(availableNow=True)
    )
    with _START_LOCK, fallback_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    table = KeyedTable(stream.sparkSession, path, keys)
    if table.last_batch() is None:
        return stream.sparkSession.createDataFrame([], schema or stream.schema)
    return table.read()
