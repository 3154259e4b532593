"""Helpers for running vectorized text functions in Spark tasks and materializing the results."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.session import changed_settings
from padron.storage import materialize
from padron.workers import release_memory, ship_package

# Vectorized code needs tens of bytes of memory per byte of text, so batches are sliced.
SLICE_BYTES = 2 * 1024 * 1024

# Intermediate results are large: compress them well, and delete shuffle files once materialized.
LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.StringArray], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps an array of non-null texts to one result each.

    The function is broadcast, so caches on a bound method's instance are reused across tasks.
    """
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            pa.concat_arrays(
                [broadcast_func.value(texts[part]) for part in text_slices(texts)]
            )
            for texts in batches
        )
        release_memory()

    return F.arrow_udf(apply, return_type)


def text_slices(texts: pa.Array) -> list[slice]:
    """Return slices of about `SLICE_BYTES` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [0, *np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1, len(texts)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with settings that minimize disk usage."""
    with changed_settings(df.sparkSession, LOW_DISK_USAGE_CONF):
        return materialize(df)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as written in a DDL schema string."""
    return df.schema[column].dataType.simpleString()
