"""Running the library's own array code inside Spark's tasks."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from padron.storage import create_scratch_file

Batches = Iterator[pa.RecordBatch]

_SHIP_LOCK = Lock()


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """`mapInArrow` for a function that uses this library."""
    ship_package(rows.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        release_memory()

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def release_memory() -> None:
    """Hand freed memory back to the system, since Spark keeps a worker alive after its task."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def ship_package(spark: SparkSession) -> None:
    """Let executors import the library even if only the submitting machine has it."""
    with _SHIP_LOCK:
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package = Path(__file__).resolve().parent
    if not package.is_dir():
        return  # It came as an archive with --py-files, which executors get too.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    spark = SparkSession.builder.getOrCreate()
    context.addPyFile(
        create_scratch_file(spark, f"{package.name}-tasks.zip", content.getvalue())
    )
