"""Scratch storage in the cluster's shared folder, and file system utilities for the jobs."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from padron.session import run_concurrently

# Stored as a Spark local property so that `run_concurrently` threads inherit it.
_SCRATCH_SCOPE_KEY = "padron.scratchScope"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a fresh folder under `spark.checkpoint.dir`, which every executor can reach."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="padron-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder, defaulting to a new scratch folder.

    The path is fully qualified because the catalog resolves relative paths against its own folder.
    """
    file_system, path = _get_filesystem_and_path(
        spark, output or new_scratch_folder(spark, "output")
    )
    return file_system.makeQualified(path).toString()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch table that is kept until its scope or the application ends.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    with _scoped_scratch_folder(spark) as folder:
        rows.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_union(dfs: Sequence[DataFrame], *partition_by: str) -> DataFrame:
    """Materialize the union of DataFrames with the same schema, writing each in a separate job."""
    spark, schema = dfs[0].sparkSession, dfs[0].schema
    with _scoped_scratch_folder(spark) as folder:
        writes = (
            partial(
                df.write.parquet,
                f"{folder}/step_part={index}",
                partitionBy=partition_by,
            )
            for index, df in enumerate(dfs)
        )
        run_concurrently(spark, writes)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so a join on that key shuffles only the other side.

    Spark supports bucketing only for catalog tables, so the table is registered temporarily.
    """
    spark = rows.sparkSession
    table_name = f"padron_step_{uuid.uuid4().hex}"
    limit_confs = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    with _scoped_scratch_folder(spark) as folder:
        writer = rows.write.bucketBy(
            min(int(spark.conf.get(conf)) for conf in limit_confs), key
        )
        writer.saveAsTable(table_name, "parquet", path=folder)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the tables materialized in this context in a new folder, and delete it on exit."""
    context = spark.sparkContext
    folder = new_scratch_folder(spark, "scope")
    outer_scope = context.getLocalProperty(_SCRATCH_SCOPE_KEY)
    context.setLocalProperty(_SCRATCH_SCOPE_KEY, folder)
    try:
        yield
    finally:
        context.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        file_system, path = _get_filesystem_and_path(spark, folder)
        file_system.delete(path, True)


class UniqueFolder:
    """A uniquely named folder under `parent`, owned exclusively by its creator."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self._file_system, self._path = _get_filesystem_and_path(
            spark, f"{parent}/{self.name}"
        )

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)


@contextmanager
def interim_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique folder under `parent` that is deleted on success and kept on failure."""
    folder = UniqueFolder(spark, parent, label)
    yield f"{parent}/{folder.name}"
    folder.remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern on any file system that Spark can read."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return [status.getPath().getName() for status in statuses]


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically. Raise `FileExistsError` if it already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, temp_location)
    with closing(file_system.create(path)) as stream:
        stream.write(content)
    if file_system.exists(_get_filesystem_and_path(spark, location)[1]):
        raise FileExistsError(location)
    rename(spark, temp_location, location)


def create_scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small scratch file that is deleted on application exit, and return its path."""
    file_system, folder = _get_filesystem_and_path(
        spark, new_scratch_folder(spark, "file")
    )
    path = folder.suffix(f"/{name}")
    with closing(file_system.create(path)) as stream:
        stream.write(content)
    file_system.deleteOnExit(folder)
    return file_system.makeQualified(path).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within the same file system."""
    file_system, path = _get_filesystem_and_path(spark, source)
    if not file_system.rename(path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def _scoped_scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch table folder that is deleted when its scope or the application ends."""
    scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    folder = (
        f"{scope}/step-{uuid.uuid4().hex}"
        if scope
        else new_scratch_folder(spark, "step")
    )
    file_system, path = _get_filesystem_and_path(spark, folder)
    yield file_system.makeQualified(path).toString()
    if not scope:
        file_system.deleteOnExit(path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
