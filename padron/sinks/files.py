"""Publish tables as named subfolders of an output folder.

Each writer reads back and returns the data it wrote. Publishing overwrites only the named table
and leaves the rest of the output folder unchanged.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from padron.storage import glob_paths

# Standard CSV quoting, no whitespace trimming, and microsecond-precision timestamps.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def publish(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing data."""
    path = f"{folder}/{name}"
    writer = rows.write.partitionBy(*partition_by).options(
        partitionOverwriteMode="static"
    )
    writer.parquet(path, mode="overwrite")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def publish_partition(
    rows: DataFrame, folder: str, name: str, column: str, day: date
) -> DataFrame:
    """Overwrite the `column` = `day` partition with `rows`, leaving other partitions unchanged."""
    published_rows = publish(rows, folder, f"{name}/{column}={day.isoformat()}")
    return published_rows.select(F.lit(day).alias(column), "*")


def has_partition(
    spark: SparkSession, folder: str, name: str, column: str, day: date
) -> bool:
    """Return whether `publish_partition` has completed for `day`."""
    return bool(
        glob_paths(spark, f"{folder}/{name}/{column}={day.isoformat()}/_SUCCESS")
    )


def publish_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    multi_line: bool = True,
    single_file: bool = False,
) -> DataFrame:
    """Write a table as UTF-8 CSV with a header, using options that round-trip losslessly.

    Disable `multi_line` if no value contains a line break, so files can be split for parallel
    reads. `single_file` writes through one task, so use it only for small tables.
    """
    path = f"{folder}/{name}"
    output_rows = rows.repartition(1) if single_file else rows
    output_rows.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    return read_csv(rows.sparkSession, path, rows.schema, multi_line)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool
) -> DataFrame:
    """Read a table written by `publish_csv`."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # Unquoted empty fields are always null; a unique nullValue sentinel keeps "" an empty string.
    return reader.csv(
        path, multiLine=multi_line, lineSep="\n", nullValue=uuid.uuid4().hex
    )


def publish_to_catalog(
    rows: DataFrame,
    folder: str,
    database: str,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a Parquet table and register it as `database.name`. The database must exist."""
    # Rebalance by the partition columns to avoid small files; Spark splits oversized partitions.
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).saveAsTable(
        f"{database}.{name}",
        format="parquet",
        mode="overwrite",
        path=f"{folder}/{name}",
        partitionOverwriteMode="static",
    )
    return rows.sparkSession.table(f"{database}.{name}")
