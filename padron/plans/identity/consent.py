"""Erasure of individuals who opted out (declined the terms) from stored copies of the tables.

A stored table is a folder of versions, each valid once Spark has written its `_SUCCESS` marker.
Readers use the unfiltered `whole` version until an `erased` version is complete, after which the
`whole` version is deleted. Later loads and opt-outs add new erased versions, and readers use the
latest. Opt-outs are recomputed from the input tables on every run, so no list of erased email
addresses is retained.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from padron.functions.numbers import table_checksum
from padron.operators.dedup import LOAD_ORDER
from padron.operators.identity import (
    assign_person_ids,
    identity_join_key,
    materialize_keys,
)
from padron.operators.joins import dimension_join, skew_join
from padron.operators.reshape import union_all
from padron.operators.staging import provides_column, read_columns, typed_column
from padron.session import run_concurrently
from padron.sources.programme import ENCUESTAS, SOURCES
from padron.sources.spec import Source
from padron.sources.tables import Tables, stored_schema
from padron.storage import (
    interim_folder,
    glob_paths,
    materialize,
    resolve_output_folder,
)

PERSONAL_SOURCES = (*SOURCES, ENCUESTAS)

_LOAD_KEYS = ["source", "loaded_at"]


class IncompleteErasureError(RuntimeError):
    """The latest versions are erased, but `folders` from earlier runs still contain erased rows."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Delete what earlier runs left, then run again: {', '.join(folders)}"
        )
        self.folders = folders


def consent_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the tables, erase opted-out individuals from the copies and return counts per load.

    The input tables are never modified. An interrupted run leaves the stored tables readable, and
    a rerun resumes from there. Rerun as new loads arrive, passing the full load history. A run only
    deletes copies that it created: if copies from an earlier run still contain rows to erase, it
    finishes every table and then raises `IncompleteErasureError` with the folders to delete.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    opted_out_keys = find_opted_out_keys(tables)

    def for_each_table(func, *args) -> list:
        return run_concurrently(
            spark, [partial(func, tables, s, *args) for s in PERSONAL_SOURCES]
        )

    for_each_table(_require_all_loads, folder)
    for_each_table(_store_and_erase, folder, opted_out_keys)
    if unerased_folders := sum(
        for_each_table(_find_unerased_folders, folder, opted_out_keys), []
    ):
        raise IncompleteErasureError(unerased_folders)
    return _count_by_load(tables, folder, opted_out_keys)


def find_opted_out_keys(tables: Tables) -> DataFrame:
    """Return each `key` and `person_id` of individuals whose latest non-null consent is false."""
    # Rows without a member id have a single key, so sources without that column add no links.
    member_id_sources = [
        source for source in PERSONAL_SOURCES if provides_column(source, "member_id")
    ]
    rows = materialize(
        tables.rows(
            member_id_sources, *LOAD_ORDER, "member_id", "email", "acepta_terminos"
        )
    )
    keys = materialize_keys(rows)
    opted_out_people = (
        assign_person_ids(rows.filter("acepta_terminos IS NOT NULL"), keys)
        .groupBy("person_id")
        .agg(F.max_by("acepta_terminos", F.struct(*LOAD_ORDER)).alias("accepts"))
        .filter("NOT accepts")
    )
    return materialize(
        skew_join(keys, opted_out_people, ["person_id"], "left_semi", ["key"])
    )


def erase(raw: DataFrame, source: Source, refusals: DataFrame) -> DataFrame:
    """Drop the raw rows whose identity `key` is in `refusals`, leaving other rows unchanged."""
    null_member_id = F.lit(None).cast("string").alias("member_id")
    member_id = (
        typed_column(source, "member_id")
        if provides_column(source, "member_id")
        else null_member_id
    )
    keyed_rows = raw.select(
        F.struct("*").alias("row"), member_id, typed_column(source, "email")
    )
    keyed_rows = keyed_rows.select("row", identity_join_key().alias("key"))
    salt_columns = [f"row.{source.row_id}"]
    retained = dimension_join(
        keyed_rows, refusals.select("key"), ["key"], "left_anti", salt_columns
    )
    return retained.select("row.*")


def read_stored_table(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a source's `consent_erasure` output: the latest `erased` version, or else `whole`."""
    table_dir = f"{folder}/{source.name}"
    versions = _list_complete_versions(
        spark, table_dir, "erased"
    ) or _list_complete_versions(spark, table_dir, "whole")
    if not versions:
        raise FileNotFoundError(f"Nothing has been stored in {table_dir}")
    return _read_version(spark, source, versions[-1])


def _require_all_loads(tables: Tables, source: Source, folder: str) -> None:
    """Raise if the input table is missing a stored row, since a new version would lose it."""
    if _list_complete_versions(tables.spark, f"{folder}/{source.name}", "*"):
        stored = read_stored_table(tables.spark, folder, source)
        if not stored.join(
            tables.raw(source), [source.row_id, "loaded_at"], "left_anti"
        ).isEmpty():
            raise ValueError(
                f"{folder} holds the erasure of other tables; name a new folder"
            )


def _store_and_erase(
    tables: Tables, source: Source, folder: str, refusals: DataFrame
) -> None:
    """Write a new erased version, unless the latest one already has the same content."""
    spark = tables.spark
    table_dir = f"{folder}/{source.name}"
    erased_versions = _list_complete_versions(spark, table_dir, "erased")
    with interim_folder(spark, table_dir, "whole") as full_copy_path:
        rows = tables.raw(source).select(
            *StructType.fromDDL(stored_schema(source)).names
        )
        if not _list_complete_versions(spark, table_dir, "*"):
            _write_version(rows, full_copy_path)
            rows = _read_version(spark, source, full_copy_path)
        retained = erase(rows, source, refusals)
        if not erased_versions or _content_fingerprint(
            retained
        ) != _content_fingerprint(_read_version(spark, source, erased_versions[-1])):
            version_number = (
                int(erased_versions[-1].split("-")[-2]) + 1 if erased_versions else 1
            )
            _write_version(
                retained, f"{table_dir}/erased-{version_number:06d}-{uuid.uuid4().hex}"
            )


def _find_unerased_folders(
    tables: Tables, source: Source, folder: str, refusals: DataFrame
) -> list[str]:
    """List stale version folders that contain rows to erase, and incomplete ones that might."""
    spark = tables.spark
    table_dir = f"{folder}/{source.name}"
    *superseded, latest = _list_complete_versions(spark, table_dir, "erased")
    compliant_versions = {latest}
    for version in superseded:
        rows = _read_version(spark, source, version)
        if erase(rows, source, refusals).count() == rows.count():
            compliant_versions.add(version)
    return [
        v
        for v in glob_paths(spark, f"{table_dir}/{{whole,erased}}-*")
        if v not in compliant_versions
    ]


def _content_fingerprint(df: DataFrame) -> str:
    return df.agg(table_checksum(df.columns)).first()[0]


def _write_version(df: DataFrame, path: str) -> None:
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )


def _read_version(spark: SparkSession, source: Source, path: str) -> DataFrame:
    return spark.read.schema(stored_schema(source)).parquet(path)


def _list_complete_versions(spark: SparkSession, home: str, kind: str) -> list[str]:
    """List the version folders that have a `_SUCCESS` marker, oldest first."""
    markers = glob_paths(spark, f"{home}/{kind}-*/_SUCCESS")
    return [marker.removesuffix("/_SUCCESS") for marker in markers]


def _count_by_load(tables: Tables, folder: str, refusals: DataFrame) -> DataFrame:
    """Count stored and erased rows per load, raising if they don't reconcile with the input."""
    input_rows = tables.rows(
        PERSONAL_SOURCES, *_LOAD_KEYS, "row_id", "member_id", "email"
    )
    expected_counts = (
        dimension_join(
            input_rows.withColumn("key", identity_join_key()), refusals, ["key"]
        )
        .groupBy(*_LOAD_KEYS)
        .agg(
            F.count_if(F.isnull("person_id")).alias("to_keep"),
            F.count("person_id").alias("rows_erased"),
            F.count_distinct("person_id").alias("individuals_erased"),
        )
    )
    stored = union_all(
        read_columns(
            read_stored_table(tables.spark, folder, source), source, _LOAD_KEYS
        )
        for source in PERSONAL_SOURCES
    )
    n_stored = F.zeroifnull("count")
    mismatch_error = F.raise_error(
        f"{folder} holds the erasure of other tables; name a new folder"
    )
    return materialize(
        expected_counts.join(
            stored.groupBy(*_LOAD_KEYS).count(), _LOAD_KEYS, "full"
        ).select(
            *_LOAD_KEYS,
            F.when(n_stored == F.col("to_keep"), n_stored)
            .otherwise(mismatch_error)
            .alias("rows_kept"),
            "rows_erased",
            "individuals_erased",
        )
    )
