"""Readers for loaded tables and the typed views used as job inputs."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import clean
from padron.functions.times import is_in_date_range, start_of_day
from padron.operators.dedup import LOAD_ORDER, drop_duplicate_rows, deduplicate_by_key
from padron.operators.reshape import union_all
from padron.operators.staging import (
    provides_column,
    read_columns,
    require_columns,
    typed_column,
)
from padron.sources.spec import Source

SUPPORTING_SCHEMAS = {
    "calendario": (
        "sesion_id bigint, taller_entry_id string, starts_at timestamp_ntz, ends_at timestamp_ntz"
    ),
    "comunas": "comuna_id bigint, comuna string, region string, hogares bigint",
    "export_files": (
        "file_id bigint, loaded_at timestamp_ntz, source string, file_name string, content binary"
    ),
    "match_reviews": (
        "pair_id bigint, left_row_id bigint, right_row_id bigint,"
        " reviewed_at timestamp_ntz, is_match boolean"
    ),
}

Sources = Source | Sequence[Source]


def stored_schema(source: Source) -> str:
    """Return the DDL schema of a loaded source table: row ID, load time and raw export columns."""
    types = {source.row_id: "bigint", "loaded_at": "timestamp_ntz"}
    types |= {field.name: field.kind.stored_as for field in source.fields}
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


class Tables:
    """Reader for the tables in `folder`, each stored as `<name>.parquet`.

    `rows`, `current`, `originals` and `activities` return only the requested columns, cleaned
    and typed, to avoid scanning, parsing or shuffling the rest. See `read_columns` for the
    available names. Multiple sources are unioned, with nulls where a source lacks a column.

    `loaded_before` reads the sources as of the start of that day. `loaded_from` restricts them
    to rows loaded on or after that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        loaded_before: date | None = None,
        loaded_from: date | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.loaded_before = loaded_before
        self.loaded_from = loaded_from

    def table(self, name: str) -> DataFrame:
        """Read a supporting table: calendario, comunas, export_files or match_reviews."""
        return self.spark.read.schema(SUPPORTING_SCHEMAS[name]).parquet(
            self._path(name)
        )

    def raw(self, source: Source) -> DataFrame:
        """Read a source's raw, unparsed rows."""
        rows = self.spark.read.schema(stored_schema(source)).parquet(
            self._path(source.name)
        )
        if self.loaded_before:
            rows = rows.filter(F.col("loaded_at") < start_of_day(self.loaded_before))
        if self.loaded_from:
            rows = rows.filter(F.col("loaded_at") >= start_of_day(self.loaded_from))
        return (
            rows
            if source.row_id == "row_id"
            else rows.withColumn("row_id", rows[source.row_id])
        )

    def verified(self, source: Source) -> DataFrame:
        """Like `raw`, but raises if the files lack a declared column instead of reading nulls."""
        require_columns(self.spark.read.parquet(self._path(source.name)), source)
        return self.raw(source)

    def per_source(
        self,
        sources: Sequence[Source],
        operator: Callable[[DataFrame, Source], DataFrame],
    ) -> DataFrame:
        """Apply `operator` to each source's raw rows and union the results, tagged by `source`."""
        return union_all(
            operator(self.raw(source), source).select(
                F.lit(source.name).alias("source"), "*"
            )
            for source in sources
        )

    def rows(self, sources: Sources, *columns: str) -> DataFrame:
        """Return all rows, including older versions and duplicates."""
        return _union_sources(
            sources, columns, lambda s, names: read_columns(self.raw(s), s, names)
        )

    def current(self, sources: Sources, *columns: str) -> DataFrame:
        """Return the latest version of each record."""
        return _union_sources(
            sources,
            columns,
            lambda s, names: _deduplicate_records(self.raw(s), s, names),
        )

    def originals(self, sources: Sources, *columns: str) -> DataFrame:
        """Return the earliest version of each record."""
        return _union_sources(
            sources,
            columns,
            lambda s, names: _deduplicate_records(self.raw(s), s, names, False),
        )

    def activities(
        self,
        sources: Sources,
        *columns: str,
        during: tuple[date, date] | None = None,
        keep_copies: bool = False,
    ) -> DataFrame:
        """Return current records with a valid event time, excluding waiting room rows.

        `during` is a date range with an exclusive end. Jobs that only use distinct values can set
        `keep_copies` to skip the deduplication shuffle for sources without a record key.
        """

        def read_activities(source: Source, names: list[str]) -> DataFrame:
            raw = self.raw(source)
            required_columns = _unique(*names, "event_time", "waiting")
            if during and not source.record_key:
                # Exact duplicates, unlike versions, share an event time, so filtering first is safe.
                raw = raw.filter(
                    is_in_date_range(typed_column(source, "event_time"), *during)
                )
            read = (
                read_columns
                if keep_copies and not source.record_key
                else _deduplicate_records
            )
            rows = read(raw, source, required_columns).filter(
                "event_time IS NOT NULL AND NOT waiting"
            )
            if during:
                rows = rows.filter(is_in_date_range(F.col("event_time"), *during))
            return rows.select(*names)

        return _union_sources(sources, columns, read_activities)

    def sessions(self) -> DataFrame:
        """Return calendar sessions that have a workshop ID and a `start` before their `end`."""
        return (
            self.table("calendario")
            .select(
                "sesion_id",
                clean("taller_entry_id").alias("taller_entry_id"),
                F.col("starts_at").alias("start"),
                F.col("ends_at").alias("end"),
            )
            .filter(
                F.col("taller_entry_id").isNotNull() & (F.col("start") < F.col("end"))
            )
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _deduplicate_records(
    raw: DataFrame, source: Source, names: list[str], newest: bool = True
) -> DataFrame:
    if not source.record_key:
        return read_columns(
            drop_duplicate_rows(raw, source.columns, newest), source, names
        )
    rows = read_columns(raw, source, _unique(*names, source.record_key, *LOAD_ORDER))
    return deduplicate_by_key(rows, source.record_key, newest).select(*names)


def _union_sources(
    sources: Sources,
    columns: Sequence[str],
    read_source: Callable[[Source, list[str]], DataFrame],
) -> DataFrame:
    if isinstance(sources, Source):
        return read_source(sources, list(columns))
    source_dfs = (
        read_source(s, [name for name in columns if provides_column(s, name)])
        for s in sources
    )
    return union_all(source_dfs).select(*columns)


def _unique(*names: str) -> list[str]:
    return list(dict.fromkeys(names))
