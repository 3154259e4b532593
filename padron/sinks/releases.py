"""Publish multiple tables atomically, so readers see all of a run's changes or none.

A run writes plain Parquet to a new folder under `<output>/tables`, then commits by renaming a JSON
manifest to `<output>/releases/<number>.json`. The manifest lists every table's folders, reusing
the previous release's folders for unchanged tables and partitions. Readers use the highest release
number. Files are never overwritten, so an interrupted run leaves the latest release intact and
readers of earlier releases can finish. `unused_folders` lists the folders that can be deleted.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from padron import storage
from padron.functions.numbers import table_checksum
from padron.session import run_concurrently
from padron.sinks.files import publish_csv, read_csv


class ReleaseNotFoundError(FileNotFoundError):
    """Raised when the output folder has no release containing the requested table."""


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of a set of tables. Release 0 is the empty initial state.

    `tables` holds each table's schema, format and partition folders; `notes` holds writer metadata.
    """

    spark: SparkSession
    output: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @staticmethod
    def current(spark: SparkSession, output: str) -> "Release":
        """Load the latest committed release in an output folder."""
        output = storage.resolve_output_folder(spark, output)
        names = storage.list_folder(spark, f"{output}/releases")
        numbers = [
            int(name.partition(".")[0])
            for name in names
            if re.match(r"\d+\.json$", name)
        ]
        return (
            Release.numbered(spark, output, max(numbers))
            if numbers
            else Release(spark, output)
        )

    @staticmethod
    def numbered(spark: SparkSession, output: str, number: int) -> "Release":
        """Load a published release by number."""
        manifest = storage.read_file(spark, f"{output}/releases/{number}.json")
        return Release(spark, output, number, **json.loads(manifest))

    def table(self, name: str, template: DataFrame | None = None) -> DataFrame:
        """Read a table. If missing, return an empty one with `template`'s schema, or else raise."""
        if name not in self.tables:
            if template is None:
                raise ReleaseNotFoundError(
                    f"{self.output} has no published table {name}"
                )
            return self.spark.createDataFrame([], template.schema).limit(0)
        schema = StructType.fromDDL(self.tables[name]["schema"])
        folders = self.folders(name)
        if self.tables[name]["format"] == "csv":
            return read_csv(self.spark, *folders, schema, multi_line=False)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.output}/tables"
        )
        return reader.parquet(*folders).select(*schema.names)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, for use by non-Spark readers."""
        return [
            f"{self.output}/tables/{path}"
            for path in self.tables[name]["folders"].values()
        ]

    def unused_folders(self, keep_last: int) -> Iterator[str]:
        """Find folders of past or aborted runs unreferenced by the latest `keep_last` releases."""
        numbers = range(self.number, 0, -1)[: max(keep_last, 1)]
        retained = [
            Release.numbered(self.spark, self.output, number) for number in numbers
        ]
        referenced_paths = {
            path
            for release in retained
            for name in release.tables
            for path in release.folders(name)
        }
        ancestor_paths = {
            path.rsplit("/", levels)[0]
            for path in referenced_paths
            for levels in (1, 2)
        }
        in_progress_prefix = f"written_by={self.number + 1}-"

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in storage.list_folder(self.spark, folder):
                path = f"{folder}/{name}"
                if path in ancestor_paths:
                    yield from find_unreferenced(path)
                elif path not in referenced_paths and not name.startswith(
                    ("_", in_progress_prefix)
                ):
                    yield path

        return find_unreferenced(f"{self.output}/tables")

    def register(self, prefix: str = "") -> None:
        """Register each table as a temporary view."""
        for name in self.tables:
            self.table(name).createOrReplaceTempView(f"{prefix}{name}")

    def draft(self, keep_tables: bool = True) -> "Draft":
        """Start the next release, inheriting this one's tables and notes if `keep_tables`."""
        inherited = (dict(self.tables), dict(self.notes)) if keep_tables else ({}, {})
        number = self.number + 1
        run_folder = storage.UniqueFolder(
            self.spark, f"{self.output}/tables", f"written_by={number}"
        )
        return Draft(
            self.spark, self.output, number, *inherited, base=self, home=run_folder
        )


@dataclass(frozen=True, kw_only=True)
class Draft(Release):
    """An uncommitted release, visible only to its writer. Tables may be written concurrently."""

    base: Release
    home: storage.UniqueFolder

    def write(self, name: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Replace a table and read it back. Partition values (`by`) must be path-safe, not null."""
        rows, observation = _observe_fingerprint(rows)
        self._describe(
            name, rows, self._store(name, rows, by), content=observation.get["content"]
        )
        return self.table(name)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Call `write` for multiple tables concurrently."""
        return run_concurrently(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def write_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table stored as CSV. Values must not contain line breaks."""
        rows, observation = _observe_fingerprint(rows)
        folder = self._folder(name)
        publish_csv(rows, f"{self.output}/tables", folder, multi_line=False)
        self._describe(name, rows, {"": folder}, "csv", observation.get["content"])
        return self.table(name)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        by: str,
        partition_values: Iterable,
        sort_by: Sequence[str] = (),
        in_place: DataFrame | None = None,
    ) -> None:
        """Replace the partitions whose `by` value is in `partition_values` with `rows`.

        `in_place` holds extra rows read directly from the table's files, which skip the shuffle.
        """
        replaced = set(map(str, partition_values))
        # Rebalance by the partition column to avoid small files; Spark splits oversized partitions.
        output_rows = rows.hint("rebalance", by)
        if in_place is not None:
            output_rows = output_rows.unionByName(in_place)
        output_rows = output_rows.sortWithinPartitions(by, *sort_by)
        written = self._store(name, output_rows, by) if replaced else {}
        if not written.keys() <= replaced:
            raise ValueError(
                f"{name} got rows for other partitions: {written.keys() - replaced}"
            )
        existing = self.tables.get(name, {}).get("folders", {})
        retained = {
            value: folder for value, folder in existing.items() if value not in replaced
        }
        self._describe(name, rows, retained | written)

    def publish(self) -> Release:
        """Commit the draft and return the new release, or return the base release if unchanged.

        If two runs start from the same release, the second to commit fails.
        """
        if self.base.number and _content_signature(self) == _content_signature(
            self.base
        ):
            self.home.remove()
            return self.base
        manifest = json.dumps(
            {"tables": self.tables, "notes": self.notes}, indent=1
        ).encode()
        storage.create_file(
            self.spark, f"{self.output}/releases/{self.number}.json", manifest
        )
        return Release(
            self.spark, self.output, self.number, dict(self.tables), dict(self.notes)
        )

    def _store(self, name: str, rows: DataFrame, by: str | None) -> dict[str, str]:
        folder = self._folder(name)
        path = f"{self.output}/tables/{folder}"
        rows.write.parquet(path, partitionBy=by, compression="zstd")
        if not by:
            return {"": folder}
        partition_folders = (
            entry
            for entry in storage.list_folder(self.spark, path)
            if entry.startswith(f"{by}=")
        )
        return {
            entry.partition("=")[2]: f"{folder}/{entry}" for entry in partition_folders
        }

    def _folder(self, table: str) -> str:
        """Return a Hive-style partition path, so one scan can read folders from multiple runs."""
        return f"{self.home.name}/written_as={table}"

    def _describe(
        self,
        name: str,
        rows: DataFrame,
        folders: dict,
        file_format: str = "parquet",
        content: str = "",
    ) -> None:
        schema = rows.schema.toNullable().toDDL()
        self.tables[name] = dict(
            schema=schema, format=file_format, folders=folders, content=content
        )


def _observe_fingerprint(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the table checksum during the write."""
    observation = Observation()
    return (
        rows.observe(observation, table_checksum(rows.columns).alias("content")),
        observation,
    )


def _content_signature(release: Release) -> tuple[dict, dict]:
    tables = release.tables.items()
    return {
        name: (t["schema"], t["content"] or t["folders"]) for name, t in tables
    }, release.notes
