"""Round-trip tests for sinks and storage. All test data is synthetic."""

import re
import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from padron import storage
from padron.sinks.files import publish_csv
from padron.sinks.releases import ReleaseNotFoundError, Release
from tests.support import assert_same_rows, make_df

COLUMNS = "key note day time amount flag"
TEXTS = [
    'a,"b"',
    "\\",
    '\\"',
    " 007 ",
    "#ñ🌻",
    "null",
    "",
    "dos\r\nlíneas\n",
    "'; --",
    "x" * 70_000,
]
ROWS = [
    (
        f"k{n}",
        note,
        date(1900, 1, 1),
        datetime(2024, 9, 8, 0, 30, 0, n),
        Decimal("1.50"),
        n > 3,
    )
    for n, note in enumerate(TEXTS)
] + [("empty", None, None, None, None, None)]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trips_and_overwrites_previous_export(spark, tmp_path, single_file):
    df = make_df(spark, COLUMNS, ROWS)
    publish_csv(df.withColumn("key", F.lit("old")), str(tmp_path), "export")
    assert_same_rows(
        publish_csv(df, str(tmp_path), "export", single_file=single_file), ROWS
    )
    assert (len(list(tmp_path.glob("export/*.csv"))) == 1) == single_file


def test_releases_provide_atomic_publish_and_snapshot_isolation(spark, tmp_path):
    def create_draft(rows, **notes):
        draft = Release.current(spark, str(tmp_path)).draft()
        draft.write("table", make_df(spark, COLUMNS, rows))
        draft.notes.update(notes)
        return draft

    unpublished = create_draft(ROWS)
    with pytest.raises(ReleaseNotFoundError):
        Release.current(spark, str(tmp_path)).table("table")
    snapshot_df = unpublished.publish().table("table")
    assert (
        create_draft(ROWS[::-1]).publish().number
        == 1
        == len(list(tmp_path.glob("tables/*")))
    )
    first_draft = create_draft(ROWS[:2], by="winner")
    conflicting_draft = create_draft(ROWS[:3])
    first_draft.publish()
    with pytest.raises(FileExistsError):
        conflicting_draft.publish()
    current = Release.current(spark, str(tmp_path))
    assert (current.number, current.notes) == (2, {"by": "winner"})
    assert_same_rows(current.table("table"), ROWS[:2])
    assert_same_rows(snapshot_df, ROWS)


def test_draft_replaces_only_specified_partitions(spark, tmp_path):
    draft = Release.current(spark, str(tmp_path)).draft()
    draft.write(
        "table", make_df(spark, "part n", [("01", 1), ("b", 2), ("c", 3)]), by="part"
    )
    draft = draft.publish().draft()
    updates_df = make_df(spark, "part n", [("b", 4)])
    draft.replace_partitions("table", updates_df, "part", ["b", "c"])
    assert_same_rows(draft.publish().table("table"), [("01", 1), ("b", 4)])
    with pytest.raises(ValueError, match="other partitions"):
        draft.replace_partitions("other", updates_df, "part", ["c"])


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_df, _ = storage.materialize_all(outer_df, outer_df)
    assert (
        not storage.glob_paths(spark, scoped_df.inputFiles()[0])
        and outer_df.count() == 3
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file
