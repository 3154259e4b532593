"""Split large archives into byte ranges that tasks can read in parallel.

A task starting mid-file cannot distinguish a real record from one embedded in another's payload.
Each task therefore scans its split speculatively, recording the first record boundary it finds
and the boundary at which the scan exits the split. These results, one per split, are then chained
from the start of the file. A scan that starts where the previous one ended is correct; in the rare
case of a mismatch, the split is rescanned from the correct offset. The resulting ranges contain
exactly the same records and gaps as a sequential read.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.warc_records import find_next_boundary
from padron.workers import Batches, map_batches


class SplitBoundaries(NamedTuple):
    """A split's end offset and the record boundaries where its speculative scan starts and ends."""

    split_end: int
    enters: int
    leaves: int


def stretches(files: DataFrame, split_bytes: int, max_record_bytes: int) -> DataFrame:
    """Compute (`path`, `start`, `stop`) read ranges from each file's `path` and `length`.

    A file of at most `split_bytes` becomes a single range without being opened.
    """

    def scan_splits(batches: Batches) -> Batches:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values()):
                with open_archive(path) as file:
                    boundaries = find_split_boundaries(
                        file, max_record_bytes, start, start + split_bytes
                    )
                yield pa.RecordBatch.from_pylist(
                    [{"path": path, **boundaries._asdict()}]
                )

    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    length = F.col("length")
    zero = F.lit(0).cast("long")
    splits = (
        files.filter(length > split_bytes)
        .select(
            "path",
            F.explode(F.sequence(zero, length - 1, F.lit(split_bytes))).alias("start"),
        )
        .repartition(n_partitions, "path", "start")
    )
    split_ranges = (
        map_batches(
            splits, scan_splits, "path string, split_end long, enters long, leaves long"
        )
        .groupBy("path")
        .applyInArrow(
            lambda scans: _compute_read_ranges(scans, max_record_bytes),
            "path string, start long, stop long",
        )
        .repartition(n_partitions, "path", "start")
    )
    whole_file_ranges = files.filter(length <= split_bytes).select("path", zero, length)
    return split_ranges.union(whole_file_ranges)


def find_split_boundaries(
    file: pa.NativeFile, max_record_bytes: int, start: int, end: int
) -> SplitBoundaries:
    """Find the record boundaries of the split [`start`, `end`), ignoring all preceding bytes."""
    first_boundary = (
        find_next_boundary(file, max_record_bytes, start, start) if start else 0
    )
    return SplitBoundaries(
        end,
        first_boundary,
        find_next_boundary(file, max_record_bytes, first_boundary, end),
    )


def chain(
    file: pa.NativeFile, max_record_bytes: int, boundaries: Iterable[SplitBoundaries]
) -> Iterator[tuple[int, int]]:
    """Yield contiguous (start, stop) read ranges from the boundaries of all splits in a file."""
    start = 0
    for split_end, scan_start, scan_stop in sorted(boundaries):
        if start < split_end:
            stop = (
                scan_stop
                if scan_start == start
                else find_next_boundary(file, max_record_bytes, start, split_end)
            )
            yield start, stop
            start = stop


def open_archive(uri: str) -> pa.NativeFile:
    """Open a file listed by Spark. The file system must be supported by Arrow."""
    file_system, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), "/:@")
    )
    return file_system.open_input_file(path)


def _compute_read_ranges(scans: pa.Table, max_record_bytes: int) -> pa.Table:
    path = scans["path"][0].as_py()
    boundaries = (
        SplitBoundaries(**row)
        for row in scans.select(SplitBoundaries._fields).to_pylist()
    )
    with open_archive(path) as file:
        starts, stops = zip(*chain(file, max_record_bytes, boundaries))
    return pa.table({"path": [path] * len(starts), "start": starts, "stop": stops})
