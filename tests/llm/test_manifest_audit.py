"""Tests for manifest audits, using synthetic documents and simulated data and manifest corruption."""

import pytest
from pyspark.sql import functions as F

from padron.llm.jobs.corpus import audit_copy
from padron.llm.manifest_audit import ManifestMismatchError, find_differences
from padron.llm.merkle import build_manifest
from tests.support import assert_same_rows, make_df

ROWS = [
    (doc_id, "a" if doc_id < 8 else None, f"texto {doc_id}") for doc_id in range(10)
]
ROWS += [
    (10, "b", "twice"),
    (10, "b", "twice"),
    (None, "c", None),
    (11, "a", "ñ" * 500_000),
]


def table(spark, rows):
    extra_columns = {
        "lang": F.lit("es"),
        "n_chars": F.length("text"),
        "leaf": F.lit("clashes"),
    }
    return make_df(spark, "doc_id source text", rows).withColumns(extra_columns)


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Write the manifest for ROWS and return its entries path and root hash."""
    manifest = build_manifest(table(spark, ROWS))
    output_dir = tmp_path_factory.mktemp("saved")
    manifest.entries().write.parquet(f"{output_dir}/entries")
    return f"{output_dir}/entries", manifest.root


def test_reordered_copy_has_no_differences(spark, tmp_path, saved):
    table(spark, ROWS[::-1]).write.parquet(f"{tmp_path}/documents.parquet")
    assert audit_copy(spark, *saved, str(tmp_path)).collect() == []


def test_detects_altered_missing_and_added_rows(spark, tmp_path, saved):
    changed_rows = [
        (0, "a", ""),
        (1, "b", "texto 1"),
        ROWS[3],
        (99, "a", "smuggled in"),
    ]
    table(spark, [*changed_rows, *ROWS[3:11], ROWS[-1]]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        audit_copy(spark, *saved, str(tmp_path)),
        [
            *((doc_id, 1, 1, "altered") for doc_id in (0, 1)),
            *((doc_id, 1, 0, "missing") for doc_id in (2, 10, None)),
            *((doc_id, 0, 1, "added") for doc_id in (3, 99)),
        ],
    )


@pytest.mark.parametrize(
    ("statement", "complaint"),
    [
        (
            "SELECT doc_id, if(doc_id = 4, root, leaf) AS leaf, proof FROM {entries}",
            "1 entries",
        ),
        ("SELECT * FROM {entries} WHERE doc_id IS DISTINCT FROM 4", "left out"),
        ("SELECT * FROM {entries} WHERE doc_id IS NOT NULL", "left out"),
        ("SELECT * FROM {entries} WHERE false", "left out"),
        (
            "SELECT * FROM {entries} UNION ALL SELECT * FROM {entries} WHERE doc_id = 5",
            "repeat",
        ),
    ],
)
def test_tampered_manifest_raises_mismatch_error(spark, saved, statement, complaint):
    entries_path, root = saved
    tampered_df = spark.sql(statement, entries=spark.read.parquet(entries_path))
    with pytest.raises(ManifestMismatchError, match=complaint):
        find_differences(tampered_df, root, table(spark, ROWS))


def test_empty_manifest_reports_all_rows_as_added(spark, saved):
    empty_df = spark.read.parquet(saved[0]).limit(0)
    docs = table(spark, ROWS[:1])
    assert_same_rows(find_differences(empty_df, None, docs), [(0, 0, 1, "added")])
    assert find_differences(empty_df, None, docs.limit(0)).collect() == []
