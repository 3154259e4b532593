import hashlib
import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest

from padron.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from padron.llm.jobs.corpus import exact_copy_report
from padron.plans.statements import get_job_sql
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows

WHITESPACE_ROWS = [
    (20, "a b"),
    (21, "a \t\r\nb"),
    (22, "a\x0bb"),
    (23, " a b"),
    (24, "a b"),
    (25, "A b"),
]
HOT_KEY_ROWS = [(doc_id, "much copied") for doc_id in [None, 100, *range(100, 400)]]
ROWS = (
    EDGE_CASE_ROWS
    + WHITESPACE_ROWS
    + HOT_KEY_ROWS
    + [(doc_id, f"text {doc_id // 2}") for doc_id in range(500, 900)]
)


def run_reference_sql(table: pa.Table) -> list[tuple]:
    conn = duckdb.connect().register("documents", table)
    return conn.sql(get_job_sql(exact_copy_report)).fetchall()


def test_report_matches_reference_sql(spark, sample_dir):
    table = spark.read.parquet(f"{sample_dir}/documents.parquet").toArrow()
    assert_same_rows(exact_copy_report(spark, sample_dir), run_reference_sql(table))


def test_report_matches_python_reference(spark, sample_dir, sample_rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in sample_rows:
        ids_by_digest[
            hashlib.sha256(re.sub("[ \t-\r]+", " ", text).encode()).hexdigest()
        ].append(doc_id)
    expected = [
        (doc_id, min(group), len(group), doc_id == min(group), digest)
        for digest, group in ids_by_digest.items()
        for doc_id in group
    ]
    assert_same_rows(exact_copy_report(spark, sample_dir), expected)


@pytest.mark.parametrize("counters", [1, 8, None])
def test_hot_key_split_does_not_affect_results(spark, counters):
    docs = documents(spark, ROWS)
    expected = run_reference_sql(docs.toArrow())
    assert_same_rows(find_exact_duplicates(docs, counters), expected)
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(1)
    stream = [b"%d" % rng.paretovariate(0.4) for _ in range(5000)]
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=300)
    summary = dict(
        zip(*pa.Table.from_batches(misra_gries(batches, 20)).to_pydict().values())
    )
    assert len(summary) <= 20
    for value, count in Counter(stream).items():
        assert count - 5000 / 21 <= summary.get(value, 0) <= count


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        find_exact_duplicates(docs).collect()
        == drop_exact_duplicates(docs).collect()
        == []
    )
