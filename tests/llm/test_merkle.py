"""Tests for Merkle tree manifests. The corrupted copies are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from padron.llm import merkle
from padron.llm.jobs.corpus import dataset_manifest, verify_copy
from padron.llm.merkle import FIELDS, build_manifest
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows

SAMPLE_FIELDS = ("doc_id", "source", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict, fields=FIELDS) -> str:
    values = [row[name] for name in fields]
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // span, arity)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def brute_force(rows: list[dict], arity: int = 3, fields=FIELDS):
    by_source = defaultdict(list)
    for row in rows:
        source_key = row["source"] is not None, (row["source"] or "").encode()
        by_source[source_key].append(
            (row["doc_id"] is not None, row["doc_id"], hash_leaf(row, fields))
        )
    groups = [sorted(by_source[source_key]) for source_key in sorted(by_source)]
    trees = [build_merkle_tree([leaf for *_, leaf in group], arity) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for (_, doc_id, leaf), proof in zip(group, proofs):
            yield doc_id, leaf, subroot, root, proof + subroot_proof


def test_manifest_matches_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert_same_rows(dataset_manifest(spark, sample_dir), brute_force(rows))


@pytest.mark.parametrize("arity", [2, 5])
def test_handles_edge_cases_and_source_spanning_range_partitions(
    spark, monkeypatch, arity
):
    monkeypatch.setattr(merkle, "_tasks_for", lambda nodes: 5)
    rows = [*EDGE_CASE_ROWS, *((100 - i, str(i)) for i in range(30))]
    sources = ["hot"] * (len(rows) - 7) + [None, None, "", "z", "é", "￿", "😀"]
    docs = documents(spark, rows, source=sources, index=sources, tree=sources)
    expected = brute_force(
        [row.asDict() for row in docs.collect()], arity, SAMPLE_FIELDS
    )
    result_df = build_manifest(docs, arity, SAMPLE_FIELDS).verify(docs)
    assert_same_rows(result_df, [(*entry, entry[3], True) for entry in expected])


def test_only_changed_moved_or_missing_rows_fail_verification(spark, tmp_path):
    docs = documents(spark, [(n, "texto") for n in range(6)], source=["a"] * 6)
    docs = docs.withColumns({"lang": F.lit("es"), "n_chars": F.length("text")})
    corrupted_df = docs.filter("doc_id != 3").withColumns(
        {
            "text": F.expr("if(doc_id = 1, NULL, text)"),
            "source": F.expr("if(doc_id = 2, 'b', source)"),
        }
    )
    docs.write.parquet(f"{tmp_path}/given/documents.parquet")
    corrupted_df.write.parquet(f"{tmp_path}/copy/documents.parquet")
    failed_df = verify_copy(spark, f"{tmp_path}/given", f"{tmp_path}/copy").filter(
        "NOT verified"
    )
    result_df = failed_df.select("doc_id", F.isnull("folded_root"))
    assert_same_rows(result_df, [(1, False), (2, False), (3, True)])


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    docs = documents(spark, [(7, "ñ")], source=[None])
    leaf = digest("1:7-2:ñ")
    manifest = build_manifest(docs, fields=SAMPLE_FIELDS)
    assert_same_rows(manifest.entries(), [(7, leaf, leaf, leaf, [])])
    empty_manifest = build_manifest(docs.limit(0), fields=SAMPLE_FIELDS)
    assert empty_manifest.root is None and empty_manifest.verify(docs).collect() == []
