import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from padron.cli import find_jobs
from padron.llm import jobs
from padron.llm.tasks import store
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(200)}
    # "zlurp" is a synthetic toxic term.
    toxic = {
        doc_id: f"{generate_text(doc_id, 120)} zlurp zlurp"
        for doc_id in range(200, 240)
    }
    unknown_language = {300: None, 301: "", 302: "12 34", 303: "日本語の文章"}
    exact_duplicates = {400: clean[0], 401: clean[1].replace(" ", "\n")}
    near_duplicates = {500: clean[2].upper(), 501: f"{clean[3]} kalo"}
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic)} for doc_id in range(100, 230)
    ]
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), tmp_path / "labels.parquet"
    )
    remaining = clean | toxic | unknown_language | exact_duplicates | near_duplicates
    docs = documents(
        spark,
        remaining.items(),
        lang=["ka" if doc_id < 300 else None for doc_id in remaining],
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filters,
        [toxic, unknown_language, exact_duplicates, near_duplicates],
        strict=True,
    ):
        filtered_df = store(stage(spark, docs, str(tmp_path)))
        remaining = {
            doc_id: text for doc_id, text in remaining.items() if doc_id not in removed
        }
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(filtered_df.select("doc_id", "text").collect()) == sorted(
            remaining.items()
        )
        docs = filtered_df
    assert sorted(
        row.doc_id for row in pack(spark, docs, str(tmp_path)).collect()
    ) == list(clean)


def test_pipeline_handles_edge_cases_end_to_end(spark, tmp_path):
    languages = ["ka" if doc_id in (1, 5, 6) else None for doc_id, _ in EDGE_CASE_ROWS]
    documents(spark, EDGE_CASE_ROWS, lang=languages).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pq.write_table(
        pa.table([[1, 5, None], [1, None, 0]], schema=LABELS_SCHEMA),
        tmp_path / "labels.parquet",
    )
    first_pieces = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert_same_rows(first_pieces.select("doc_id"), [(5,), (6,), (6,), (None,)])


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, [], lang=[]).write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(LABELS_SCHEMA.empty_table(), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_exposes_job_for_each_operator():
    job_names = find_jobs([jobs]).keys()
    extra_jobs = {"verify_copy", "context_limit_report", "token_quantile_report"}
    extra_jobs |= {"audit_copy", "texts_without_repeats"}
    assert extra_jobs < job_names and len(job_names - extra_jobs) == 13
