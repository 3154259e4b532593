"""Tests for the ML jobs: model quality on held-out data, invariance and data leakage.

All rows and chat transcripts built by these tests are synthetic.
"""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from padron.learning.linkage import (
    generate_candidate_pairs,
    probabilistic_member_linkage,
)
from padron.learning.matcher import learned_record_matcher
from padron.learning.no_shows import learned_no_show_risk
from padron.learning.segments import FEATURE_COLUMNS, learned_engagement_segments
from padron.learning.subsidies import learned_subsidy_suggestion
from padron.learning.topics import chat_topic_discovery
from tests.support import assert_same_rows, make_df, query, write_table, write_tables

CUTOFF = datetime(2025, 7, 1)
NO_SHOWS_SQL = """
    SELECT row_id, if(first_start < TIMESTAMP '2025-07-01', 'train', 'test'), status = 'no_show'
    FROM current_rows JOIN attendance USING (taller_entry_id, email)
    JOIN (SELECT taller_entry_id, min(starts_at) AS first_start FROM sessions GROUP BY ALL)
        USING (taller_entry_id)"""
ENGAGEMENT_SQL = """
    SELECT email, count(*) FILTER (source = 'talleres'), count(*) FILTER (source = 'minga'),
        count(DISTINCT hora_entrada::DATE), DATE '2026-01-01' - max(event_time)::DATE
    FROM activities WHERE email IS NOT NULL AND event_time < TIMESTAMP '2026-01-01'
    GROUP BY email"""


def f1(predicted: pd.Series, actual: pd.Series) -> float:
    return 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum())


def read_quality_metrics(output_dir, job_name):
    return pd.read_parquet(output_dir / job_name / "quality").iloc[0]


def test_matcher_is_accurate_symmetric_and_ignores_test_labels(
    spark, sample_dir, tmp_path
):
    scores_pdf = (
        learned_record_matcher(spark, sample_dir, str(tmp_path))
        .orderBy("pair_id")
        .toPandas()
    )
    pairs = pq.read_table(f"{sample_dir}/match_reviews.parquet").to_pylist()
    test_pdf = scores_pdf.merge(pd.DataFrame(pairs)).query("split == 'test'")
    f1_score = f1(test_pdf.predicted, test_pdf.is_match.astype(bool))
    assert f1_score > 0.8
    assert read_quality_metrics(tmp_path, "record_matcher").f1 == pytest.approx(
        f1_score
    )

    for pair in pairs:
        pair["left_row_id"], pair["right_row_id"] = (
            pair["right_row_id"],
            pair["left_row_id"],
        )
        if pair["is_match"] is not None and pair["reviewed_at"] >= CUTOFF:
            pair["is_match"] = not pair["is_match"]
    write_table(tmp_path / "match_reviews.parquet", "match_reviews", pairs)
    shutil.copyfile(f"{sample_dir}/registro.parquet", tmp_path / "registro.parquet")
    rerun_pdf = (
        learned_record_matcher(spark, str(tmp_path)).orderBy("pair_id").toPandas()
    )
    np.testing.assert_allclose(rerun_pdf.score, scores_pdf.score, atol=1e-9)


def test_linkage_agrees_with_unseen_review_labels(spark, sample_dir, tmp_path):
    links = probabilistic_member_linkage(spark, sample_dir, str(tmp_path)).collect()
    assert all(left < right and 0.5 <= score <= 1 for left, right, score in links)
    linked_pairs = {link[:2] for link in links}
    [(n_accounts,)] = query(
        sample_dir, "SELECT count(DISTINCT member_id) FROM registro_rows"
    )
    assert len(linked_pairs) == len(links) <= n_accounts / 5
    labels_sql = """
        SELECT least(a.member_id, b.member_id), greatest(a.member_id, b.member_id), is_match
        FROM match_reviews JOIN registro_rows a ON a.row_id = left_row_id
        JOIN registro_rows b ON b.row_id = right_row_id
        WHERE a.member_id <> b.member_id AND is_match IS NOT NULL"""
    eval_pdf = pd.DataFrame(
        (row[:2] in linked_pairs, row[2]) for row in query(sample_dir, labels_sql)
    )
    assert f1(eval_pdf[0], eval_pdf[1]) > 0.8
    weights = (
        pd.read_parquet(tmp_path / "linkage_weights")
        .set_index(["field", "level"])
        .weight
    )
    assert weights["birth_date", "same"] > weights["comuna", "same"] > 0
    assert weights["birth_date", "different"] < 0


def test_large_blocks_keep_true_matches_without_pair_explosion(spark):
    def make_account(index, surnames, offset_days, comuna):
        birth_date = date(1900, 1, 1) + timedelta(offset_days)
        shared_fields = "912345678", "no@tiene.example", comuna
        return f"{comuna}{index:04}", comuna * 5, surnames, birth_date, *shared_fields

    rows = []
    for comuna, size in (("a", 1_000), ("b", 1_001)):
        rows += [
            make_account(0, "soto perez", 0, comuna),
            make_account(1, "soto", 0, comuna),
        ]
        rows += [make_account(i, "rojas", 37 * i, comuna) for i in range(2, size)]
    accounts_df = make_df(
        spark, "member_id given_name surnames birth_date phone email comuna", rows
    )
    pairs = set(
        generate_candidate_pairs(accounts_df)
        .select("left.member_id", "right.member_id")
        .collect()
    )
    assert {("a0000", "a0001"), ("b0000", "b0001")} <= pairs and len(pairs) < 2 * len(
        rows
    )


def paired_ids(spark, rows) -> set[str]:
    schema = """member_id string, given_name string, surnames string, birth_date date,
        phone string, email string, comuna string"""
    pairs_df = generate_candidate_pairs(spark.createDataFrame(rows, schema))
    return {left.member_id + right.member_id for left, right, *_ in pairs_df.collect()}


def test_blocking_on_district_and_both_surnames_does_not_require_matching_birth_date(
    spark,
):
    rows = [
        ("a", "camila", "soto perez", date(1980, 1, 2), None, None, "norte"),
        ("b", "camila", "soto perez", None, None, None, "norte"),
        ("c", "camila", "soto fuentes", None, None, None, "norte"),
        ("d", "rodrigo", "soto perez", None, None, None, "norte"),
        ("e", "manuel", "rojas vidal", date(1970, 3, 4), None, None, "sur"),
        ("f", "manuel", "rojsa vidal", date(1991, 5, 6), None, None, "sur"),
        ("g", "irene", "lagos tapia", date(1960, 7, 8), None, None, "sur"),
        ("h", "irene", "lagos tpaia", None, None, None, "sur"),
    ]
    assert paired_ids(spark, rows) == {"ab", "ef", "gh"}


def test_accounts_are_compared_on_non_null_name_parts(spark):
    birth_date = date(1980, 1, 2)
    rows = [
        ("a", None, "soto perez", birth_date, None, None, None),
        ("b", "camila", "soto perez", birth_date, None, None, None),
        ("c", "camlia", None, birth_date, None, None, None),
        ("d", "rodrigo", "soto", birth_date, None, None, None),
        ("e", "manuel", "fuentes", birth_date, None, "manuel@correo.example", None),
        ("f", None, None, None, None, "manuel@correo.example", None),
        ("g", "irene", None, None, "912345678", None, None),
        ("h", None, "lagos tapia", None, "912345678", None, None),
        ("i", "gonzalo", "vidal", None, "912345678", None, None),
    ]
    assert paired_ids(spark, rows) == {"ab", "ad", "bc", "ef", "gh"}


def test_no_show_risk_ignores_target_workshop_attendance_and_test_labels(
    spark, tmp_path
):
    def predict_risk(scenario, august_attendees):
        enrolments, zoom_rows, sessions = [], [], []
        for month, attendees in ((3, range(0, 40, 2)), (8, august_attendees)):
            start = datetime(2025, month, 10, 18)
            sessions += [
                {
                    "taller_entry_id": str(month),
                    "starts_at": start,
                    "ends_at": start.replace(hour=19),
                }
            ]
            for i in range(40):
                email = f"{i}@correo.example"
                status = ["confirmada", "cancelada"][i % 2]
                enrolments += [
                    {
                        "taller_entry_id": str(month),
                        "email": email,
                        "formulario_status": status,
                    }
                ]
                timestamps = {
                    "hora_entrada": f"9/{month}/2025 19:00",
                    "hora_salida": f"10/{month}/2025 19:00",
                }
                zoom_rows += [{"email": email, **timestamps}] * (i in attendees)
        input_dir = write_tables(
            tmp_path / scenario,
            talleres=enrolments,
            zoom=zoom_rows,
            calendario=sessions,
        )
        return learned_no_show_risk(spark, input_dir).orderBy("row_id").toPandas()

    with ThreadPoolExecutor() as pool:
        baseline_pdf, modified_pdf = pool.map(
            predict_risk, ["nobody", "others"], [[], range(1, 40, 2)]
        )
    assert (
        baseline_pdf.no_show != modified_pdf.no_show
    ).sum() == 20 and baseline_pdf.risk.nunique() > 1
    np.testing.assert_allclose(baseline_pdf.risk, modified_pdf.risk, atol=1e-9)


def test_no_show_risk_ranks_held_out_enrolments(spark, sample_dir, tmp_path):
    result_df = learned_no_show_risk(spark, sample_dir, str(tmp_path))
    assert_same_rows(result_df.drop("risk"), query(sample_dir, NO_SHOWS_SQL))
    test_pdf = result_df.where("split = 'test'").toPandas()
    no_show_risks = test_pdf.risk[test_pdf.no_show].values
    attendee_risks = test_pdf.risk[~test_pdf.no_show].values
    auc = (1 + np.sign(no_show_risks[:, None] - attendee_risks).mean()) / 2
    assert auc > 0.66
    assert read_quality_metrics(tmp_path, "no_show_risk").auc == pytest.approx(
        auc, abs=1e-3
    )


def test_subsidy_suggestion_is_accurate_and_ignores_test_labels(
    spark, sample_dir, tmp_path
):
    suggestions_df = learned_subsidy_suggestion(spark, sample_dir, str(tmp_path))
    result_pdf = suggestions_df.orderBy("row_id").toPandas()
    test_pdf = result_pdf.query("split == 'test'")
    accuracy = (test_pdf.suggested == test_pdf.label).mean()
    assert accuracy > 0.7
    assert read_quality_metrics(
        tmp_path, "subsidy_suggestion"
    ).accuracy == pytest.approx(accuracy)

    chats = pq.read_table(f"{sample_dir}/minga.parquet").to_pylist()
    for chat in chats:
        if chat["loaded_at"] >= CUTOFF:
            chat["subsidio_recomendado"] = "otro"
    altered_dir = write_tables(tmp_path / "altered", minga=chats)
    rerun_pdf = (
        learned_subsidy_suggestion(spark, altered_dir).orderBy("row_id").toPandas()
    )
    assert list(rerun_pdf.suggested) == list(result_pdf.suggested)
    np.testing.assert_allclose(rerun_pdf.confidence, result_pdf.confidence, atol=1e-9)


@pytest.mark.parametrize(
    ("label", "expected"), [(None, (None, None)), ("Único", ("unico", 1.0))]
)
def test_subsidy_suggestion_handles_zero_or_one_class(spark, tmp_path, label, expected):
    input_dir = write_tables(tmp_path, minga=[{"subsidio_recomendado": label}, {}])
    result_df = learned_subsidy_suggestion(spark, input_dir)
    assert_same_rows(result_df.select("suggested", "confidence"), [expected] * 2)


def test_subsidy_suggestion_predicts_rarest_of_many_classes(spark, tmp_path):
    chats = [
        {
            "subsidio_recomendado": f"plan {i}",
            "con_quien_postula": f"grupo {i}",
            "loaded_at": loaded_at,
        }
        for i in range(60)
        for loaded_at in [CUTOFF, *[datetime(2025, 1, 1)] * (9 - i // 10)]
    ]
    input_dir = write_tables(tmp_path, minga=chats)
    test_df = learned_subsidy_suggestion(spark, input_dir).where("split = 'test'")
    assert [row.suggested == row.label for row in test_df.collect()] == [True] * 60


def test_topic_discovery_finds_topic_present_in_40_percent_of_chats(spark, tmp_path):
    topics = ["ahorro libreta"] * 40 + [
        "arriendo aval",
        "humedad techo",
        "banco tasa",
    ] * 20
    input_dir = write_tables(
        tmp_path, minga=[{"transcript": f"Usuario: {text}"} for text in topics]
    )
    assignments = (
        chat_topic_discovery(spark, input_dir, k=4).orderBy("row_id").collect()
    )
    assert [row.terms for row in assignments] == topics


def test_segments_have_low_within_cluster_variance(spark, sample_dir, tmp_path):
    people_pdf = learned_engagement_segments(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    features = np.log1p(people_pdf[FEATURE_COLUMNS])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(people_pdf.segment).transform("mean")
    assert (residuals**2).values.sum() < 0.4 * (features**2).values.sum()
    sizes = (
        pd.read_parquet(tmp_path / "engagement_segments").set_index("segment").people
    )
    assert dict(sizes) == dict(people_pdf.segment.value_counts()) and len(sizes) == 5


def test_topic_discovery_finds_topics_at_end_of_long_transcripts(spark, tmp_path):
    rng = Random(1)
    topics = [
        "ahorro libreta saldo",
        "arriendo aval copago",
        "techo humedad obra",
        "tasa pie banco",
    ]
    chats = [
        {
            "row_id": i,
            "fecha_conversacion": f"1/{i % 3 + 1}/2025",
            "transcript": "Usuario: hola\n" * 500
            + " ".join(rng.sample(topic.split(), 2)),
        }
        for i, topic in enumerate(topics * 30)
    ]
    input_dir = write_tables(tmp_path, minga=[*chats, {"row_id": 999}])
    assignments = chat_topic_discovery(spark, input_dir, str(tmp_path), k=4).collect()
    actual = {
        (row.row_id % 4, frozenset(row.terms.split()))
        for row in assignments
        if row.row_id != 999
    }
    assert actual == {(i, frozenset(topic.split())) for i, topic in enumerate(topics)}
    assert [row.topic for row in assignments if row.row_id == 999] == [None]
    monthly_pdf = pd.read_parquet(tmp_path / "chat_topics/months").dropna()
    assert len(monthly_pdf) == 12 and set(monthly_pdf.share) == {0.25}


def test_ml_jobs_handle_edge_case_rows(spark, awkward_dir):
    jobs = (
        learned_record_matcher,
        learned_no_show_risk,
        learned_subsidy_suggestion,
        learned_engagement_segments,
        probabilistic_member_linkage,
        chat_topic_discovery,
    )
    with ThreadPoolExecutor() as pool:
        results = pool.map(lambda job: job(spark, awkward_dir).collect(), jobs)
    pairs, risks, subsidies, people, links, topics = results
    assert len(pairs) == 100 and all(0 <= pair.score <= 1 for pair in pairs)
    assert_same_rows([risk[:3] for risk in risks], query(awkward_dir, NO_SHOWS_SQL))
    assert all(0 <= row.risk <= 1 for row in risks)
    train_labels = {row.label for row in subsidies if row.split == "train"}
    assert all(
        row.suggested in train_labels and 0 <= row.confidence <= 1 for row in subsidies
    )
    assert_same_rows(
        [person[:5] for person in people], query(awkward_dir, ENGAGEMENT_SQL)
    )
    assert len({link[:2] for link in links}) == len(links)
    assert sorted(row.row_id for row in topics) == sorted(
        row.row_id for row in subsidies
    )
