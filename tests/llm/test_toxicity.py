import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from padron.llm.jobs.corpus import toxicity_report
from padron.llm.segments import MIN_SEGMENT_SCORE, ExtremeValues, find_maximal_segments
from padron.llm.tables import is_held_out, read_table
from padron.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm import plain_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

# Synthetic insults, and a non-toxic word that shares a prefix with some of them.
INSULTS = ("grobnik", "grobnard", "zlurp")
INNOCENT = "grobe"
LABELS_SCHEMA = "doc_id long, toxic int"


def best_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans or max(scores) <= 0:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *best_segments(scores[:start], offset),
        best,
        *best_segments(scores[end:], offset + end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = list(EDGE_CASE_ROWS)
    labels = [(1, 0), (2, 1), (6, 0), (6, None), (None, 1)]
    for doc_id in range(100, 700):
        is_toxic = doc_id % 5 == 0
        injected_text = f"{INSULTS[doc_id % 3]} " * 2 * is_toxic + f"{INNOCENT} " * (
            doc_id % 21 == 0
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 40)} {injected_text}{generate_text(-doc_id, 40)}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        scores = [rng.randint(-4, 3) for _ in range(rng.randint(0, 20))]
        assert find_maximal_segments(np.array(scores, float)) == best_segments(scores)


def test_extreme_value_fit_predicts_high_score_frequency_in_noise():
    scores = np.random.default_rng(1).normal(-0.5, 1, 400_000)
    segment_scores = [
        segment.score
        for segment in find_maximal_segments(scores)
        if segment.score > MIN_SEGMENT_SCORE
    ]
    null_model = ExtremeValues.fit(
        len(segment_scores), sum(segment_scores), len(scores)
    )
    assert null_model.decay == pytest.approx(1, abs=0.1)
    expected = np.exp(-null_model.surprise(6, len(scores)))
    assert sum(score > 6 for score in segment_scores) == pytest.approx(
        expected, rel=0.25
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(1, 30_000)} Zlurp, grobnik! zlurp {generate_text(2, 30_000)} grobnard zlurp"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert row.score > 0.9
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (30_000, 30_003),
        (60_003, 60_005),
    ]


def test_stem_matches_unseen_forms_but_not_known_non_toxic_words(spark, model):
    rows = [
        (1, f"{generate_text(1, 40)} grobniks grobnardy"),
        (2, f"{generate_text(1, 40)} {INNOCENT} {INNOCENT}"),
    ]
    assert [
        row.doc_id for row in drop_toxic(documents(spark, rows), model).collect()
    ] == [2]


def test_detects_insult_at_any_offset_within_word(spark, model):
    filler = generate_text(3, 100).replace(" ", "")
    words = [
        f"{filler[:n]}grobnard{filler[:suffix_length]}"
        for n in range(120)
        for suffix_length in (0, 150)
    ]
    texts = [
        f"{generate_text(1, 40)} {word} {generate_text(2, 40)} {word}" for word in words
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert row.score > 0.5 and (row.passages[0].start, row.passages[-1].end) == (
            40,
            82,
        )


@pytest.mark.parametrize("clause_length", [12, 90])
def test_learns_insult_from_text_without_spaces(spark, clause_length):
    # Use random Han characters, with two from outside that range as a synthetic insult.
    def make_text(doc_id):
        rng = random.Random(doc_id)
        clauses = [
            [chr(0x4E00 + rng.randrange(200)) for _ in range(clause_length)]
            for _ in range(4)
        ]
        if doc_id % 5 == 0:
            clauses[doc_id % 4].insert(clause_length - rng.randrange(4), "瓜瓦")
        return "。".join(map("".join, clauses))

    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(600)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, [(n, make_text(n)) for n in range(600)]), labels_df
    )
    held_out_ids = range(600, 700)
    non_toxic_df = drop_toxic(
        documents(spark, [(n, make_text(n)) for n in held_out_ids]), model
    )
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        n for n in held_out_ids if n % 5
    ]


@pytest.mark.parametrize("words_after", [0, 6])
def test_shared_footer_does_not_suppress_training_examples(spark, words_after):
    def make_comment(doc_id):
        insult = INSULTS[doc_id % 3] * (doc_id % 5 == 0)
        return f"{generate_text(doc_id, 6)} {insult} {generate_text(-doc_id, words_after)} {generate_text('footer', 200)}"

    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(2_000)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, [(n, make_comment(n)) for n in range(2_000)]), labels_df
    )
    held_out_ids = range(2_000, 3_000)
    non_toxic_df = drop_toxic(
        documents(spark, [(n, make_comment(n)) for n in held_out_ids]), model
    )
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        n for n in held_out_ids if n % 5
    ]


def test_lexicon_excludes_context_words_of_duplicated_toxic_passage(spark):
    quoted_text = " ".join(f"q{index}" for index in range(60))
    rows = [
        (n, f"{generate_text(n, 40)} {'zlurp' * (n % 5 == 0)} {generate_text(-n, 40)}")
        for n in range(1, 500)
    ]
    rows += [
        (n, f"{quoted_text} zlurp {generate_text(n, 1)} v{n}")
        for n in range(500, 2_500, 5)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n, _ in rows], LABELS_SCHEMA
    )
    terms = fit_toxicity(documents(spark, rows), labels_df).lexicon.terms.to_pylist()
    assert "zlurp$" in terms and not [term for term in terms if term.startswith("q")]


def test_report_matches_python_reference_model(spark, sample_dir, sample_rows):
    texts = dict(sample_rows)
    labels_df = read_table(spark, sample_dir, "labels").filter(~is_held_out())
    training_examples = {
        (texts[row.doc_id], bool(row.toxic)) for row in labels_df.collect()
    }
    expected = dict(
        zip(texts, plain_toxicity.score_texts(list(texts.values()), training_examples))
    )
    actual = dict(
        toxicity_report(spark, sample_dir).select("doc_id", "score").collect()
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_edge_case_rows_get_minimum_score_and_are_retained(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 < min(scores) == max(scores) < 0.1
    assert_same_rows(drop_toxic(docs_df, model), docs_df)


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (EDGE_CASE_ROWS, [(5, 1), (6, 1)])]
)
def test_drops_no_rows_without_examples_of_both_classes(spark, rows, labels):
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), most_examples=1
    )
    assert drop_toxic(docs_df, model).count() == len(rows)


def test_oversized_lexicon_is_refit_on_fewer_labels_instead_of_truncated(spark, caplog):
    # Each of 40 synthetic slurs occurs in five texts, just enough to be significant with all labels.
    toxic_rows = [(n, f"{generate_text(n, 40)} zlurp z{n % 40}") for n in range(200)]
    rows = [*toxic_rows, *((n, generate_text(n, 40)) for n in range(200, 2000))]
    labels_df = spark.createDataFrame(
        [(n, int(n < 200)) for n, _ in rows], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, rows), labels_df, most_terms=40)
    assert "over 40 terms" in caplog.text
    assert "zlurp$" in model.lexicon.terms.to_pylist() and len(model.lexicon.terms) < 40


def test_held_out_recall_and_precision_exceed_threshold(spark, large_dir):
    scored_df = toxicity_report(spark, large_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.9
    assert true_positives / sum(row.predicted for row in rows) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        toxicity_report(spark, str(tmp_path)), toxicity_report(spark, sample_dir)
    )
