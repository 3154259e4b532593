import math
import random
import unicodedata
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from padron.llm.jobs.corpus import language_report
from padron.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from padron.llm.suffix_automaton import SuffixAutomaton
from padron.llm.tables import is_held_out, read_table
from padron.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

# Syllables for the synthetic test languages.
NORTHERN = "sk jor ång vel brü hus"
EASTERN = "да ну ро ми же по"


def count_phrases(text: bytes, sample: bytes) -> int:
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def normalize_text(text: str) -> bytes:
    runs = groupby(text.lower(), lambda char: unicodedata.category(char)[0] in "LM")
    return f" {' '.join(''.join(run) for is_word, run in runs if is_word)} ".encode()


@pytest.fixture(scope="module")
def model(spark):
    examples = [(generate_text(seed, 60), "ka") for seed in range(200)]
    examples += [(generate_text(seed, 60, NORTHERN), "sk") for seed in range(5)]
    examples += [
        (generate_text(1, 60, EASTERN), "da"),
        (None, "none"),
        ("123", "none"),
        ("word", None),
    ]
    texts, languages = zip(*examples)
    return fit_language_model(
        documents(spark, enumerate(texts), lang=languages), most_examples=90
    )


def test_split_words_returns_runs_of_letters_marks_and_digits():
    texts = ["", "Ab,ÑU 12x", "é—日本。𝒜b👍", "tail", "head ", "…"]
    expected = [
        ["".join(run) for is_word, run in runs if is_word]
        for text in texts
        for runs in [
            groupby(text.lower(), lambda char: unicodedata.category(char)[0] in "LMN")
        ]
    ]
    assert split_words(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_automaton_phrase_counts_match_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        sample = bytes(rng.choices(b"abc", k=rng.randint(0, 60)))
        texts = [
            bytes(rng.choices(b"aaabbcd", k=rng.randint(0, 30))) for _ in range(10)
        ]
        chunks = np.array([list(text.ljust(30, b"\0")) for text in texts], np.uint8).T
        phrase_counts = SuffixAutomaton.of(sample).count_phrases(
            chunks, np.zeros(len(texts), bool)
        )
        assert phrase_counts.tolist() == [count_phrases(text, sample) for text in texts]


def test_parsing_continues_across_chunks_even_without_resynchronizing():
    rng = random.Random(2)
    noise, other_noise = (bytes(rng.choices(b"abc", k=6_400)) for _ in range(2))
    cases = [
        (other_noise, noise),
        (noise, noise),
        (other_noise[:5] + noise[:-5], noise),
    ]
    for text, sample in [*cases, (b"a" * 6_400, b"a" * 7)]:
        chunks = np.frombuffer(text * 2, np.uint8).reshape(-1, 256).T
        phrase_counts = SuffixAutomaton.of(sample).count_phrases(
            chunks, np.arange(50) % 25 > 0
        )
        assert (
            phrase_counts.reshape(2, -1).sum(axis=1).tolist()
            == [count_phrases(text, sample)] * 2
        )


def test_report_matches_reference_cross_parsing_on_full_texts(spark, tmp_path):
    # The dialects are so similar that only a few phrases distinguish their texts.
    dialects = {
        "a": "ka lo mi ne su",
        "b": "ka lo mi ne su su",
        "c": "ka ka lo mi ne su",
    }
    languages = [*dialects] * 20
    rows = [
        (n, generate_text(n, 40 * n + 1, dialects[lang]))
        for n, lang in enumerate(languages)
    ]
    documents(spark, rows, lang=languages).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    train_rows = [
        (languages[n], normalize_text(text))
        for n, text in rows
        if zlib.crc32(b"%d" % n) % 5
    ]
    samples = {
        dialect: b"".join(sorted(text for lang, text in train_rows if lang == dialect))
        for dialect in dialects
    }

    def estimate_bits(text: str, dialect: str) -> float:
        return count_phrases(normalize_text(text), samples[dialect]) * (
            math.log2(len(samples[dialect]) + 256) + 4
        )

    expected = [
        (n, min(samples, key=lambda dialect: estimate_bits(text, dialect)))
        for n, text in rows[:30]
    ]
    predictions_df = (
        language_report(spark, str(tmp_path))
        .filter("doc_id < 30")
        .select("doc_id", "lang_pred")
    )
    assert_same_rows(predictions_df, expected)


def test_fit_uses_full_sampled_texts_and_caps_language_count(spark, caplog):
    texts = [generate_text(n, 3_000) for n in range(7)]
    languages = ["a", "b", "b", "c", "c", "d", "e"]
    docs = documents(spark, enumerate(texts), lang=languages)
    automata = fit_language_model(docs, most_examples=3, sample_bytes=100).automata
    assert list(automata) == ["a", "b", "c"] and "3 commonest" in caplog.text
    assert automata["a"].sample_length == len(normalize_text(texts[0]))


def test_predicts_language_from_full_text_despite_class_imbalance(spark, model):
    rows = [
        (1, f"{generate_text(1, 500)} {generate_text(2, 20_000, NORTHERN)}"),
        (2, generate_text(9, 20, EASTERN).upper()),
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"), [(1, "sk"), (2, "da")]
    )


def test_mixed_text_score_is_share_of_predicted_language(spark, model):
    northern_text = (
        generate_text(2, 3000, NORTHERN).encode()[:8_000].decode(errors="ignore")
    )
    text = f"{generate_text(1, 3000)[:12_000]} {northern_text}"
    [prediction] = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert prediction.score == pytest.approx(
        {"ka": 0.6, "sk": 0.4}[prediction.lang_pred], abs=0.02
    )


def test_texts_without_letters_are_undetermined_and_other_languages_are_dropped(
    spark, model
):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.lang_pred for row in predictions} <= {"ka", "sk", "da", "und"}
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert_same_rows(undetermined, [(doc_id, 0.0) for doc_id in (1, 2, 3, 4, None)])
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS[4:9])
    assert filter_by_language(docs, model, ["sk"]).collect() == []


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same words"), (2, "same words")], lang=["b", "a"])
    assert {
        row.lang_pred
        for row in identify_languages(docs, fit_language_model(docs)).collect()
    } == {"a"}


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_df = documents(spark, [], lang=[])
    docs = documents(spark, [(1, "words"), (2, "1")])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert_same_rows(
        identify_languages(docs, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(is_held_out(), "leak").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        language_report(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) > 0.97 * len(rows)
    assert all(row.lang_pred != "leak" for row in rows)
