"""Toxicity scoring based on a text's most toxic passages, so length does not dilute the score.

Each word is scored by its log-odds of coming from a toxic rather than a clean document. A scan
finds all maximal-scoring passages. An extreme value distribution fitted on clean documents gives
their significance and combined evidence, which logistic calibration converts to a probability.

A text with no words or no significant passage gets the minimum score, as does every text if the
training data lacks one of the two classes. Duplicate rows and null ids are scored like any other.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.arrays import get_list_offsets
from padron.llm.examples import build_weighted_examples
from padron.llm.lexicon import (
    Lexicon,
    TooManyTermsError,
    count_words,
    fit_lexicons,
    split_pieces,
)
from padron.llm.segments import (
    MIN_SEGMENT_SCORE,
    ExtremeValues,
    Segment,
    find_maximal_segments,
)
from padron.llm.tasks import store, make_text_udf, whole_text

_log = logging.getLogger(__name__)

# The prior assigns probability 0.5 to the level of evidence reached by 1 in 1,000 clean texts.
_CALIBRATION_PRIOR = (3.0, -3.0 * math.log1p(math.log(1_000)))

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "n_pieces": pa.int32(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)
_RESULT_DDL = """score double, evidence double, n_pieces int,
    passages array<struct<start: int, end: int, log_odds: double, e_value: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution of passage scores, and calibration (slope, intercept)."""

    lexicon: Lexicon
    chance: ExtremeValues = ExtremeValues.fit(0, 0.0, 0)
    curve: tuple[float, float] = _CALIBRATION_PRIOR

    def judge(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's toxicity probability and high-scoring passages."""
        pieces, word_indices = split_pieces(texts)
        scores = self.lexicon.score(pieces.flatten())
        boundaries = get_list_offsets(pieces)[1:-1]
        predictions = map(
            self._verdict,
            np.split(scores, boundaries),
            np.split(word_indices, boundaries),
        )
        return pa.array(list(predictions), _RESULT_TYPE)

    def _verdict(self, scores: np.ndarray, word_indices: np.ndarray) -> tuple:
        """Score one text, given each piece's score and the index of its source word."""
        n_pieces = len(scores)
        segments = find_maximal_segments(scores) if scores.max(initial=0) > 0 else []
        passages = [
            passage for passage in segments if passage.score > MIN_SEGMENT_SCORE
        ]
        evidence = self.chance.evidence(
            (passage.score for passage in passages), n_pieces
        )
        slope, intercept = self.curve
        score = _logistic(slope * math.log1p(evidence) + intercept)
        passage_rows = [
            (
                word_indices[passage.start],
                word_indices[passage.end - 1] + 1,
                passage.score,
                self._e_value(passage, n_pieces),
            )
            for passage in passages
        ]
        return score, evidence, n_pieces, passage_rows

    def _e_value(self, passage: Segment, n_pieces: int) -> float:
        return math.exp(-self.chance.surprise(passage.score, n_pieces))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = 50_000,
    most_terms: int = 500_000,
) -> ToxicityModel:
    """Fit a model on a sample of at most `most_examples` `labels` (`doc_id`, `toxic` 0 or 1).

    Label rows with a null are skipped, and conflicting labels resolve to toxic. Every sampled text
    is used for training; verified duplicates are only down-weighted. The lexicon is broadcast and
    never pruned: if it exceeds `most_terms`, the sample is halved. A fifth of the examples is used
    for calibration, scored by a lexicon fitted without them.
    """
    examples = build_weighted_examples(docs, labels, most_examples)
    try:
        lexicon, calibration_lexicon = fit_lexicons(
            store(count_words(examples)), most_terms
        )
    except TooManyTermsError:
        reduced_size = min(examples.count(), most_examples) // 2
        _log.warning(
            "The lexicon has over %d terms; learning from %d labels",
            most_terms,
            reduced_size,
        )
        return fit_toxicity(docs, labels, reduced_size, most_terms)
    calibration_df = examples.filter("calibrates")
    null_distribution = _fit_null_distribution(
        calibration_df.filter("NOT toxic"), ToxicityModel(calibration_lexicon)
    )
    return ToxicityModel(
        lexicon,
        null_distribution,
        _fit_calibration(
            calibration_df, ToxicityModel(calibration_lexicon, null_distribution)
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the significant `passages` for each row.

    A passage covers the zero-based word range [`start`, `end`). Its `e_value`, always below 1, is
    the expected number of passages at least as toxic in a clean text of the same length.
    """
    return docs.select("doc_id", _verdict(docs, model).alias("verdict")).select(
        "doc_id",
        "verdict.score",
        F.filter("verdict.passages", lambda passage: passage["e_value"] < 1).alias(
            "passages"
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(_verdict(docs, model)["score"] < threshold)


def _verdict(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.judge, _RESULT_DDL)(whole_text())


def _fit_null_distribution(
    clean_examples: DataFrame, model: ToxicityModel
) -> ExtremeValues:
    log_odds = F.col("verdict.passages.log_odds")
    total_score = F.aggregate(log_odds, F.lit(0.0), lambda acc, x: acc + x)
    stats = F.size(log_odds), total_score, F.col("verdict.n_pieces")
    totals = (
        clean_examples.select(
            "weight", _verdict(clean_examples, model).alias("verdict")
        )
        .agg(*(F.sum(F.col("weight") * stat) for stat in stats))
        .first()
    )
    return ExtremeValues.fit(*(total or 0 for total in totals))


def _fit_calibration(examples: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit a logistic regression on a histogram of the evidence, regularized towards the prior."""
    log_evidence = F.round(F.log1p(_verdict(examples, model)["evidence"]), 2).alias(
        "strength"
    )
    weights = F.col("weight") * F.col("toxic").cast("int"), F.col("weight")
    histogram = examples.groupBy(log_evidence).agg(*map(F.sum, weights)).collect()
    bins, toxic_weights, total_weights = (
        np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    if not 0 < toxic_weights.sum() < total_weights.sum():
        return _CALIBRATION_PRIOR
    features = np.column_stack([bins, np.ones(len(bins))])
    # Using an upper bound on the Hessian is slower than Newton's method, but can never overshoot.
    inv_hessian_bound = np.linalg.inv(
        features.T * total_weights / 4 @ features + np.eye(2)
    )
    coefficients = np.array(_CALIBRATION_PRIOR)
    while True:
        residuals = toxic_weights - total_weights * _logistic(features @ coefficients)
        update = inv_hessian_bound @ (
            features.T @ residuals + _CALIBRATION_PRIOR - coefficients
        )
        coefficients += update
        if np.abs(update).max() < 1e-6:
            return tuple(coefficients.tolist())


def _logistic(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2
