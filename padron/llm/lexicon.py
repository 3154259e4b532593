"""Log-odds of words between toxic and clean documents, under Dirichlet priors.

A word counts once per document. Its *terms* are the word itself and its *stems*: all character
n-grams of length four to eight, or one to eight in scripts written without spaces. A term is
*discriminative* if it is strongly and significantly associated with toxic documents. Its prior is
the corpus-wide rate, and a word's most toxic term is in turn the prior for that word. An unseen
form of an insult, or a clause containing one, therefore scores like its stem, while a common benign
word with the same stem overrides the prior with its own counts. All other words get the same
slightly negative default score.

A long run of letters is split into overlapping *pieces*, each of which is treated as a word.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_list_offsets,
    owners,
    places,
)
from padron.llm.tasks import store, make_text_udf, text_slices
from padron.llm.words import UNSPACED_SCRIPT_PATTERN, split_words, utf8_bytes
from padron.session import run_concurrently
from padron.workers import Batches, map_batches

_SHORTEST_STEM, _LONGEST_STEM = 4, 8
_PIECE_LENGTH = 40
# Pieces overlap enough that every stem is fully contained in one of them.
_OVERLAP = _LONGEST_STEM - 1
# Stems use many times the memory of their words, so they are extracted in batches.
_WORD_BATCH_SIZE = 4_096
# Suffix that distinguishes a whole word from a stem with the same letters.
_WORD_END = "$"
_COUNT_COLUMNS = ("toxic", "clean", "blind_toxic", "blind_clean")

# The weight of each prior, in documents.
_CORPUS_PRIOR = 1.0
_TERM_PRIOR = 4.0
# A discriminative term is over `_MIN_LIFT` times as frequent in toxic text, with a log-likelihood
# ratio above `_MIN_EVIDENCE`.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 5.0


class TooManyTermsError(ValueError):
    """Raised when the fitted lexicon would be too large to broadcast."""


@dataclass(frozen=True)
class Lexicon:
    """Log-odds `scores` for `terms`, with one extra trailing score for unknown words."""

    terms: pa.StringArray
    scores: np.ndarray

    def score(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's log-odds, falling back to its most toxic stem, then to the default."""
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary
        is_stem = pc.invert(pc.ends_with(self.terms, _WORD_END))
        known_stems = self.terms.filter(is_stem)
        stem_scores = self.scores[:-1][np.asarray(is_stem)]
        max_stem_scores = np.full(len(vocab), np.nan)
        for start in range(0, len(vocab), _WORD_BATCH_SIZE):
            stems = _extract_stems(vocab[start : start + _WORD_BATCH_SIZE])
            stem_idx = pc.index_in(stems.flatten(), known_stems)
            word_idx = (
                start + owners(get_list_offsets(stems))[np.asarray(stem_idx.is_valid())]
            )
            np.fmax.at(
                max_stem_scores,
                word_idx,
                stem_scores.take(stem_idx.drop_null().to_numpy()),
            )
        term_idx = pc.index_in(
            pc.binary_join_element_wise(vocab, _WORD_END, ""), self.terms
        )
        scores = self.scores.take(term_idx.fill_null(len(self.terms)).to_numpy())
        scores = np.where(
            np.asarray(term_idx.is_valid()) | np.isnan(max_stem_scores),
            scores,
            max_stem_scores,
        )
        return scores.take(encoded.indices.to_numpy())


def split_pieces(texts: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
    """Split texts into words, and long words into overlapping pieces.

    Also returns, for each piece, the index of its word within the text.
    """
    words = split_words(texts)
    flat_words = words.flatten()
    offsets = get_list_offsets(words)
    lengths = pc.utf8_length(flat_words).to_numpy()
    stride = _PIECE_LENGTH - _OVERLAP
    if lengths.max(initial=0) <= _PIECE_LENGTH:
        return words, places(offsets)
    piece_offsets = lengths_to_offsets(
        np.maximum((lengths - _OVERLAP + stride - 1) // stride, 1)
    )
    word_idx = owners(piece_offsets)
    starts = places(piece_offsets) * stride
    pieces = _substrings(
        flat_words,
        word_idx,
        starts,
        np.minimum(starts + _PIECE_LENGTH, lengths[word_idx]),
    )
    return to_list_array(pieces, piece_offsets[offsets]), places(offsets)[word_idx]


def count_words(examples: DataFrame) -> DataFrame:
    """Compute each `word`'s weighted document frequency in the toxic and the clean examples.

    The `blind_*` columns exclude calibration examples. A duplicate's `own` words have weight 1.
    """
    flag_columns = ("toxic", "calibrates")
    own_words = examples.filter("own IS NOT NULL").select(
        "own", *flag_columns, 1 - F.col("weight")
    )
    texts = examples.select("text", *flag_columns, "weight").union(own_words)
    schema = ", ".join(["word string", *(f"{name} double" for name in _COUNT_COLUMNS)])
    return (
        map_batches(texts, _count_in_batches, schema)
        .groupBy("word")
        .agg(*_sum_count_columns())
    )


def fit_lexicons(counts: DataFrame, most_terms: int) -> list[Lexicon]:
    """Fit two lexicons: one on all examples, and one excluding the calibration examples.

    Raises `TooManyTermsError` if either has more than `most_terms` terms.
    """
    totals = [total or 0.0 for total in counts.agg(*_sum_count_columns()).first()]
    views = [
        _CountColumns(*map(F.col, _COUNT_COLUMNS[i : i + 2]), *totals[i : i + 2])
        for i in (0, 2)
    ]
    stems = F.array_distinct(
        make_text_udf(counts.sparkSession, _extract_stems, "array<string>")("word")
    )
    word_terms = counts.withColumn(
        "whole", F.concat("word", F.lit(_WORD_END))
    ).withColumn("term", F.explode(F.array_append(stems, F.col("whole"))))
    is_discriminative = views[0].is_telling() | views[1].is_telling()
    terms = store(
        word_terms.groupBy("term").agg(*_sum_count_columns()).filter(is_discriminative)
    )
    if terms.count() > len(views) * most_terms:
        raise TooManyTermsError
    matched_words = store(word_terms.join(F.broadcast(terms.select("term")), "term"))
    fit_tasks = [
        partial(_fit_lexicon, terms, matched_words, view, most_terms) for view in views
    ]
    return run_concurrently(counts.sparkSession, fit_tasks)


@dataclass(frozen=True)
class _CountColumns:
    """The count columns used to fit one lexicon, and their totals."""

    toxic: Column
    clean: Column
    all_toxic: float
    all_clean: float

    def toxic_rate(self, prior: Column, weight: float) -> Column:
        """Return the posterior fraction of a term's occurrences that are in toxic documents."""
        return (
            (self.toxic + weight * prior) / (self.toxic + self.clean + weight)
        ).alias("rate")

    def is_telling(self) -> Column:
        """Apply a one-sided likelihood-ratio test against the toxic rate implied by `_MIN_LIFT`."""
        if not (self.all_toxic and self.all_clean):
            return F.lit(False)
        min_rate = (
            _MIN_LIFT * self.all_toxic / (_MIN_LIFT * self.all_toxic + self.all_clean)
        )
        toxic, clean = self.toxic, self.clean
        rate = F.try_divide(toxic, toxic + clean)
        clean_llr = F.when(
            clean > 0, clean * F.log((1 - rate) / (1 - min_rate))
        ).otherwise(0)
        return (rate > min_rate) & (
            toxic * F.log(rate / min_rate) + clean_llr > _MIN_EVIDENCE
        )


def _fit_lexicon(
    terms: DataFrame, bearers: DataFrame, view: _CountColumns, most_terms: int
) -> Lexicon:
    """Fit a lexicon from counts of candidate `terms` and the words containing them (`bearers`)."""
    if not (view.all_toxic and view.all_clean):
        return Lexicon(pa.array([], pa.string()), np.array([-1.0]))
    corpus_rate = F.lit(view.all_toxic / (view.all_toxic + view.all_clean))
    rate = view.toxic_rate(corpus_rate, _CORPUS_PRIOR)
    term_rates = terms.filter(view.is_telling()).select("term", rate)
    selected_terms = _collect_terms(term_rates, most_terms)
    words = _collect_terms(
        bearers.join(F.broadcast(term_rates), "term")
        .groupBy("whole", *_COUNT_COLUMNS)
        .agg(F.max("rate").alias("prior"))
        .select(
            "whole",
            view.toxic_rate(F.col("prior"), _TERM_PRIOR),
            view.toxic,
            view.clean,
        )
        .toDF("term", "rate", "toxic", "clean"),
        most_terms - len(selected_terms),
    )
    # Put words first, since a lookup returns the first match among duplicate terms.
    rates = np.concatenate([words["rate"], selected_terms["rate"]])
    scores = np.log(rates / (1 - rates)) - math.log(view.all_toxic / view.all_clean)
    other_toxic = 1 - words["toxic"].to_numpy().sum() / (view.all_toxic + _CORPUS_PRIOR)
    other_clean = 1 - words["clean"].to_numpy().sum() / (view.all_clean + _CORPUS_PRIOR)
    entries = pa.concat_arrays(
        [table["term"].combine_chunks() for table in (words, selected_terms)]
    )
    return Lexicon(entries, np.append(scores, math.log(other_toxic / other_clean)))


def _extract_stems(words: pa.StringArray) -> pa.ListArray:
    """Return each word's stems (character n-grams), with one entry per occurrence."""
    lengths = pc.utf8_length(words).to_numpy()
    min_sizes = np.where(
        np.asarray(pc.match_substring_regex(words, UNSPACED_SCRIPT_PATTERN)),
        1,
        _SHORTEST_STEM,
    )
    sizes = np.arange(1, _LONGEST_STEM + 1)
    n_stems = np.maximum(lengths[:, None] - sizes + 1, 0) * (
        sizes >= min_sizes[:, None]
    )
    offsets = lengths_to_offsets(n_stems.ravel())
    (word_idx, size_idx), starts = np.divmod(owners(offsets), len(sizes)), places(
        offsets
    )
    return to_list_array(
        _substrings(words, word_idx, starts, starts + sizes[size_idx]),
        offsets[:: len(sizes)],
    )


def _substrings(
    words: pa.StringArray, word_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Slice each word indexed by `word_idx` from character `starts` to `ends` (exclusive)."""
    data, _ = utf8_bytes(words)
    # In UTF-8, every byte except a continuation byte (10xxxxxx) starts a character.
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data)).astype(
        np.int32
    )
    word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy())[word_idx]
    byte_starts = char_offsets[word_starts + starts]
    sizes = char_offsets[word_starts + ends] - byte_starts
    out_offsets = lengths_to_offsets(sizes).astype(np.int32)
    out_data = data[
        np.repeat(byte_starts - out_offsets[:-1], sizes)
        + np.arange(out_offsets[-1], dtype=np.int32)
    ]
    return pa.StringArray.from_buffers(
        len(word_idx), pa.py_buffer(out_offsets), pa.py_buffer(out_data)
    )


def _collect_terms(terms: DataFrame, max_rows: int) -> pa.Table:
    collected = terms.limit(max_rows + 1).toArrow()
    if len(collected) > max_rows:
        raise TooManyTermsError
    return collected


def _count_in_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            texts, toxic, is_calibration, weight = batch[row_slice].columns
            words, _ = split_pieces(texts)
            encoded = words.flatten().dictionary_encode()
            vocab_size = len(encoded.dictionary)
            # Pack each (text, word) pair into one integer key, so duplicates sort together.
            keys = np.sort(
                owners(get_list_offsets(words)) * vocab_size
                + encoded.indices.to_numpy()
            )
            text_idx, word_idx = np.divmod(
                keys[np.diff(keys, prepend=-1) > 0], max(vocab_size, 1)
            )
            toxic, is_train = np.asarray(toxic), ~np.asarray(is_calibration)
            counts = (
                np.bincount(
                    word_idx, (weight.to_numpy() * mask)[text_idx], vocab_size
                ).astype(float)
                for mask in (toxic, ~toxic, toxic & is_train, ~toxic & is_train)
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], names=["word", *_COUNT_COLUMNS]
            )


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
