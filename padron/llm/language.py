"""Language identification by cross-parsing (Ziv and Merhav, IEEE Trans. Inf. Theory, 1993).

A text's words, lowercased and without digits, are parsed into the longest phrases that occur in a
sample of each language. Weighting the phrase count by the bits needed to encode a phrase from a
sample of that size gives an estimate of the cross-entropy. The language with the lowest estimate
is predicted, with ties broken by name.

A text without letters is labelled `und` with score 0, as is every text if the model is empty.
Duplicate rows and null ids get no special handling.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.arrays import lengths_to_offsets
from padron.llm.sampling import draw
from padron.llm.suffix_automaton import PADDING, SuffixAutomaton
from padron.llm.tasks import make_text_udf, whole_text
from padron.llm.words import LETTERS, split_words
from padron.operators.groups import top_k
from padron.workers import ship_package

_log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Phrases are counted per chunk of this size, to detect language changes within a text.
CHUNK_BYTES = 256

# A document is oversized if it exceeds `_ORDINARY_BYTES` and fewer than `_FEWEST_EXAMPLES`
# documents of its size would fit in its language's byte budget.
_ORDINARY_BYTES, _FEWEST_EXAMPLES = 4_096, 32

_PHRASE_LENGTH_BITS = 4
# Encoding cost of text in an unknown language: about one phrase per two bytes.
_FOREIGN_BITS_PER_BYTE = 10
# Phrases are far from independent, so it takes this many bits to multiply the odds by e.
_BITS_PER_LOG_ODDS = 8

_EDGE_COLUMNS = ("sources", "symbols", "targets")


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, ordered by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, texts: pa.StringArray) -> pa.StructArray:
        """Predict each text's language, scored by the estimated fraction of the text in it."""
        chunks, first_chunks = _build_chunk_matrix(_spell(texts))
        lengths = (chunks != PADDING).sum(axis=0)
        is_continuation = ~np.isin(np.arange(len(lengths)), first_chunks)
        language_bits = [
            automaton.count_phrases(chunks, is_continuation)
            * _bits_per_phrase(automaton.sample_length)
            for automaton in self.automata.values()
        ]
        bits = np.vstack(
            [*language_bits, _FOREIGN_BITS_PER_BYTE * lengths], dtype=float
        )
        odds = np.exp((bits.min(axis=0) - bits) / _BITS_PER_LOG_ODDS)
        expected_bytes = np.add.reduceat(
            lengths * odds / odds.sum(axis=0), first_chunks, axis=1
        )
        total_bits = np.add.reduceat(bits, first_chunks, axis=1)
        scores = expected_bytes / expected_bytes.sum(axis=0)
        # The last row (unknown language) never outranks a known language; it only lowers scores.
        total_bits[-1], scores[-1] = np.inf, 0
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        best = np.where(has_letter, total_bits.argmin(axis=0), len(self.automata))
        return pa.StructArray.from_arrays(
            [
                pa.array([*self.automata, UNDETERMINED]).take(best),
                scores[best, range(len(texts))],
            ],
            names=["lang_pred", "score"],
        )


def fit_language_model(
    labelled_docs: DataFrame, most_examples: int = 1024, sample_bytes: int = 400_000
) -> LanguageModel:
    """Fit an automaton for each non-null `lang` on the full `text` of a sample of its documents.

    The `most_examples` and `sample_bytes` budgets are split equally among the languages, and a
    language stops sampling once it has used its byte budget. Oversized documents are sampled last,
    so that one doesn't become a language's only example. If there are more languages than examples,
    the most frequent get one each and a warning is logged. The defaults use about 100 MB per task
    for Latin script.
    """
    docs = labelled_docs.select("doc_id", "lang", whole_text().alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    langs_by_frequency = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    lang_counts = langs_by_frequency.limit(most_examples + 1).toArrow()
    if len(lang_counts) > most_examples:
        _log.warning("Only the %d commonest languages get an example", most_examples)
        lang_counts = lang_counts[:most_examples]
    docs_per_lang, bytes_per_lang = (
        total // max(len(lang_counts), 1) for total in (most_examples, sample_bytes)
    )
    size = F.octet_length("text")
    size_threshold = max(bytes_per_lang // _FEWEST_EXAMPLES, _ORDINARY_BYTES)
    candidates = (
        docs.withColumn("draw", draw("doc_id", "text"))
        .join(
            F.broadcast(labelled_docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .filter(F.col("draw") * F.col("count") < 2 * docs_per_lang + 20)
    )
    sampled = top_k(
        candidates,
        [F.greatest(size, F.lit(size_threshold)), "draw", "text"],
        docs_per_lang,
        per=["lang"],
    )
    bytes_before = (
        F.sum(size).over(Window.partitionBy("lang").orderBy("position")) - size
    )
    ship_package(labelled_docs.sparkSession)
    schema = f"lang string, sample_length long, {', '.join(f'{e} array<int>' for e in _EDGE_COLUMNS)}"
    automata = (
        sampled.withColumn("bytes_before", bytes_before)
        .filter(F.col("bytes_before") <= bytes_per_lang)
        .groupBy("lang")
        .applyInArrow(_build_automaton, schema)
        .toArrow()
        .sort_by("lang")
    )
    return LanguageModel(
        {
            automata["lang"][i].as_py(): SuffixAutomaton(
                automata["sample_length"][i].as_py(),
                *(automata[name][i].values.to_numpy() for name in _EDGE_COLUMNS),
            )
            for i in range(len(automata))
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a 0-1 `score` per row (low for mixed or unknown languages)."""
    predictions = docs.select("doc_id", _verdict(docs, model).alias("verdict"))
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Keep the rows in one of `languages` (default: all in the model), preserving all columns.

    If the model is empty and `languages` is not given, every text containing a letter is kept.
    """
    if not model.automata and languages is None:
        return docs.filter(whole_text().rlike(r"\p{L}"))
    prediction = _verdict(docs, model)
    allowed_languages = list(model.automata) if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _verdict(docs: DataFrame, model: LanguageModel) -> Column:
    identify_udf = make_text_udf(
        docs.sparkSession, model.identify, "lang_pred string, score double"
    )
    return identify_udf(whole_text())


def _spell(texts: pa.StringArray) -> list[bytes]:
    """Encode each text's words as bytes, separated and surrounded by single spaces."""
    joined = pc.binary_join(split_words(texts, LETTERS), " ").cast(pa.binary())
    return [b" %b " % text for text in joined.to_pylist()]


def _build_chunk_matrix(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded chunk per column, and each text's first column index.

    The texts must be non-empty.
    """
    chunk_counts = [math.ceil(len(text) / CHUNK_BYTES) for text in texts]
    padded = (
        text.ljust(count * CHUNK_BYTES, bytes([PADDING]))
        for text, count in zip(texts, chunk_counts)
    )
    chunks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, CHUNK_BYTES)
    return chunks.T.copy(), lengths_to_offsets(chunk_counts)[:-1]


def _bits_per_phrase(sample_length: int) -> float:
    """Return the bits needed to encode a phrase: a sample offset or literal byte, plus a length."""
    return math.log2(sample_length + 256) + _PHRASE_LENGTH_BITS


def _build_automaton(examples: pa.Table) -> pa.Table:
    sample = b"".join(sorted(set(_spell(examples["text"].combine_chunks()))))
    automaton = SuffixAutomaton.of(sample)
    edges = {name: [getattr(automaton, name)] for name in _EDGE_COLUMNS}
    return pa.table(
        {"lang": examples["lang"][:1], "sample_length": [len(sample)], **edges}
    )
