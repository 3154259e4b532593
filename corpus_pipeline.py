"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Filter stages return the retained rows
with their schema unchanged; the final stage returns the position of every document chunk.

The language filter drops null, empty and letterless texts. Exact deduplication keeps one row among
identical rows or tied duplicates, ordering null ids last. Texts are never truncated, extra columns
are passed through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from padron.llm.exact_dedup import drop_exact_duplicates
from padron.llm.language import fit_language_model, filter_by_language
from padron.llm.near_dedup import drop_near_duplicates
from padron.llm.packing import pack_documents
from padron.llm.tables import is_held_out, read_table
from padron.llm.tasks import store
from padron.llm.tokenizer import Tokenizer
from padron.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the `labels` table. Empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, labels))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in `lang`."""
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, each with its end-of-document token, into 2,048-token sequences."""
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
