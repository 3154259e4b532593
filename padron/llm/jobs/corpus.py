"""Report jobs over the `documents`, `labels`, `pages`, `embeddings` and `conversations` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import bpe
from padron.llm.exact_dedup import find_exact_duplicates
from padron.llm.language import fit_language_model, identify_languages
from padron.llm.licence_catalogue import read_catalogue
from padron.llm.licences import scan_licences
from padron.llm.manifest_audit import find_differences
from padron.llm.merkle import build_manifest
from padron.llm.near_dedup import find_near_duplicates
from padron.llm.neighbours import search
from padron.llm.packing import SEQUENCE_CAPACITY, pack_documents
from padron.llm.prefix_trie import build_trie
from padron.llm.substring_dedup import remove_duplicate_substrings
from padron.llm.tables import is_held_out, read_table
from padron.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from padron.llm.tokenizer import Tokenizer
from padron.llm.toxicity import fit_toxicity, score_toxicity
from padron.llm.vector_index import build_index
from padron.llm.warc import build_page_index, read_warc, require_intact, write_warc
from padron.storage import resolve_output_folder


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained copy and the number of exact copies of each document's text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passage_report(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Report per document the effect of removing `length`-byte substrings seen in earlier ones."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def texts_without_repeats(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Remove substrings seen in earlier documents from each `text`, at character boundaries."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length, whole_characters=True
    )
    return deduplicated.select("doc_id", F.col("kept").cast("string").alias("text"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix, its last turn, and the savings from sharing it."""
    return build_trie(read_table(spark, data_dir, "conversations")).with_texts()


def dataset_manifest(spark: SparkSession, data_dir: str, arity: int = 3) -> DataFrame:
    """Return each document's Merkle leaf, source subroot, root and inclusion proof."""
    return build_manifest(read_table(spark, data_dir, "documents"), arity).entries()


def verify_copy(
    spark: SparkSession, data_dir: str, copy_dir: str, arity: int = 3
) -> DataFrame:
    """Verify each document's row in a copy of the dataset against the original's Merkle root."""
    manifest = build_manifest(read_table(spark, data_dir, "documents"), arity)
    return manifest.verify(read_table(spark, copy_dir, "documents")).drop("proof")


def audit_copy(
    spark: SparkSession, manifest_dir: str, root: str, copy_dir: str
) -> DataFrame:
    """List a copy's altered, missing and added documents, using a saved manifest and its root."""
    copied_docs = read_table(spark, copy_dir, "documents")
    return find_differences(spark.read.parquet(manifest_dir), root, copied_docs)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels that are not held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
        F.array_max("passages.log_odds").alias("best_log_odds"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the documents that are not held out, then predict each document's language."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    ).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def licence_report(
    spark: SparkSession, data_dir: str, catalogue_dir: str | None = None
) -> DataFrame:
    """List the known licences and licence notices in each document.

    If `catalogue_dir` is given, its `<licence>.txt` files replace the built-in catalogue.
    """
    catalogue = read_catalogue(spark, catalogue_dir) if catalogue_dir else None
    return scan_licences(read_table(spark, data_dir, "documents"), catalogue)


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both forms."""
    tokenizer = Tokenizer(tokenizer_file)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_length_report(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the documents of each token length, and the tokens kept by truncating to that length."""
    docs = read_table(spark, data_dir, "documents")
    return length_profile(length_histogram(docs, Tokenizer(tokenizer_file)))


def context_limit_report(
    spark: SparkSession,
    data_dir: str,
    limits: str = "512,2048,8192,32768",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count the truncated documents and retained tokens for each context limit."""
    profile = token_length_report(spark, data_dir, tokenizer_file)
    return truncated_totals(profile, [int(limit) for limit in limits.split(",")])


def token_quantile_report(
    spark: SparkSession,
    data_dir: str,
    shares: str = "0.5,0.9,0.99",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return the document length in tokens at each quantile in `shares`."""
    profile = token_length_report(spark, data_dir, tokenizer_file)
    return length_quantiles(
        profile, [float(quantile) for quantile in shares.split(",")]
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, Tokenizer(tokenizer_file), capacity)


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a new folder of WARC archives, then read them back and index them.

    An unreadable record fails the job, so that no page is silently dropped.
    """
    folder = resolve_output_folder(spark, output)
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return build_page_index(require_intact(read_warc(spark, folder)))


def nearest_neighbour_report(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0), k
    )
