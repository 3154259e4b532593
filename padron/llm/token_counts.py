"""Token counts from an exact histogram of encoded lengths.

The corpus is tokenized once and aggregated to one row per distinct length: at most about sqrt(2T)
rows for T tokens. Suffix sums over those rows give totals, quantiles and the tokens retained under
any context limit. Every row is counted, including duplicates; an empty text has length 0.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm.tasks import store, make_text_udf, whole_text
from padron.llm.tokenizer import Tokenizer
from padron.operators.running import accumulate

_LENGTHS_PER_BUCKET = 1024


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count `documents` by encoded length `n_tokens`, with no special tokens added."""
    count_tokens_udf = make_text_udf(
        docs.sparkSession, partial(_count_tokens, tokenizer), "long"
    )
    return docs.groupBy(count_tokens_udf(whole_text()).alias("n_tokens")).agg(
        F.count("*").alias("documents")
    )


def length_profile(histogram: DataFrame) -> DataFrame:
    """Compute cumulative statistics per `n_tokens` from a histogram or a union of histograms.

    `quantile` is the fraction of documents of at most that length, `longer_documents` counts the
    rest, and `truncated_tokens` is the total left after truncating to that length. A limit between
    two rows retains `longer_documents` more tokens for each token it exceeds the lower row by.
    """
    n_tokens = F.col("n_tokens")
    documents = F.col("documents")
    merged_histogram = store(
        histogram.groupBy("n_tokens").agg(F.sum(documents).alias("documents"))
    )
    length_totals = merged_histogram.withColumns(
        {"tokens": n_tokens * documents, "longest_first": -n_tokens}
    )
    bucket = F.floor(F.col("longest_first") / _LENGTHS_PER_BUCKET)
    suffix_sums = accumulate(
        length_totals, [], "longest_first", bucket, F.sum, ["documents", "tokens"]
    )
    longer_documents = F.col("running_documents") - documents
    dropped_tokens = F.col("running_tokens") - n_tokens * F.col("running_documents")
    return suffix_sums.select(
        "n_tokens",
        "documents",
        "tokens",
        (
            (F.col("total_documents") - longer_documents) / F.col("total_documents")
        ).alias("quantile"),
        longer_documents.alias("longer_documents"),
        (F.col("total_tokens") - dropped_tokens).alias("truncated_tokens"),
        "total_documents",
        "total_tokens",
    )


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` covering each `share` of documents; null if there are none."""
    cumulative_documents = F.col("total_documents") - F.col("longer_documents")

    def build_quantile_expr(probability: float) -> Column:
        reaches_quantile = cumulative_documents >= F.lit(
            Decimal(str(probability))
        ) * F.col("total_documents")
        min_length = F.min(F.when(reaches_quantile, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), min_length.alias("n_tokens")
        )

    return _aggregate_to_rows(
        profile, [build_quantile_expr(probability) for probability in probabilities]
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the `longer_documents` and the remaining `truncated_tokens` per `context_limit`."""

    def build_totals_expr(limit: int) -> Column:
        # The row for the smallest length above the limit accounts for all truncated documents.
        truncated_documents = F.col("longer_documents") + F.col("documents")
        retained_tokens = (
            F.col("truncated_tokens")
            - (F.col("n_tokens") - limit) * truncated_documents
        )
        length_over_limit = F.when(F.col("n_tokens") > limit, F.col("n_tokens"))
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            F.zeroifnull(F.min_by(truncated_documents, length_over_limit)).alias(
                "longer_documents"
            ),
            F.coalesce(
                F.min_by(retained_tokens, length_over_limit),
                F.max("total_tokens"),
                F.lit(0),
            ).alias("truncated_tokens"),
        )

    return _aggregate_to_rows(profile, [build_totals_expr(limit) for limit in limits])


def _aggregate_to_rows(profile: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    return profile.agg(F.array(*agg_exprs).alias("answers")).select(F.inline("answers"))


def _count_tokens(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.Array:
    return tokenizer.encode_texts(texts).value_lengths().cast(pa.int64())
