"""Exact weighted Jaccard similarity joins on word sets, using prefix filtering.

All sets sort their words in one global order, by descending weight. If two sets are similar, their
first shared word occurs early in both, since the remaining weight must still reach the threshold.
Each set is therefore indexed only by its prefix (Bayardo, Ma and Srikant, "Scaling up all pairs
similarity search", 2007).

A common surname would still be a hot key. For such a word, a set is indexed once per possible
second shared word, which splits the key into groups of sets that share two words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.joins import skew_join
from padron.operators.reshape import computed_once
from padron.storage import materialize

# Words above this document frequency are common. It affects only indexing, never the results.
COMMON_WORD_THRESHOLD = 32
# Relax the filters by this factor so that floating-point rounding can't drop a match.
_TOLERANCE_FACTOR = 1 - 1e-9


def word_set(text: Column | str) -> Column:
    """Split on single spaces, deduplicate and sort the words, and join them back into a string."""
    return F.array_join(F.sort_array(F.array_distinct(F.split(text, " "))), " ")


def count_document_frequency(sets: DataFrame, id_col: str) -> DataFrame:
    """Count the distinct `id_col` values (`owners`) for each `word` in the `set` column."""
    words = sets.select(id_col, F.explode(F.split("set", " ")).alias("word"))
    return words.groupBy("word").agg(F.count_distinct(id_col).alias("owners"))


def add_idf_weights(sets: DataFrame, doc_freqs: DataFrame, n_docs: int) -> DataFrame:
    """Return each distinct `set` with its `words`, rarest first, and their `total` IDF weight.

    A word's weight is ln(1 + `n_docs` / document frequency); unseen words get a frequency of 1.
    """
    words = (
        sets.select("set").distinct().withColumn("word", F.explode(F.split("set", " ")))
    )
    doc_freq = F.coalesce("owners", F.lit(1))
    entry = F.struct(
        doc_freq.alias("owners"), "word", F.log(1 + n_docs / doc_freq).alias("weight")
    )
    return (
        skew_join(words, doc_freqs, ["word"], "left", ["set"])
        .groupBy("set")
        .agg(F.sort_array(F.collect_list(entry)).alias("words"))
        .withColumn("total", _total_weight(F.col("words")))
    )


def find_similar_sets(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    freq_cutoff: int = COMMON_WORD_THRESHOLD,
) -> DataFrame:
    """Find pairs of weighted sets, `left` and `right`, with a `similarity` of at least `threshold`.

    Similarity is the weight of the intersection over that of the union. `threshold` must be > 0.
    """
    left_entry = F.col("left")
    right_entry = F.col("right")
    left_index = materialize(
        build_prefix_index(left, threshold, freq_cutoff).toDF("label", "left")
    )
    right_index = build_prefix_index(right, threshold, freq_cutoff).toDF(
        "label", "right"
    )
    weight_sum = left_entry["total"] + right_entry["total"]
    is_candidate = (
        F.least(left_entry["reach"], right_entry["reach"]) * (1 + threshold)
        >= weight_sum * threshold * _TOLERANCE_FACTOR
    )
    candidates = skew_join(
        left_index, right_index, ["label"], "inner", ["left.set"]
    ).filter(is_candidate)
    shared = F.col("shared")
    overlap = _total_weight(F.col("shared"))
    pairs = candidates.withColumn(
        "shared", F.array_intersect(left_entry["words"], right_entry["words"])
    )
    # A pair may join on several labels. Deduplicate by keeping the label of its first shared words.
    n_label_words = F.when(F.get(shared, 0)["owners"] > freq_cutoff, 2).otherwise(1)
    return (
        computed_once(pairs, ["shared"])
        .filter(
            F.array_join(F.slice(shared["word"], 1, n_label_words), " ")
            == F.col("label")
        )
        .select(
            left_entry["set"].alias("left"),
            right_entry["set"].alias("right"),
            F.try_divide(overlap, weight_sum - overlap).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def build_prefix_index(
    weighted_sets: DataFrame, threshold: float, freq_cutoff: int
) -> DataFrame:
    """Index each set as an `entry` under every key (`label`) its first shared words could form.

    An entry's `reach` is an upper bound on its overlap weight with any set whose first shared
    words form that label.
    """
    words = F.col("words")
    first = F.col("first")
    min_overlap = F.col("total") * threshold * _TOLERANCE_FACTOR

    def get_suffix(start: Column) -> Column:
        return F.slice(words, start + 1, F.size(words))

    def make_posting(label: Column, max_overlap: Column) -> Column:
        return F.struct(label.alias("label"), max_overlap.alias("reach"))

    pos = F.col("place")
    pair_postings = F.transform(
        get_suffix(pos + 1),
        lambda second, offset: make_posting(
            F.concat_ws(" ", first["word"], second["word"]),
            first["weight"] + _total_weight(get_suffix(pos + 1 + offset)),
        ),
    )
    postings = F.when(
        first["owners"] > freq_cutoff,
        F.array_append(pair_postings, make_posting(first["word"], first["weight"])),
    ).otherwise(F.array(make_posting(first["word"], _total_weight(get_suffix(pos)))))
    return (
        weighted_sets.select("*", F.posexplode(words).alias("place", "first"))
        .select("set", "words", "total", F.inline(postings))
        .filter(F.col("reach") >= min_overlap)
        .select("label", F.struct("set", "words", "total", "reach").alias("entry"))
    )


def _total_weight(words: Column) -> Column:
    return F.aggregate(
        words["weight"], F.lit(0.0), lambda total, weight: total + weight
    )
