"""Edit-distance similarity joins that avoid an all-pairs comparison.

Split a text into k + 2 segments. Since k edits affect at most k of them, a similar text contains
two of them unchanged, each shifted by at most k positions. Candidates therefore come from an
equi-join on segment pairs, with no false negatives, and only they are compared. This extends the
partition filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011), from one segment to two.

That join shuffles dozens of rows per text, so it is only worthwhile for very large blocks. In other
blocks, the texts are collected into one row and prefiltered with a 64-bit mask of their character
bigrams. An edit affects at most two bigrams, so this filter has no false negatives either.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.operators.groups import with_group_totals
from padron.operators.joins import skew_join
from padron.storage import materialize

# Up to this block size, comparing all texts directly costs about as much as building their masks.
SMALL_BLOCK_SIZE = 32
# Up to this block size, filtering by mask is cheaper than shuffling segments.
MANY_TEXTS = 50_000


def find_similar_texts(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Find distinct text pairs within `max_distance` edits that share the blocking key `block`.

    Returns the block columns, the left `text`, the right text as `match`, and their `distance`.
    Nulls never match.
    """

    def get_distinct_texts(df: DataFrame) -> DataFrame:
        distinct_df = df.select(*block, text).dropna().distinct()
        return materialize(distinct_df) if block else distinct_df

    left_texts = get_distinct_texts(left)
    right_texts = (
        left_texts if right is left else get_distinct_texts(right)
    ).withColumnRenamed(text, "match")
    find_candidates = _candidates_in_blocks if block else _candidates_by_segments
    candidates = find_candidates(left_texts, right_texts, block, text, max_distance)
    return (
        candidates.withColumn("distance", F.levenshtein(text, "match", max_distance))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def find_nearest_texts(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Like `find_similar_texts`, but keep only each left text's minimum-distance matches."""
    # Window partitions are bounded: few distinct texts can be within a few edits of one text.
    min_distance = F.min("distance").over(Window.partitionBy(*block, text))
    return (
        find_similar_texts(left, right, block, text, max_distance)
        .withColumn("least", min_distance)
        .filter("distance = least")
        .drop("least")
    )


def find_similar_rows(
    df: DataFrame, key: str, block: Sequence[str], text: str, max_distance: int
) -> DataFrame:
    """Return row pairs with similar texts, as structs `left` and `right`, and their `distance`.

    The left row has the smaller `key`. `df` is read multiple times.
    """
    df = df.dropna(subset=[*block, text])
    fuzzy = find_similar_texts(df, df, block, text, max_distance).filter("distance > 0")
    # Every text matches itself, but only duplicate texts produce pairs of different rows.
    duplicates = (
        df.groupBy(*block, text).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    exact = duplicates.select(
        *block, text, F.col(text).alias("match"), F.lit(0).alias("distance")
    )
    pairs = _join_pairs_to_rows(fuzzy.unionByName(exact), df, df, block, text)
    return pairs.filter(F.col("left")[key] < F.col("right")[key])


def find_similar_rows_between(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Like `find_similar_rows`, but pair rows across two DataFrames with the same columns."""
    left, right = (df.dropna(subset=[*block, text]) for df in (left, right))
    pairs = find_similar_texts(left, right, block, text, max_distance)
    return _join_pairs_to_rows(pairs, left, right, block, text)


def fuzzy_match(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    text: str,
    key: str,
    max_distance: int,
) -> DataFrame:
    """Return each matched left text's minimum `distance` and the number of keys at it (`n_best`).

    The `key` column holds the right row's key if the best match is unique and is null on a tie.
    Both inputs are read multiple times.
    """
    nearest = find_nearest_texts(left, right, block, text, max_distance)
    # A key with a single spelling can't be double-counted. Pre-aggregate these keys into one row
    # per spelling, so a very common name doesn't fan out when joined to its misspellings.
    spellings = (
        right.select(*block, F.col(text).alias("match"), key).dropna().distinct()
    )
    has_one_spelling = F.col("n_spellings") == 1
    group_id = F.struct(
        F.when(has_one_spelling, F.col("match")), F.when(~has_one_spelling, F.col(key))
    )
    key_groups = (
        with_group_totals(spellings, [key], ["match"], n_spellings=F.count("*"))
        .groupBy(*block, "match", group_id.alias("bundle"))
        .agg(F.count("*").alias("n_keys"), F.min(key).alias(key))
    )
    n_best = F.sum("n_keys")
    return (
        skew_join(materialize(key_groups), nearest, [*block, "match"], "inner", [key])
        .select(*block, text, "distance", "bundle", "n_keys", key)
        .distinct()
        .groupBy(*block, text, "distance")
        .agg(n_best.alias("n_best"), F.when(n_best == 1, F.min(key)).alias(key))
    )


def _join_pairs_to_rows(
    pairs: DataFrame, left: DataFrame, right: DataFrame, block: Sequence[str], text: str
) -> DataFrame:
    payload = F.struct(*(name for name in left.columns if name not in (*block, text)))
    left_rows = left.select(*block, text, payload.alias("left"))
    right_rows = right.select(
        *block, F.col(text).alias("match"), payload.alias("right")
    )
    left_matches = skew_join(left_rows, pairs, [*block, text], "inner", ["left"])
    row_pairs = skew_join(
        right_rows, left_matches, [*block, "match"], "inner", ["right"]
    )
    return row_pairs.select("left", "right", "distance")


def _candidates_in_blocks(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    block_sizes = right.groupBy(*block).agg(F.count("*").alias("_texts"))
    large_blocks = materialize(
        block_sizes.filter(F.col("_texts") > MANY_TEXTS).select(*block)
    )
    if large_blocks.isEmpty():
        return _candidates_by_masks(left, right, block, text, max_distance)
    right_small = skew_join(right, large_blocks, block, "left_anti", ["match"])
    left_large = skew_join(left, large_blocks, block, "left_semi", [text])
    right_large = skew_join(right, large_blocks, block, "left_semi", ["match"])
    return _candidates_by_masks(
        left, right_small, block, text, max_distance
    ).unionByName(
        _candidates_by_segments(left_large, right_large, block, text, max_distance)
    )


def _candidates_by_masks(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Prefilter bounded-size blocks by bigram mask. Small blocks get mask 0 and skip the filter."""
    block_size = F.size("_texts")
    left_mask = F.col("_own")
    right_mask = F.col("_other")
    masks = F.when(block_size > SMALL_BLOCK_SIZE, F.transform("_texts", _bigram_mask))
    blocks = (
        right.groupBy(*block)
        .agg(F.collect_list("match").alias("_texts"))
        .withColumn(
            "_masks",
            masks.otherwise(F.array_repeat(F.lit(0).cast("bigint"), block_size)),
        )
    )
    n_left_only, n_right_only = (
        F.bit_count(left_mask.bitwiseXOR(right_mask).bitwiseAND(mask))
        for mask in (left_mask, right_mask)
    )
    is_candidate = (n_left_only <= 2 * max_distance) & (
        n_right_only <= 2 * max_distance
    )
    return (
        skew_join(
            left.withColumn("_own", _bigram_mask(F.col(text))),
            blocks,
            block,
            "inner",
            [text],
        )
        .select("*", F.posexplode("_masks").alias("_place", "_other"))
        .filter((right_mask == 0) | is_candidate)
        .select(*block, text, F.get("_texts", F.col("_place")).alias("match"))
    )


def _bigram_mask(text: Column) -> Column:
    """Hash the character bigrams of the space-padded text into a 64-bit mask."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    one = F.lit(1).cast("bigint")

    def add_bigram(mask: Column, pos: Column) -> Column:
        bit = F.pmod(F.hash(F.substr(padded, pos, F.lit(2))), F.lit(64))
        return mask.bitwiseOR(F.call_function("shiftleft", one, bit))

    return F.aggregate(
        F.sequence(F.lit(1), F.length(text) + 1), F.lit(0).cast("bigint"), add_bigram
    )


def _candidates_by_segments(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    n_segments = max_distance + 2
    probes = _segment_signatures(left, block, text, n_segments, growth=(-1, 0, 1))
    index = _segment_signatures(right, block, "match", n_segments, growth=(0,))
    # Put the signature first in the join keys, so sort comparisons resolve on a single number.
    return probes.join(index, ["signature", *block]).drop("signature")


def _segment_signatures(
    texts: DataFrame,
    block: Sequence[str],
    text: str,
    n_segments: int,
    growth: Sequence[int],
) -> DataFrame:
    """Emit a hash for each way that two segments of another text could occur unchanged in a text.

    `growth` lists the allowed length changes of each remaining segment. Two edits in one segment
    need no separate entry, because one of them can be attributed to an adjacent segment.
    """
    alignments = set()
    for first, second in combinations(range(n_segments), 2):
        for length_deltas in product(growth, repeat=n_segments - 2):
            shifts = sum(length_deltas[:first]), sum(length_deltas[: second - 1])
            alignments.add((first, second, *shifts, sum(length_deltas)))
    structs_sql = ", ".join(f"struct{alignment}" for alignment in sorted(alignments))
    alignment_cols = ("_first", "_second", "_first_shift", "_second_shift", "_growth")
    length = F.col("_length") - F.col("_growth")

    def get_segment(index_col: str) -> Column:
        start, stop = (
            F.floor((F.col(index_col) + step) * length / n_segments) for step in (0, 1)
        )
        return F.substr(text, start + F.col(f"{index_col}_shift") + 1, stop - start)

    signature = F.xxhash64(
        length, "_first", "_second", get_segment("_first"), get_segment("_second")
    )
    return (
        texts.select(*block, text, F.length(text).alias("_length"))
        .select("*", F.inline(F.expr(f"array({structs_sql})")).alias(*alignment_cols))
        .select(*block, text, signature.alias("signature"))
    )
