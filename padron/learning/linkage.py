"""Unsupervised duplicate account detection using the Fellegi-Sunter record linkage model.

Each agreement level of a field has a probability `m` among matches and `u` among non-matches. Its
weight is log(m / u), and a pair's weights sum to its log odds. `u` is estimated from random pairs;
`m` and the match rate are fitted by expectation maximisation. Spark aggregates the pairs into
counts per agreement pattern, of which there are at most a few thousand.
"""

import logging
import math
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.values import lookup_value
from padron.learning.comparison import (
    COMPARISON_FIELDS,
    agreement_levels,
    first_word,
    get_personal_details,
)
from padron.operators.dedup import merge_fields
from padron.operators.identity import filter_linkable_accounts
from padron.operators.joins import skew_join
from padron.operators.reshape import union_all
from padron.operators.similarity import find_similar_rows, find_similar_rows_between
from padron.session import run_concurrently
from padron.sinks.files import publish
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder

log = logging.getLogger(__name__)

AgreementPattern = tuple[str | None, ...]
FieldLevel = tuple[str, str]

_PRIOR_KEY = ("prior", "any")
# Each format masks one date component, so birth dates still match if that component is mistyped.
_PARTIAL_DATE_FORMATS = ("yyyy-MM-'?'", "yyyy-'?'-dd", "'?'-MM-dd")
_MISSING_NAME_CONDITION = "given_name IS NULL OR surnames IS NULL"
_ACCOUNTS_PER_SAMPLING_BUCKET = 10_000
_MAX_ITERATIONS = 200


def probabilistic_member_linkage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the account pairs with a match probability of at least 0.5, with their scores.

    Candidate pairs have similar names and share one of the following: a birth date, a district and
    two birth date components, a district and both surnames (one may be mistyped), or a personal
    phone or email (used by at most five accounts). Incomplete names are compared on the available
    part; pairs with no comparable name part must share a personal phone or email. Writes the
    fitted weights to `linkage_weights`.
    """
    registrations = get_personal_details(Tables(spark, data_dir))
    accounts = materialize(merge_fields(registrations, "member_id", COMPARISON_FIELDS))
    n_accounts = accounts.count()
    candidates, random_counts = run_concurrently(
        spark,
        [
            lambda: materialize(_compare_pairs(generate_candidate_pairs(accounts))),
            lambda: _count_patterns(
                _compare_pairs(_sample_random_pairs(accounts, n_accounts))
            ),
        ],
    )
    weights = fit_weights(
        _count_patterns(candidates), random_counts, math.comb(n_accounts, 2)
    )
    fields, levels = zip(*weights)
    weights_table = pa.table(
        {"field": fields, "level": levels, "weight": list(weights.values())}
    )
    publish(
        spark.createDataFrame(weights_table),
        resolve_output_folder(spark, output),
        "linkage_weights",
    )

    weight_lookup = {"=".join(level): weight for level, weight in weights.items()}
    log_odds = F.lit(weights[_PRIOR_KEY])
    for field in COMPARISON_FIELDS:
        log_odds += F.coalesce(
            lookup_value(F.concat(F.lit(f"{field}="), field), weight_lookup), F.lit(0)
        )
    score = 1 / (1 + F.exp(-log_odds))
    return candidates.select(
        "left_member_id", "right_member_id", score.alias("score")
    ).filter("score >= 0.5")


def generate_candidate_pairs(accounts: DataFrame) -> DataFrame:
    """Generate distinct candidate account pairs by blocking, with the smaller id in `left`.

    Each account falls into many blocks, so the search carries only ids and joins the details last.
    """
    birth_date = F.col("birth_date")
    partial_date_keys = (
        F.concat(F.date_format(birth_date, fmt), "comuna")
        for fmt in _PARTIAL_DATE_FORMATS
    )
    # The first surname is compared as part of the name, so the blocking key needs only the second.
    blocking_keys = F.array(
        birth_date.cast("string"),
        *partial_date_keys,
        _district_blocking_key(_second_surname()),
    )
    contacts = accounts.withColumn("block", F.explode(F.array("phone", "email")))
    contacts = materialize(filter_linkable_accounts(contacts, contacts, "block"))
    block_entries = accounts.withColumn("block", F.explode(blocking_keys)).unionByName(
        contacts
    )
    block_entries = block_entries.dropna(subset="block")
    pair_dfs = run_concurrently(
        accounts.sparkSession,
        [
            lambda: _pair_by_full_name(accounts, block_entries),
            lambda: _pair_by_partial_name(block_entries),
            lambda: _pair_by_contact(contacts),
        ],
    )
    pairs = union_all(pair_dfs).distinct()
    for side, other_side in (("left", "right"), ("right", "left")):
        details = accounts.select(
            F.col("member_id").alias(side), F.struct("*").alias("account")
        )
        pairs = skew_join(materialize(pairs), details, [side], "inner", [other_side])
        pairs = pairs.drop(side).withColumnRenamed("account", side)
    return pairs.select("left", "right")


def fit_weights(
    candidate_counts: Mapping[AgreementPattern, int],
    random_counts: Mapping[AgreementPattern, int],
    n_pairs: int,
) -> dict[FieldLevel, float]:
    """Fit the match weight of each (field, level) and the prior log odds, keyed ('prior', 'any').

    `n_pairs` is the number of all possible pairs. Non-candidate pairs are treated as non-matches.
    """
    levels = sorted(
        {
            level
            for pattern in (*candidate_counts, *random_counts)
            for level in _get_field_levels(pattern)
        }
    )
    u = _estimate_level_probabilities(random_counts, levels)
    expected_matches = {
        pattern: count / 2 for pattern, count in candidate_counts.items()
    }
    for _ in range(_MAX_ITERATIONS):
        m, n_matches = _estimate_level_probabilities(expected_matches, levels), sum(
            expected_matches.values()
        )
        weights = {level: math.log(m[level] / u[level]) for level in levels}
        weights[_PRIOR_KEY] = math.log((n_matches + 0.5) / (n_pairs - n_matches + 0.5))
        for pattern, count in candidate_counts.items():
            log_odds = weights[_PRIOR_KEY] + sum(
                weights[level] for level in _get_field_levels(pattern)
            )
            expected_matches[pattern] = count / (1 + math.exp(-log_odds))
        if math.isclose(sum(expected_matches.values()), n_matches, rel_tol=1e-7):
            return weights
    log.warning(
        "The match weights were still changing after %d iterations", _MAX_ITERATIONS
    )
    return weights


def _pair_by_full_name(accounts: DataFrame, block_entries: DataFrame) -> DataFrame:
    name = F.concat("given_name", F.lit(" "), first_word("surnames"))
    second_surname = _second_surname()
    # Catch typos in the second surname by blocking on the name and fuzzy-matching that surname.
    surname_entries = accounts.withColumns(
        {"block": _district_blocking_key(F.lit("|"), name), "name": second_surname}
    )
    name_entries = (
        block_entries.withColumn("name", name)
        .unionByName(surname_entries)
        .dropna(subset=["block", "name"])
    )
    name_entries = materialize(name_entries.select("member_id", "block", "name"))
    return _order_pair_ids(
        find_similar_rows(name_entries, "member_id", ["block"], "name", max_distance=2)
    )


def _pair_by_partial_name(block_entries: DataFrame) -> DataFrame:
    """Fuzzy-match accounts with incomplete names within their blocks on the available name part."""
    exploded_parts = F.posexplode(F.array("given_name", first_word("surnames"))).alias(
        "part", "name"
    )
    name_parts = block_entries.select("*", exploded_parts).dropna(subset="name")
    block_cols = ["block", "part"]
    search_cols = ["member_id", *block_cols, "name"]
    incomplete = materialize(
        name_parts.filter(_MISSING_NAME_CONDITION).select(search_cols)
    )
    name_parts = name_parts.select(search_cols)
    candidates = skew_join(
        name_parts,
        incomplete.select(block_cols).distinct(),
        block_cols,
        "left_semi",
        ["member_id"],
    )
    pairs = find_similar_rows_between(
        incomplete, materialize(candidates), block_cols, "name", max_distance=2
    )
    return _order_pair_ids(pairs)


def _pair_by_contact(contacts: DataFrame) -> DataFrame:
    """Pair accounts that share a personal phone or email but have no comparable name part."""
    account = F.struct(*contacts.drop("block").columns)
    incomplete = contacts.filter(_MISSING_NAME_CONDITION).select(
        "block", account.alias("left")
    )
    pairs = incomplete.join(contacts.select("block", account.alias("right")), "block")
    levels = agreement_levels(F.col("left"), F.col("right"))
    return _order_pair_ids(
        pairs.filter(levels["given_name"].isNull() & levels["surnames"].isNull())
    )


def _order_pair_ids(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and return each pair's ids, with the smaller id in `left`."""
    ids = F.col("left.member_id"), F.col("right.member_id")
    ordered_ids = F.least(*ids).alias("left"), F.greatest(*ids).alias("right")
    return pairs.filter(ids[0] != ids[1]).select(*ordered_ids)


def _second_surname() -> Column:
    return F.nullif(F.regexp_extract("surnames", " (.+)", 1), F.lit(""))


def _district_blocking_key(*key_parts: Column) -> Column:
    return F.concat("comuna", F.lit("|"), *key_parts)


def _get_field_levels(pattern: AgreementPattern) -> list[FieldLevel]:
    return [(field, level) for field, level in zip(COMPARISON_FIELDS, pattern) if level]


def _estimate_level_probabilities(
    pattern_counts: Mapping[AgreementPattern, float], levels: list[FieldLevel]
) -> dict[FieldLevel, float]:
    """Estimate each level's probability given that its field is non-null, smoothed to avoid 0."""
    counts = Counter(dict.fromkeys(levels, 0.5))
    totals = Counter()
    for pattern, count in pattern_counts.items():
        counts.update(dict.fromkeys(_get_field_levels(pattern), count))
    for (field, _), count in counts.items():
        totals[field] += count
    return {level: count / totals[level[0]] for level, count in counts.items()}


def _sample_random_pairs(accounts: DataFrame, n_accounts: int) -> DataFrame:
    """Sample pseudo-random pairs by pairing each account with the next one in its hash bucket."""
    id_hash = F.xxhash64("member_id")
    bucket = F.pmod(id_hash, F.lit(n_accounts // _ACCOUNTS_PER_SAMPLING_BUCKET + 1))
    next_account = F.lead(F.struct("*")).over(
        Window.partitionBy(bucket).orderBy(id_hash)
    )
    return accounts.select(F.struct("*").alias("left"), next_account.alias("right"))


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    levels = agreement_levels(F.col("left"), F.col("right"))
    return pairs.select(
        F.col("left.member_id").alias("left_member_id"),
        F.col("right.member_id").alias("right_member_id"),
        *(level.alias(field) for field, level in levels.items()),
    )


def _count_patterns(comparisons: DataFrame) -> dict[AgreementPattern, int]:
    rows = sorted(comparisons.groupBy(*COMPARISON_FIELDS).count().collect(), key=str)
    return {tuple(pattern): count for *pattern, count in rows}
