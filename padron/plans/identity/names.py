"""Fuzzy matching of names to members, tolerating reordered or missing name parts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.groups import top_k
from padron.operators.joins import skew_join
from padron.operators.word_sets import (
    count_document_frequency,
    find_similar_sets,
    add_idf_weights,
    word_set,
)
from padron.sources.programme import REGISTRO, TALLERES, ZOOM
from padron.sources.tables import Tables
from padron.storage import materialize, materialize_all

_TOLERANCE = 1e-9


def weighted_name_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.55
) -> DataFrame:
    """Propose a matching member for each name that has neither an email nor a member id.

    Names are compared as IDF-weighted word sets, so rare words count more than common ones. A
    member is a candidate if any of their names reaches the similarity `threshold`. The most
    similar candidate is proposed unless there is a tie.
    """
    tables = Tables(spark, data_dir)
    name_tokens = word_set("name_key").alias("set")
    unidentified = tables.rows(
        [ZOOM, TALLERES], "name_key", "email", "member_id"
    ).filter("name_key IS NOT NULL AND email IS NULL AND member_id IS NULL")
    accounts = tables.rows(REGISTRO, "member_id", "name_key").dropna()
    queries, names = materialize_all(
        unidentified.select("name_key").distinct().select("name_key", name_tokens),
        accounts.select("member_id", name_tokens).distinct(),
    )
    doc_freq, name_counts = materialize_all(
        count_document_frequency(names, "member_id"), names.groupBy("member_id").count()
    )
    n_members = name_counts.count()
    similar_pairs = find_similar_sets(
        add_idf_weights(queries, doc_freq, n_members),
        add_idf_weights(names, doc_freq, n_members),
        threshold - _TOLERANCE,
    )
    matches = _select_best_matches(
        materialize(similar_pairs), _find_members_by_name(names, name_counts)
    )
    return queries.join(matches.withColumnRenamed("left", "set"), "set", "left").select(
        "name_key",
        F.zeroifnull("n_candidates").alias("n_candidates"),
        "similarity",
        "member_id",
    )


def _find_members_by_name(names: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Map each name (`right`) to its members, collapsing those with no other name into one row."""
    multi_name_member_id = F.when(F.col("count") > 1, F.col("member_id"))
    return (
        skew_join(names, name_counts, ["member_id"], "inner", ["set"])
        .groupBy(F.col("set").alias("right"), multi_name_member_id.alias("apart"))
        .agg(F.min("member_id").alias("member_id"), F.count("*").alias("n_members"))
    )


def _select_best_matches(
    similar_pairs: DataFrame, members_by_name: DataFrame
) -> DataFrame:
    """Return the candidate count, top similarity and untied best match per query name (`left`)."""
    score_groups = materialize(
        skew_join(similar_pairs, members_by_name, ["right"], "inner", ["left"])
        .groupBy("left", "member_id", "n_members")
        .agg(F.max("similarity").alias("similarity"))
        .groupBy("left", "similarity")
        .agg(
            F.min("member_id").alias("member_id"), F.sum("n_members").alias("n_members")
        )
    )
    best, second = (
        F.max(F.when(F.col("position") == rank, F.col("similarity"))) for rank in (1, 2)
    )
    is_unambiguous = (F.min_by("n_members", "position") == 1) & F.coalesce(
        best - second > _TOLERANCE, F.lit(True)
    )
    best_matches = (
        top_k(score_groups, [F.desc("similarity")], 2, per=["left"])
        .groupBy("left")
        .agg(
            best.alias("similarity"),
            F.when(is_unambiguous, F.min_by("member_id", "position")).alias(
                "member_id"
            ),
        )
    )
    candidate_counts = score_groups.groupBy("left").agg(
        F.sum("n_members").alias("n_candidates")
    )
    return candidate_counts.join(best_matches, "left")
