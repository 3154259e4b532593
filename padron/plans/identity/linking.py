"""Record linkage on exact keys: emails, member ids and phone numbers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import normalize_text
from padron.operators import identity
from padron.operators.joins import skew_join
from padron.plans.dates import LAST_CLOSE
from padron.session import run_concurrently
from padron.sources.programme import REGISTRO, SOURCES, TALLERES
from padron.sources.tables import Tables
from padron.storage import materialize


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive normalized email, phone and name match keys for every row."""
    rows = Tables(spark, data_dir).rows(
        SOURCES, "source", "row_id", "email", "phone", "name_key"
    )
    return rows.withColumnsRenamed({"email": "email_key", "phone": "phone_key"})


def link_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the same person id to current records that share an email, across all sources."""
    records = Tables(spark, data_dir).current(SOURCES, "source", "row_id", "email")
    return identity.link_by_key(records, identity.email_key()).select(
        "source", "row_id", "person_id", "linked_records", "linked_sources"
    )


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all rows by member id and email, so that an email change doesn't split an identity."""
    tables = Tables(spark, data_dir)
    rows = materialize(tables.rows(SOURCES, "source", "row_id", "member_id", "email"))
    return (
        identity.assign_person_ids(rows, identity.resolve_keys(rows))
        .select("source", "row_id", "person_id", "n_keys")
        .fillna({"n_keys": 0})
    )


def shared_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and phones shared across accounts; `deny` flags those too common to link on."""
    rows = Tables(spark, data_dir).rows(
        [REGISTRO, TALLERES], "member_id", "email", "phone"
    )
    return (
        rows.unpivot("member_id", ["email", "phone"], "kind", "value")
        .dropna()
        .groupBy("kind", "value")
        .agg(
            F.count_distinct("member_id").alias("n_members"),
            F.count("*").alias("n_rows"),
        )
        .filter("n_members > 1")
        .withColumn("deny", F.col("n_members") > identity.MAX_ACCOUNTS_PER_KEY)
    )


def advanced_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share an email, a phone and given name, or a name and birth date."""
    tables = Tables(spark, data_dir)
    rows = tables.rows(
        REGISTRO,
        "member_id",
        "email",
        "phone",
        "nombre",
        "name_key",
        "fecha_nacimiento",
    ).filter("member_id IS NOT NULL")
    # Phones and dates are fixed-width, so the composite keys need no separator.
    link_keys = F.array(
        identity.email_key(),
        F.concat(F.lit("phone:"), "phone", normalize_text("nombre")),
        F.concat(F.lit("birth:"), F.col("fecha_nacimiento").cast("string"), "name_key"),
    )
    clusters = identity.cluster_accounts(
        rows.select("member_id", F.explode(link_keys).alias("clue"))
    )
    accounts = tables.rows(REGISTRO, "member_id").dropna().distinct()
    return accounts.join(clusters, "member_id", "left").select(
        "member_id",
        F.coalesce("cluster_id", "member_id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def identity_change_log(
    spark: SparkSession, data_dir: str, since: date = LAST_CLOSE
) -> DataFrame:
    """Classify how loads on or after `since` changed each member's person id.

    `change` is the first that applies of 'new', 'split' (an email turned out to be shared),
    'merged', 'renamed' and 'same'.
    """
    old_ids, new_ids = run_concurrently(
        spark,
        [
            partial(
                _resolve_person_ids,
                Tables(spark, data_dir, loaded_before=since),
                "old_person_id",
            ),
            partial(_resolve_person_ids, Tables(spark, data_dir), "new_person_id"),
        ],
    )
    members = materialize(new_ids.join(old_ids, "member_id", "left"))
    split_ids = _find_spanning_groups(
        members, "old_person_id", "new_person_id", "is_split"
    )
    merged_ids = _find_spanning_groups(
        members, "new_person_id", "old_person_id", "is_merged"
    )
    members = skew_join(members, split_ids, ["old_person_id"], spread_by=["member_id"])
    members = skew_join(members, merged_ids, ["new_person_id"], spread_by=["member_id"])
    change = (
        F.when(F.isnull("old_person_id"), "new")
        .when(F.col("is_split"), "split")
        .when(F.col("is_merged"), "merged")
        .when(F.col("old_person_id") != F.col("new_person_id"), "renamed")
        .otherwise("same")
    )
    return members.select(
        "member_id", "old_person_id", "new_person_id", change.alias("change")
    )


def _resolve_person_ids(tables: Tables, name: str) -> DataFrame:
    rows = tables.rows([REGISTRO, TALLERES], "member_id", "email")
    return identity.resolve_member_ids(rows).withColumnRenamed("person_id", name)


def _find_spanning_groups(
    df: DataFrame, group_key: str, other_key: str, flag: str
) -> DataFrame:
    """Return the `group_key` values that map to more than one distinct `other_key` value."""
    return (
        df.groupBy(group_key)
        .agg((F.min(other_key) != F.max(other_key)).alias(flag))
        .filter(flag)
    )
