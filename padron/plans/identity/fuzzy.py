"""Fuzzy name matching for records that share no exact key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import normalize_text, name_key
from padron.functions.values import nullify_placeholder_phone
from padron.operators import identity
from padron.operators.similarity import fuzzy_match, find_similar_rows
from padron.sources.programme import REGISTRO, TALLERES, ZOOM
from padron.sources.tables import Tables
from padron.storage import materialize, materialize_all

_NAME_BLOCKING_KEYS = ["initial", "last_word"]


def fuzzy_match_attendees(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest a matching member for each attendee name that has no valid email.

    Candidates are blocked on the name's first letter and last word. A member is suggested only if
    they are the unique closest match.
    """
    tables = Tables(spark, data_dir)
    attendees = (
        tables.rows(ZOOM, "email", "nombre_zoom")
        .filter("email IS NULL")
        .groupBy(name_key(ZOOM.person_name()).alias("name_key"))
        .agg(F.count("*").alias("n_rows"))
    )
    members = tables.rows(REGISTRO, "member_id", "name_key").dropna()
    attendees, members = materialize_all(
        _split_name(attendees).filter("rest != ''"), _split_name(members)
    )
    matches = fuzzy_match(
        attendees, members, _NAME_BLOCKING_KEYS, "rest", "member_id", max_distance
    )
    return (
        attendees.join(matches, [*_NAME_BLOCKING_KEYS, "rest"], "left")
        .select("name_key", "n_rows", "distance", "n_best", "member_id")
        .fillna({"n_best": 0})
    )


def duplicate_member_candidates(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """List pairs of accounts with the same birth date and district and similar names."""
    blocking_keys = ["fecha_nacimiento", "comuna"]
    accounts = materialize(
        Tables(spark, data_dir)
        .current(REGISTRO, "member_id", "email", "phone", "name_key", *blocking_keys)
        .filter("member_id IS NOT NULL")
        .withColumn("comuna", normalize_text("comuna"))
    )
    left, right = F.col("left"), F.col("right")
    return (
        find_similar_rows(
            accounts, "member_id", blocking_keys, "name_key", max_distance
        )
        .select(
            left["member_id"].alias("left_member_id"),
            right["member_id"].alias("right_member_id"),
            "distance",
            (left["email"] == right["email"]).alias("same_address"),
            (left["phone"] == right["phone"]).alias("same_phone"),
        )
        .fillna(False)
    )


def merged_member_identities(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Resolve each member id to a person id, also merging confirmed duplicate accounts.

    Accounts with the same birth date and district and similar names are confirmed duplicates if
    they also share a phone number. Placeholder numbers and numbers used by more than five accounts
    are ignored. These links are added to those used by `resolve_identities`.
    """
    tables = Tables(spark, data_dir)
    rows = tables.rows([REGISTRO, TALLERES], "member_id", "email")
    return identity.resolve_member_ids(
        rows, find_confirmed_duplicates(tables, max_distance)
    )


def find_confirmed_duplicates(tables: Tables, max_distance: int = 2) -> DataFrame:
    """Return duplicate pairs, linking each account to the first in its block per similar name."""
    blocking_keys = ["phone", "fecha_nacimiento", "comuna"]
    phone_history = tables.rows(REGISTRO, "member_id", "phone").withColumn(
        "phone", nullify_placeholder_phone("phone")
    )
    accounts = tables.current(REGISTRO, "member_id", "name_key", *blocking_keys)
    accounts = materialize(
        accounts.withColumn("comuna", normalize_text("comuna")).dropna()
    )
    block = F.col("accounts")
    account = F.col("account")

    def is_first_with_similar_name(other: Column, index: Column) -> Column:
        is_first = F.array_position(block["name_key"], other["name_key"]) == index + 1
        return is_first & (
            F.levenshtein(account["name_key"], other["name_key"], max_distance) >= 0
        )

    return (
        identity.filter_linkable_accounts(accounts, phone_history, "phone")
        .groupBy(*blocking_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("member_id", "name_key"))).alias(
                "accounts"
            )
        )
        .withColumn("account", F.explode(block))
        .select(
            account["member_id"],
            F.explode(F.filter(block, is_first_with_similar_name)["member_id"]),
        )
        .toDF("left_member_id", "right_member_id")
        .filter("left_member_id != right_member_id")
    )


def _split_name(df: DataFrame) -> DataFrame:
    """Split `name_key` into the `initial`, `last_word` and `rest` columns.

    Names with the same last word have the same edit distance as their `rest` values.
    """
    last_word = F.substring_index("name_key", " ", -1)
    return df.withColumns(
        {
            "initial": F.substring("name_key", 1, 1),
            "last_word": last_word,
            "rest": F.left("name_key", F.length("name_key") - F.length(last_word)),
        }
    )
