"""Identity resolution: determine which records refer to the same person.

A record's keys are 'email:' plus its address and 'member:' plus its member id. A person is a set
of keys linked through records, and the smallest of those keys is the `person_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.operators.components import connected_components
from padron.operators.groups import collect_bounded_sets, with_group_totals
from padron.operators.joins import skew_join
from padron.storage import materialize

EMAIL_PREFIX = "email:"
MEMBER_PREFIX = "member:"

# A value used by more accounts than this is a placeholder or belongs to a shared room, so it does
# not identify a person.
MAX_ACCOUNTS_PER_KEY = 5


def email_key() -> Column:
    """Return the identity key for a row's `email`, or null."""
    return F.concat(F.lit(EMAIL_PREFIX), "email")


def member_key() -> Column:
    """Return the identity key for a row's `member_id`, or null."""
    return F.concat(F.lit(MEMBER_PREFIX), "member_id")


def identity_join_key() -> Column:
    """Return a row's join key, preferring the member id, which unlike an email is always valid."""
    return F.coalesce(member_key(), email_key())


def strip_key_prefix(key: Column, prefix: str) -> Column:
    """Extract the email or member id from a key with the given prefix; null for other keys."""
    return F.when(key.startswith(prefix), F.substr(key, F.lit(len(prefix) + 1)))


def link_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Use an exact key as `person_id` for (`source`, `row_id`) rows; count its rows and sources."""
    return with_group_totals(
        df.select("source", "row_id", key.alias("person_id")),
        ["person_id"],
        ["source", "row_id"],
        linked_records=F.count("*"),
        linked_sources=F.count_distinct("source"),
    ).fillna(0, ["linked_records", "linked_sources"])


def resolve_keys(
    df: DataFrame,
    account_links: DataFrame | None = None,
    most_accounts: int = MAX_ACCOUNTS_PER_KEY,
) -> DataFrame:
    """Return one row per `key` of the (`member_id`, `email`) rows, with `person_id` and `n_keys`.

    Emails shared by more than `most_accounts` member ids are excluded. `account_links` adds
    externally known matches, as pairs of `left_member_id` and `right_member_id`.
    """
    keys = df.select(
        "member_id", F.explode(F.array(email_key(), member_key())).alias("clue")
    )
    account_groups = _group_accounts_by_identifier(keys, most_accounts)
    edges = _build_account_edges(account_groups)
    if account_links is not None:
        edges = edges.union(account_links.select("left_member_id", "right_member_id"))

    # Only linked accounts enter the graph; each key inherits the component of one of its accounts.
    key_nodes = account_groups.select(
        F.col("clue").alias("key"), F.get("values", 0).alias("node")
    )
    component_key = F.concat(F.lit(MEMBER_PREFIX), F.coalesce("component", "node"))
    grouped = skew_join(
        key_nodes, connected_components(edges), ["node"], spread_by=["key"]
    ).select("key", F.coalesce(component_key, "key").alias("group"))
    return with_group_totals(
        grouped, ["group"], ["key"], person_id=F.min("key"), n_keys=F.count("*")
    ).drop("group")


def materialize_keys(df: DataFrame) -> DataFrame:
    """Materialize the `key` to `person_id` mapping from `resolve_keys` for reuse."""
    return materialize(resolve_keys(df).select("key", "person_id"))


def resolve_member_ids(
    df: DataFrame, account_links: DataFrame | None = None
) -> DataFrame:
    """Map each `member_id` to its `person_id` using `resolve_keys`."""
    keys = resolve_keys(df.filter("member_id IS NOT NULL"), account_links)
    return keys.select(
        strip_key_prefix(F.col("key"), MEMBER_PREFIX).alias("member_id"), "person_id"
    ).dropna()


def assign_person_ids(
    df: DataFrame, keys: DataFrame, spread_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Add the columns of `resolve_keys` to each row; they are null for unmatched rows."""
    keyed = df.withColumn("key", identity_join_key())
    return skew_join(keyed, keys, ["key"], "left", spread_by).drop("key")


def cluster_accounts(
    identifiers: DataFrame, most_accounts: int = MAX_ACCOUNTS_PER_KEY
) -> DataFrame:
    """Cluster the `member_id`s that share an identifier (`clue`), directly or transitively.

    Returns each linked account with its `cluster_id` (the smallest id) and `cluster_size`.
    """
    components = connected_components(
        _build_account_edges(_group_accounts_by_identifier(identifiers, most_accounts))
    )
    return with_group_totals(
        components,
        ["component"],
        ["node"],
        cluster_id=F.min("node"),
        cluster_size=F.count("*"),
    ).select(F.col("node").alias("member_id"), "cluster_id", "cluster_size")


def filter_linkable_accounts(
    accounts: DataFrame, identifiers: DataFrame, column: str
) -> DataFrame:
    """Keep accounts whose `column` value has 2 to `MAX_ACCOUNTS_PER_KEY` members in `identifiers`."""
    account_groups = _group_accounts_by_identifier(
        identifiers.select("member_id", F.col(column).alias("clue")),
        MAX_ACCOUNTS_PER_KEY,
    )
    shared_values = account_groups.filter(F.size("values") > 1).select(
        F.col("clue").alias(column)
    )
    return skew_join(accounts, shared_values, [column], "left_semi", ["member_id"])


def _group_accounts_by_identifier(
    identifiers: DataFrame, most_accounts: int
) -> DataFrame:
    """Collect each identifier's accounts into `values`, dropping identifiers with too many."""
    groups = collect_bounded_sets(
        identifiers.filter(F.isnotnull("clue")), ["clue"], "member_id", most_accounts
    )
    return materialize(groups.filter(F.isnotnull("values")))


def _build_account_edges(account_groups: DataFrame) -> DataFrame:
    """Build edges from each shared identifier's first account to each of its accounts."""
    return account_groups.filter(F.size("values") > 1).select(
        F.get("values", 0).alias("left"), F.explode("values").alias("right")
    )
