"""Clerical review for identity resolution: flag suspect links and apply review decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators import identity
from padron.operators.bridges import MAX_EDGES_PER_TASK, find_bridges
from padron.operators.components import connected_components
from padron.operators.dedup import LOAD_ORDER
from padron.operators.groups import with_group_totals
from padron.operators.joins import skew_join
from padron.plans.identity.master import build_master, n_activities
from padron.session import run_concurrently
from padron.sinks.releases import Release
from padron.sources.programme import PRIORITY_FIELDS, REGISTRO, SOURCES, TALLERES
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder


def identity_bridge_links(
    spark: SparkSession, data_dir: str, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find bridge edges: account-email links whose removal would split an individual's accounts.

    `n_rows` is the number of rows supporting the link. `member_side` and `email_side` count the
    accounts that would stay connected to the account and to the email without it. A typo shows up
    as a single-row link between two large components.
    """
    rows = (
        Tables(spark, data_dir)
        .rows([REGISTRO, TALLERES], "member_id", "email")
        .dropna()
    )
    links = materialize(
        rows.groupBy("member_id", "email").agg(F.count("*").alias("n_rows"))
    )
    keys = identity.materialize_keys(links)
    # An email with one account links no others, and one shared by too many is not an identity key.
    shared_emails = (
        links.groupBy("email")
        .count()
        .filter(F.col("count").between(2, identity.MAX_ACCOUNTS_PER_KEY))
    )
    shared_links = materialize(
        skew_join(links, shared_emails, ["email"], "left_semi", ["member_id"])
    )
    edges = (
        identity.assign_person_ids(shared_links, keys, ["email"])
        .withColumns({"left": identity.member_key(), "right": identity.email_key()})
        .withColumn("component", F.col("person_id"))
    )
    return find_bridges(edges, _is_member_key, task_edges).select(
        "member_id",
        "email",
        "person_id",
        "n_rows",
        F.col("left_side").alias("member_side"),
        F.col("right_side").alias("email_side"),
    )


def merged_member_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the master with one row per person, merging individuals confirmed as duplicates.

    `n_groups` is the number of pre-review individuals merged into each person. Publishes `master`
    and `identity_map` (source rows to merged people) as one release.
    """
    tables = Tables(spark, data_dir)
    rows = materialize(tables.rows(SOURCES, "source", "row_id", "member_id", "email"))
    accounts = rows.filter(F.col("source") == REGISTRO.name)
    unmerged_keys, confirmed_pairs = run_concurrently(
        spark,
        [
            lambda: identity.materialize_keys(rows),
            lambda: materialize(
                find_confirmed_duplicates(tables.table("match_reviews"), accounts)
            ),
        ],
    )
    keys = materialize(merge_individuals(unmerged_keys, confirmed_pairs))
    master = build_master(
        keys,
        tables.rows(REGISTRO, "member_id", "email", *LOAD_ORDER, *PRIORITY_FIELDS),
        tables.activities(SOURCES, "source", "member_id", "email", "event_time"),
        n_accounts=F.count_if(_is_member_key(F.col("key"))),
        n_groups=F.count_if(F.col("key") == F.col("individual")),
    ).select("person_id", "n_accounts", "n_groups", *PRIORITY_FIELDS, n_activities())
    assigned = identity.assign_person_ids(rows, keys).select(
        "source", "row_id", "person_id"
    )
    draft = Release.current(spark, resolve_output_folder(spark, output)).draft(
        keep_tables=False
    )
    draft.write_all(master=master, identity_map=assigned)
    return draft.publish().table("master")


def find_confirmed_duplicates(reviews: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the member key pairs (`left`, `right`) whose latest review confirms a match.

    A review counts only if it has a decision and both its rows are in `accounts` with a member id.
    """
    pairs = reviews.filter("is_match IS NOT NULL")
    for side in ("left", "right"):
        join_key = f"{side}_row_id"
        members = accounts.select(
            F.col("row_id").alias(join_key), identity.member_key().alias(side)
        )
        pairs = skew_join(pairs, members.dropna(), [join_key], "inner", ["pair_id"])
    sorted_pair = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    latest_decision = F.max_by("is_match", F.struct("reviewed_at", "pair_id")).alias(
        "is_match"
    )
    return (
        pairs.groupBy(*sorted_pair)
        .agg(latest_decision)
        .filter("is_match")
        .drop("is_match")
    )


def merge_individuals(keys: DataFrame, pairs: DataFrame) -> DataFrame:
    """Reassign each key's `person_id` after merging the individuals linked by the key `pairs`.

    The previous id is kept as `individual`. Only individuals in `pairs` are included in the graph.
    """
    for side, other in (("left", "right"), ("right", "left")):
        resolved = skew_join(
            pairs, keys.withColumnRenamed("key", side), [side], "inner", [other]
        )
        pairs = resolved.select(F.col("person_id").alias(side), other)
    merged_ids = with_group_totals(
        connected_components(pairs), ["component"], ["node"], human=F.min("node")
    ).select(F.col("node").alias("individual"), "human")
    joined = skew_join(
        keys.toDF("key", "individual"), merged_ids, ["individual"], "left", ["key"]
    )
    return joined.select(
        "key", "individual", F.coalesce("human", "individual").alias("person_id")
    )


def _is_member_key(key: Column) -> Column:
    return key.startswith(identity.MEMBER_PREFIX)
