"""Master tables: one row per individual, or per email for the incrementally upserted table."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import start_of_day
from padron.operators import identity
from padron.operators.dedup import LOAD_ORDER, claim, claimed_value
from padron.operators.joins import dimension_join
from padron.operators.reshape import union_all
from padron.plans.dates import LAST_CLOSE
from padron.session import run_concurrently
from padron.sinks.files import publish
from padron.sinks.keyed import KeyedTable
from padron.sinks.releases import Release
from padron.sources.programme import PLACEHOLDERS, PRIORITY_FIELDS, REGISTRO, SOURCES
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder, scratch_scope

_LOAD_KEYS = ["source", "loaded_at"]
_LOAD_EMAIL_KEYS = [*_LOAD_KEYS, "email"]
_CLOSED_COLUMNS = {name: f"closed_{name}" for name in PRIORITY_FIELDS}


def consolidate_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve identities across all sources and build the master, one row per individual.

    Publishes one release with `master`, `identity_map` (source rows to individuals) and
    `unassigned` (the number of rows per source that have no `person_id` in the map).
    """
    tables = Tables(spark, data_dir)
    draft = Release.current(spark, resolve_output_folder(spark, output)).draft(
        keep_tables=False
    )
    rows = materialize(tables.rows(SOURCES, "source", "row_id", "member_id", "email"))
    keys = identity.materialize_keys(rows)

    def write_identity_map() -> None:
        assigned = identity.assign_person_ids(rows, keys).select(
            "source", "row_id", "person_id"
        )
        unassigned = draft.write("identity_map", assigned).filter("person_id IS NULL")
        draft.write("unassigned", _count_rows(unassigned, ["source"]))

    master = build_master(
        keys,
        tables.rows(REGISTRO, "member_id", "email", *LOAD_ORDER, *PRIORITY_FIELDS),
        tables.activities(SOURCES, "source", "member_id", "email", "event_time"),
    )
    run_concurrently(
        spark, [partial(draft.write, "master", master), write_identity_map]
    )
    return draft.publish().table("master")


def build_master(
    keys: DataFrame,
    registrations: DataFrame,
    activities: DataFrame,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate contact keys, priority fields, activity counts and time range per individual.

    Rows are pre-aggregated by identity key before joining to `keys`, so both joins are one-to-one.
    `extra_aggs` are additional aggregations over each individual's keys.
    """
    join_key = identity.identity_join_key().alias("key")
    count_filters = {
        f"n_{source.name}": F.col("source") == source.name for source in SOURCES
    }
    profiles = registrations.groupBy(join_key).agg(*_best_claims())
    activity_stats = activities.groupBy(join_key).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_filters.items()
        ),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return (
        keys.join(profiles, "key", "left")
        .join(activity_stats, "key", "left")
        .groupBy("person_id")
        .agg(
            F.min(identity.strip_key_prefix(F.col("key"), identity.EMAIL_PREFIX)).alias(
                "email"
            ),
            F.min(
                identity.strip_key_prefix(F.col("key"), identity.MEMBER_PREFIX)
            ).alias("member_id"),
            *(_value(name, F.max(name)) for name in PRIORITY_FIELDS),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_filters),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
    )


def n_activities() -> Column:
    """Return the total activity count across sources for a `build_master` row."""
    return sum(F.col(f"n_{source.name}") for source in SOURCES).alias("n_activities")


def master_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = LAST_CLOSE,
) -> DataFrame:
    """Upsert all unprocessed loads into `people`, the stored master table keyed by email.

    If the table doesn't exist, it is initialized from the loads before `since`. Returns the master
    with each person's changes from `since` onward: `action` and `profile_changed`. A late-arriving
    load dated before `since` is treated as if it had arrived on time.
    """
    master = KeyedTable(
        spark, f"{resolve_output_folder(spark, output)}/people", ["email"]
    )
    rows = Tables(spark, data_dir).rows(
        SOURCES, "source", "email", *LOAD_ORDER, *PRIORITY_FIELDS
    )
    cutoff = start_of_day(since)
    if master.last_batch() is None:
        merge_into_master(master, rows.filter(F.col("loaded_at") < cutoff), since)
    merge_into_master(master, rows, since)
    action = (
        F.when(F.col("first_loaded_at") >= cutoff, "inserted")
        .when(F.col("last_loaded_at") >= cutoff, "updated")
        .otherwise("untouched")
    )
    profile = [_value(name, F.col(name)) for name in PRIORITY_FIELDS]
    previous_profile = [
        _value(name, _best_claim_before(name, since)) for name in PRIORITY_FIELDS
    ]
    has_changed = F.struct(*profile) != F.struct(*previous_profile)
    return master.read().select(
        "email",
        *profile,
        "n_rows",
        action.alias("action"),
        ((action == "updated") & has_changed).alias("profile_changed"),
    )


def merge_into_master(
    master: KeyedTable, batch: DataFrame, since: date = LAST_CLOSE
) -> None:
    """Upsert a batch of complete loads, writing only the rows of the affected people.

    A load is the set of rows sharing a `source` and `loaded_at`. Loads may arrive in any order.
    The merge is idempotent: loads already merged with the same row count are skipped, so a batch
    can be replayed alone or with others. A load that has grown is merged again without
    double-counting. For each field, the master stores both the best claim overall and the best
    claim from before `since`.
    """
    spark = master.spark
    ledger = _MergeLedger(master)
    loads = _count_rows(batch, _LOAD_KEYS)
    rows = batch.filter("email IS NOT NULL")
    if not ledger.batch:
        entries = {"loads": loads, "shares": _count_rows(rows, _LOAD_EMAIL_KEYS)}
        run_concurrently(
            spark, [partial(ledger.add, *entry) for entry in entries.items()]
        )
        master.upsert(_aggregate_by_email(_to_master_rows(rows), since), ledger.batch)
        return
    loads = ledger.add(
        "loads", loads.join(ledger.read("loads", loads), loads.columns, "left_anti")
    )
    if not (min_loaded_at := loads.agg(F.min("loaded_at").cast("string")).first()[0]):
        return
    # A literal lower bound on `loaded_at` can be pushed down, so scans skip older loads' files.
    is_recent = F.col("loaded_at") >= F.lit(min_loaded_at).cast("timestamp_ntz")
    with scratch_scope(spark):
        rows = materialize(
            dimension_join(rows.filter(is_recent), loads, _LOAD_KEYS, "left_semi")
        )
        counts = ledger.add("shares", _count_rows(rows, _LOAD_EMAIL_KEYS))
        offsets = _offset_replayed_counts(
            counts, ledger.read("shares", counts).filter(is_recent)
        )
        updates = materialize(
            _aggregate_by_email(union_all([_to_master_rows(rows), offsets]), since)
        )
        existing = master.read().join(updates, "email", "left_semi")
        master.upsert(
            _aggregate_by_email(updates.unionByName(existing), since), ledger.batch
        )


class _MergeLedger:
    """Tracks row counts merged into a master, per load (`loads`) and per load and email (`shares`).

    Entries for the next `batch` are written ahead and take effect once the master commits it.
    """

    def __init__(self, master: KeyedTable):
        last_batch = master.last_batch()
        self.master = master
        self.batch = 0 if last_batch is None else last_batch + 1

    def add(self, name: str, counts: DataFrame) -> DataFrame:
        return publish(counts, f"{self.master.path}_{name}", f"batch={self.batch}")

    def read(self, name: str, template_df: DataFrame) -> DataFrame:
        reader = self.master.spark.read.schema(
            f"{template_df.schema.toDDL()}, batch int"
        )
        return reader.parquet(f"{self.master.path}_{name}").filter(
            F.col("batch") < self.batch
        )


def _count_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def _offset_replayed_counts(counts: DataFrame, merged_counts: DataFrame) -> DataFrame:
    """Return negative `n_rows` to offset replayed rows. Replays affect no other column."""
    prior_counts = merged_counts.groupBy(*_LOAD_EMAIL_KEYS).agg(
        F.max("n_rows").alias("counted")
    )
    replayed = F.least("n_rows", "counted")
    return counts.join(prior_counts, _LOAD_EMAIL_KEYS).select(
        "email", (-replayed).alias("n_rows")
    )


def _to_master_rows(df: DataFrame) -> DataFrame:
    """Project each row that has an email onto the master schema, without aggregating."""
    claims = {
        name: claim(name, placeholder=PLACEHOLDERS.get(name))
        for name in PRIORITY_FIELDS
    }
    return df.filter("email IS NOT NULL").select(
        "email",
        *(
            expr.alias(alias)
            for name, expr in claims.items()
            for alias in (name, _CLOSED_COLUMNS[name])
        ),
        F.lit(1).alias("n_rows"),
        *(
            F.col("loaded_at").alias(name)
            for name in ("first_loaded_at", "last_loaded_at")
        ),
    )


def _aggregate_by_email(df: DataFrame, since: date) -> DataFrame:
    """Aggregate master rows into one row per email."""
    return df.groupBy("email").agg(
        *(F.max(name).alias(name) for name in PRIORITY_FIELDS),
        *(
            F.max(_best_claim_before(name, since)).alias(alias)
            for name, alias in _CLOSED_COLUMNS.items()
        ),
        F.sum("n_rows").alias("n_rows"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def _best_claim_before(name: str, since: date) -> Column:
    """Return the best claim loaded before `since`, out of a field's current and closed claims."""
    claims = F.col(name), F.col(_CLOSED_COLUMNS[name])
    return F.greatest(
        *(F.when(col["loaded_at"] < start_of_day(since), col) for col in claims)
    )


def _best_claims() -> list[Column]:
    return [
        F.max(claim(name, placeholder=PLACEHOLDERS.get(name))).alias(name)
        for name in PRIORITY_FIELDS
    ]


def _value(name: str, best_claim: Column) -> Column:
    return claimed_value(best_claim, PLACEHOLDERS.get(name)).alias(name)
