"""Full and incremental loads of the typed layer. Both produce the same result.

The warehouse is a release with one table per source, partitioned by `month`; `people`, bucketed by
email hash; and `months`, which holds monthly record and people counts. Each delivery is compared
against the stored keys. Only month partitions with added or removed rows, and buckets containing
changed people, are rewritten.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.dedup import LOAD_ORDER, claim, claimed_value
from padron.operators.joins import measured_bytes, skew_join
from padron.operators.reshape import union_all
from padron.operators.staging import provides_column, staged_columns
from padron.session import run_concurrently
from padron.sinks.buckets import Buckets, grow_buckets
from padron.sinks.releases import Draft, Release
from padron.sources.programme import PLACEHOLDERS, PRIORITY_FIELDS, SOURCES
from padron.sources.spec import Source
from padron.sources.tables import Tables
from padron.sources.warehouse import Warehouse, build_warehouse_rows
from padron.storage import materialize, scratch_scope

VIEW_PREFIX = "warehouse_"

# About a million record keys, which are far cheaper to broadcast than shuffling their partitions.
_BROADCAST_BYTES = 32 * 1024 * 1024

_MONTH_KEYS = ["source", "month"]
_CLAIM_COLUMNS = {name: f"claim_{name}" for name in PRIORITY_FIELDS}
_FIRST_ACTIVITY_COLUMNS = {source.name: f"first_in_{source.name}" for source in SOURCES}


def load_delivery(
    spark: SparkSession,
    delivery_dir: str,
    warehouse: str,
    loaded_from: date | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Upsert a directory of tables into the warehouse, optionally filtered by load date.

    Deliveries may overlap, repeat or arrive out of order: a row only replaces an older version of
    the same record. An interrupted load leaves the last release readable and is safe to rerun.
    Registers the SQL views `warehouse_<source>` and `warehouse_people`. Returns the `records`,
    `people`, `added` and `removed` counts per source and month.
    """
    delivery = Tables(spark, delivery_dir, loaded_before, loaded_from)
    return _load(delivery, Release.current(spark, warehouse).draft())[1]


def build_warehouse(spark: SparkSession, tables_dir: str, warehouse: str) -> DataFrame:
    """Fully rebuild the warehouse from a directory of tables and return its `people`.

    Each row holds a person's priority profile fields and first activity timestamp.
    """
    draft = Release.current(spark, warehouse).draft(keep_tables=False)
    release, _ = _load(Tables(spark, tables_dir), draft)
    return Warehouse(release).people(*PRIORITY_FIELDS, "first_activity")


def query_warehouse(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run SQL on a warehouse's current tables: `warehouse_<source>` and `warehouse_people`."""
    Release.current(spark, warehouse).register(VIEW_PREFIX)
    return spark.sql(statement)


def _load(delivery: Tables, draft: Draft) -> tuple[Release, DataFrame]:
    spark = draft.spark
    existing_sources = [source for source in SOURCES if source.name in draft.tables]
    with scratch_scope(spark):
        upsert_tasks = [
            partial(_prepare_upserts, delivery, draft, source) for source in SOURCES
        ]
        upserts = dict(zip(SOURCES, run_concurrently(spark, upsert_tasks)))
        # Valid timestamps span at most 2,400 months, which bounds the rows collected to the driver.
        change_counts = union_all(
            _count_monthly_changes(upserts[source], source) for source in SOURCES
        ).toArrow()
        changes = change_counts.to_pylist()
        months = {
            s: [row["month"] for row in changes if row["source"] == s.name]
            for s in SOURCES
        }
        run_concurrently(
            spark,
            [
                partial(_rewrite_months, draft, s, upserts[s], months[s])
                for s in existing_sources
            ],
        )
        grow_buckets(draft, sum(row["added"] - row["removed"] for row in changes))
        sources_with_removals = {row["source"] for row in changes if row["removed"]}
        first_activities = [
            _get_first_activity_candidates(
                draft, s, upserts[s], s.name in sources_with_removals
            )
            for s in SOURCES
        ]
        people_task = partial(_update_people, draft, delivery, first_activities)
        run_concurrently(spark, [people_task, partial(_recount_months, draft, months)])
    release = draft.publish()
    release.register(VIEW_PREFIX)
    report = release.table("months").join(
        spark.createDataFrame(change_counts), _MONTH_KEYS, "full"
    )
    return release, report.fillna(0)


def _prepare_upserts(delivery: Tables, draft: Draft, source: Source) -> DataFrame:
    """Return new and updated rows, each with an `old` struct identifying the row it replaces.

    On a source's initial load there is nothing to compare against, so rows are written directly.
    """
    incoming = build_warehouse_rows(delivery, source, "record_key")
    old = F.struct(F.struct(*LOAD_ORDER).alias("order"), "month", "email").alias("old")
    if source.name not in draft.tables:
        null_struct = F.lit(None).cast(incoming.select(old).schema["old"].dataType)
        return draft.write(source.name, incoming, by="month").withColumn(
            "old", null_struct
        )
    incoming, existing = materialize(incoming), draft.table(source.name)
    if not source.record_key:
        # Unlike record versions, duplicates share a timestamp, so other months can be pruned.
        incoming_months = [
            month for (month,) in incoming.select("month").distinct().collect()
        ]
        existing = existing.filter(F.col("month").isin(incoming_months))
    keyed = incoming.withColumn("record", _dedup_key())
    # Spark broadcasts the keys of a small delivery, which avoids shuffling the existing keys.
    matched = existing.select(_dedup_key().alias("record"), old).join(
        keyed, "record", "left_semi"
    )
    upserts = keyed.join(matched, "record", "left").filter(
        F.isnull("old") | (F.struct(*LOAD_ORDER) > F.col("old.order"))
    )
    return materialize(upserts)


def _dedup_key() -> Column:
    """Return the key shared by a record's versions. Keyless rows only match exact redeliveries."""
    return F.coalesce(
        F.concat(F.lit("key "), "record_key"), F.concat_ws(" ", *LOAD_ORDER)
    )


def _count_monthly_changes(newcomers: DataFrame, source: Source) -> DataFrame:
    return (
        newcomers.select(
            F.posexplode(F.array("month", "old.month")).alias("leaves", "month")
        )
        .filter("month IS NOT NULL")
        .groupBy(F.lit(source.name).alias("source"), "month")
        .agg(
            F.sum(1 - F.col("leaves")).alias("added"), F.sum("leaves").alias("removed")
        )
    )


def _rewrite_months(
    draft: Draft, source: Source, newcomers: DataFrame, months: list[str]
) -> None:
    """Upsert into month partitions. Retained rows are shuffled only if many rows are replaced."""
    added = newcomers.drop("record", "old")
    replaced_keys = newcomers.filter("old IS NOT NULL").select("record")
    can_broadcast = measured_bytes(replaced_keys) <= _BROADCAST_BYTES
    retained = (
        draft.table(source.name, added)
        .filter(F.col("month").isin(months))
        .withColumn("record", _dedup_key())
        .join(
            F.broadcast(replaced_keys) if can_broadcast else replaced_keys,
            "record",
            "left_anti",
        )
        .drop("record")
    )
    if can_broadcast:
        draft.replace_partitions(source.name, added, "month", months, in_place=retained)
    else:
        draft.replace_partitions(
            source.name, added.unionByName(retained), "month", months
        )


def _recount_months(draft: Draft, months: dict[Source, list[str]]) -> None:
    """Recompute counts for the rewritten month partitions, leaving other months unchanged."""
    month_filters = {
        source: F.col("month").isin(source_months)
        for source, source_months in months.items()
    }
    recounted = (
        union_all(
            staged_columns(
                draft.table(source.name).filter(month_filter),
                source,
                [*_MONTH_KEYS, "email"],
            )
            for source, month_filter in month_filters.items()
        )
        .groupBy(*_MONTH_KEYS)
        .agg(F.count("*").alias("records"), F.count_distinct("email").alias("people"))
    )
    unchanged = draft.table("months", recounted)
    for source, month_filter in month_filters.items():
        unchanged = unchanged.filter(~(month_filter & (F.col("source") == source.name)))
    draft.write("months", recounted.union(unchanged))


def _get_first_activity_candidates(
    draft: Draft, source: Source, newcomers: DataFrame, has_removals: bool
) -> DataFrame:
    """Return candidate timestamps for the first activity of each `email` in a source.

    An updated record can remove an activity from a person, who is then marked `recounted` and
    recomputed from the full source table. For everyone else, the stored time can only move earlier.
    """
    is_waiting = F.col(source.waiting_flag) if source.waiting_flag else F.lit(False)
    activity_time = F.when(~is_waiting.eqNullSafe(True), F.col(source.main_time)).alias(
        _FIRST_ACTIVITY_COLUMNS[source.name]
    )
    added = newcomers.select(
        "email", activity_time, F.lit(None).cast("string").alias("recounted")
    )
    if not (has_removals and source.record_key):
        return added
    affected_emails = newcomers.select(
        "old.email", F.lit(source.name).alias("recounted")
    ).dropna()
    affected_rows = skew_join(
        draft.table(source.name), affected_emails.distinct(), ["email"], "left_semi"
    )
    return union_all(
        [added, affected_emails, affected_rows.select("email", activity_time)]
    )


def _update_people(draft: Draft, delivery: Tables, firsts: list[DataFrame]) -> None:
    """Merge profile values and first activity times into `people`, upserting only changed rows."""
    # Sources without a record key or profile fields only contribute first activity times.
    profile_sources = [
        s
        for s in SOURCES
        if s.record_key or any(provides_column(s, n) for n in PRIORITY_FIELDS)
    ]
    profile_candidates = delivery.rows(
        profile_sources, "email", *LOAD_ORDER, *PRIORITY_FIELDS
    ).select(
        "email",
        *(
            claim(n, placeholder=PLACEHOLDERS.get(n)).alias(c)
            for n, c in _CLAIM_COLUMNS.items()
        ),
    )
    updates = materialize(
        union_all([profile_candidates, *firsts])
        .filter("email IS NOT NULL")
        .groupBy("email")
        .agg(
            *(F.max(name).alias(name) for name in _CLAIM_COLUMNS.values()),
            *(F.min(name).alias(name) for name in _FIRST_ACTIVITY_COLUMNS.values()),
            F.collect_set("recounted").alias("recounted"),
        )
    )
    old = F.col("old")
    state_columns = [*_CLAIM_COLUMNS.values(), *_FIRST_ACTIVITY_COLUMNS.values()]
    merged_columns = {
        name: F.greatest(name, old[name]) for name in _CLAIM_COLUMNS.values()
    } | {
        name: F.least(name, F.when(~F.array_contains("recounted", source), old[name]))
        for source, name in _FIRST_ACTIVITY_COLUMNS.items()
    }
    existing = Buckets.holding(draft, "people", updates.select("email")).stored(
        updates.drop("recounted")
    )
    changed = (
        updates.join(
            existing.select("email", F.struct(*state_columns).alias("old")),
            "email",
            "left",
        )
        .withColumns(merged_columns)
        .filter(~old.eqNullSafe(F.struct(*state_columns)))
        .select(
            "email",
            *(
                claimed_value(F.col(c), PLACEHOLDERS.get(n)).alias(n)
                for n, c in _CLAIM_COLUMNS.items()
            ),
            F.least(*_FIRST_ACTIVITY_COLUMNS.values()).alias("first_activity"),
            *state_columns,
        )
    )
    changed = materialize(changed) if "people" in draft.tables else changed
    Buckets.holding(draft, "people", changed.select("email")).replace(changed)
