"""Sessionization of each person's chatbot conversations into visits."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import interval_literal
from padron.operators.intervals import merge_intervals
from padron.operators.joins import skew_join
from padron.operators.staging import read_columns
from padron.sinks.keyed import KeyedTable
from padron.sources.programme import MINGA
from padron.storage import materialize
from padron.streaming.runner import read_inbox_stream, drain

_SCHEMA = (
    "email string, started_at timestamp_ntz, ended_at timestamp_ntz, contacts bigint"
)


def chat_visits(
    spark: SparkSession, inbox: str, output: str, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize contacts by email into `chat_visits`, splitting on gaps over `gap_minutes`.

    A late contact may extend a visit or merge two. Spark's session windows would need a watermark,
    which drops late data, and would sort all rows for an email in one task. Instead, new contacts
    are merged with the stored visits that overlap their time range, padded by the gap.
    """
    contacts = read_columns(
        read_inbox_stream(spark, inbox, MINGA), MINGA, ["email", "event_time"]
    )
    update = partial(_upsert_visits, gap=timedelta(minutes=gap_minutes))
    keys = ["email", "started_at"]
    new_contacts = contacts.dropna().distinct()
    return drain(
        new_contacts, output, "chat_visits", keys, update=update, schema=_SCHEMA
    )


def _upsert_visits(
    table: KeyedTable, contacts: DataFrame, batch: int, gap: timedelta
) -> None:
    event_time = F.col("event_time")
    new_visits = materialize(contacts).select(
        "email",
        event_time.alias("started_at"),
        event_time.alias("ended_at"),
        F.lit(1).alias("contacts"),
    )
    if table.last_batch() is None:
        table.upsert(_merge_overlapping_visits(new_visits, gap), batch)
        return
    time_bounds = new_visits.groupBy("email").agg(
        (F.min("started_at") - interval_literal(gap)).alias("earliest"),
        (F.max("ended_at") + interval_literal(gap)).alias("latest"),
    )
    existing = materialize(
        skew_join(table.read(), time_bounds, ["email"], "inner", ["started_at"])
        .filter("ended_at >= earliest AND started_at <= latest")
        .drop("earliest", "latest")
    )
    merged = materialize(
        _merge_overlapping_visits(new_visits.unionByName(existing), gap)
    )
    # Write only the changes: most visits between an email's first and last new contact are unchanged.
    table.upsert(merged.subtract(existing), batch, replacing=existing.subtract(merged))


def _merge_overlapping_visits(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge visits that overlap or are adjacent after extending each end time by `gap`."""
    padded_visits = visits.withColumns(
        {"start": F.col("started_at"), "end": F.col("ended_at") + interval_literal(gap)}
    )
    return merge_intervals(padded_visits, ["email"], weight=F.col("contacts")).select(
        "email",
        F.col("start").alias("started_at"),
        (F.col("end") - interval_literal(gap)).alias("ended_at"),
        F.col("merged").alias("contacts"),
    )
