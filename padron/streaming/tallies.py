"""Streaming aggregations that deduplicate redelivered rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import NO_DATA, normalize_text
from padron.operators.groups import with_share
from padron.operators.reshape import computed_once
from padron.operators.staging import read_columns
from padron.sources.programme import ENCUESTAS, ZOOM
from padron.streaming.runner import read_inbox_stream, drain


def daily_attendance(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Update `daily_attendance` with meeting entries, distinct attendees and minutes per day.

    Each row is exploded into two: one keyed by the meeting entry and one by the attendee's email.
    After deduplicating these per day, every metric is a simple count or sum.
    """
    columns = ["record_key", "event_time", "email", "minutes", "waiting"]
    attendance = read_columns(read_inbox_stream(spark, inbox, ZOOM), ZOOM, columns)
    is_entry = F.col("is_entry")
    daily_metrics = (
        attendance.filter("event_time IS NOT NULL AND NOT waiting")
        .withColumn("is_entry", F.explode(F.lit([True, False])))
        .select(
            F.to_date("event_time").alias("day"),
            is_entry,
            F.when(is_entry, F.col("record_key"))
            .otherwise(F.col("email"))
            .alias("fact"),
            F.isnull("email").alias("anonymous"),
            F.when(is_entry, F.col("minutes")).alias("minutes"),
        )
        .filter("fact IS NOT NULL")
        .dropDuplicates(["day", "is_entry", "fact"])
        .groupBy("day")
        .agg(
            F.count_if(is_entry).alias("entries"),
            F.count_if("anonymous").alias("anonymous"),
            F.count_if(~is_entry).alias("people"),
            F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes"),
        )
    )
    return drain(daily_metrics, output, "daily_attendance", ["day"])


def poll_results(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Update votes per workshop, question and answer in `poll_results`; return them with shares."""
    keys = ["taller_entry_id", "question", "answer"]
    responses = read_inbox_stream(spark, inbox, ENCUESTAS).dropDuplicates(
        ["respuesta_id"]
    )
    votes = (
        read_columns(responses, ENCUESTAS, ["taller_entry_id", "respuestas"])
        .fillna({"taller_entry_id": NO_DATA})
        .select("taller_entry_id", F.inline("respuestas"))
        .withColumns(
            {
                "question": normalize_text("pregunta"),
                "answer": normalize_text("respuesta"),
            }
        )
        .transform(computed_once, ["question", "answer"])
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("votes"))
    )
    return with_share(drain(votes, output, "poll_results", keys), keys[:2], "votes")
