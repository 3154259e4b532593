"""Workshop attendance. Zoom rows have no workshop ID, so they join to the calendar by time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.times import interval_literal, interval_to_seconds
from padron.operators.intervals import (
    merge_intervals,
    overlap_seconds,
    overlapping_pairs,
    peak_concurrency,
)
from padron.operators.joins import dimension_join, skew_join
from padron.operators.metrics import Median, aggregate_metrics
from padron.operators.running import as_of_join
from padron.sinks.files import publish
from padron.sources.programme import TALLERES, ZOOM
from padron.sources.tables import Tables
from padron.storage import materialize, materialize_all, resolve_output_folder

# A wait counts as admitted if a connection starts within these tolerances of the wait's end.
ADMISSION_TOLERANCE_BEFORE = timedelta(seconds=60)
ADMISSION_TOLERANCE_AFTER = timedelta(seconds=300)

_IS_CONNECTION = "NOT waiting AND start < end"


def attendance_integration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify people as 'attended', 'no_show' or 'walk_in' per workshop. Writes `attendance`."""
    tables = Tables(spark, data_dir)
    attendance = match_attendance(
        get_bookings(tables), connections(tables, keep_copies=True), tables.sessions()
    )
    return publish(attendance, resolve_output_folder(spark, output), "attendance")


def workshop_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled people, attendees, no-shows and walk-ins for every workshop with a session."""
    tables = Tables(spark, data_dir)
    status = F.col("status")
    sessions = tables.sessions()
    return (
        match_attendance(
            get_bookings(tables), connections(tables, keep_copies=True), sessions
        )
        .unionByName(sessions.select("taller_entry_id"), allowMissingColumns=True)
        .groupBy("taller_entry_id")
        .agg(
            F.count_if(status != "walk_in").alias("enrolled"),
            F.count_if(status == "attended").alias("attended"),
            F.count_if(status == "no_show").alias("no_shows"),
            F.count_if(status == "walk_in").alias("walk_ins"),
        )
        .withColumn("attendance_rate", F.try_divide("attended", "enrolled"))
    )


def attendance_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each person's meeting time, merging overlaps from reconnections and multiple devices."""
    connections_with_email = connections(Tables(spark, data_dir)).filter(
        "email IS NOT NULL"
    )
    duration = F.col("end") - F.col("start")
    return (
        merge_intervals(connections_with_email, ["email"])
        .groupBy("email")
        .agg(
            F.sum("merged").alias("connections"),
            F.count("*").alias("stretches"),
            interval_to_seconds(F.sum(duration)).alias("seconds_present"),
            interval_to_seconds(F.max(duration)).alias("longest_seconds"),
        )
    )


def session_peak_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent connections per session, for sizing meeting rooms."""
    tables = Tables(spark, data_dir)
    peaks = peak_concurrency(connections(tables), tables.sessions(), "sesion_id")
    return peaks.withColumnRenamed("overlapping", "connections")


def waiting_room_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the waiting room's median wait time and admission rate per day."""
    intervals = materialize(
        _get_zoom_intervals(Tables(spark, data_dir)).filter(
            "email IS NOT NULL AND start <= end"
        )
    )
    waits = intervals.filter("waiting").withColumn(
        "time", F.col("end") + interval_literal(ADMISSION_TOLERANCE_AFTER)
    )
    connection_starts = intervals.filter(_IS_CONNECTION).select(
        "email", F.col("start").alias("time")
    )
    outcomes = as_of_join(
        waits,
        connection_starts,
        ["email"],
        "time",
        "entry",
        ADMISSION_TOLERANCE_BEFORE + ADMISSION_TOLERANCE_AFTER,
    ).select(
        F.to_date("start").alias("day"),
        F.isnotnull("entry").alias("let_in"),
        interval_to_seconds(F.col("end") - F.col("start")).alias("seconds"),
    )
    metrics = {
        "waits": F.count("*"),
        "admitted": F.count_if("let_in"),
        "admission_rate": F.count_if("let_in") / F.count("*"),
        "median_wait_seconds": Median("seconds"),
    }
    return aggregate_metrics(materialize(outcomes), ["day"], metrics)


def connection_session_assignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each connection to its best-matching session.

    Overlapping sessions are ranked by whether the email is `booked` for them, then by longest
    overlap, then by lowest ID. `n_workshops` counts the candidate workshops, as a measure of
    ambiguity. Writes `connection_sessions`.
    """
    tables = Tables(spark, data_dir)
    workshop_key = "taller_entry_id"
    zoom_connections, bookings = materialize_all(
        connections(tables), get_bookings(tables)
    )
    candidates = overlapping_pairs(zoom_connections, tables.sessions())
    candidates = skew_join(
        candidates, bookings.withColumn("booked", F.lit(True)), [workshop_key, "email"]
    )
    sort_key = F.struct(
        F.isnull("booked").alias("unbooked"),
        (-F.col("overlap")).alias("rank"),
        "sesion_id",
        workshop_key,
    )
    best_match = F.min("standing")
    assignments = (
        candidates.select("row_id", sort_key.alias("standing"))
        .unionByName(zoom_connections.select("row_id"), allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            best_match["sesion_id"].alias("sesion_id"),
            best_match[workshop_key].alias(workshop_key),
            (~best_match["unbooked"]).alias("booked"),
            interval_to_seconds(-best_match["rank"]).alias("seconds"),
            F.size(F.collect_set(F.col("standing")[workshop_key]))
            .cast("bigint")
            .alias("n_workshops"),
        )
    )
    return publish(
        assignments, resolve_output_folder(spark, output), "connection_sessions"
    )


def match_attendance(
    bookings: DataFrame, zoom_connections: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return `status` and `seconds_present` for each email booked for or present at a workshop.

    Only workshops with a session are included. A connection counts for every workshop it overlaps.
    """
    workshop_keys = ["taller_entry_id"]
    attendees = overlap_seconds(
        zoom_connections.filter("email IS NOT NULL"), ["email"], sessions, workshop_keys
    )
    bookings = dimension_join(
        bookings, sessions.select(*workshop_keys), workshop_keys, "left_semi", ["email"]
    )
    status = (
        F.when(F.isnull("booked"), "walk_in")
        .when(F.isnull("seconds"), "no_show")
        .otherwise("attended")
    )
    return (
        bookings.withColumn("booked", F.lit(True))
        .join(attendees, [*workshop_keys, "email"], "full")
        .select(
            *workshop_keys,
            "email",
            status.alias("status"),
            F.coalesce("seconds", F.lit(0)).alias("seconds_present"),
        )
    )


def get_bookings(tables: Tables) -> DataFrame:
    """Return the distinct (workshop, email) pairs in the current enrolment forms."""
    return tables.current(TALLERES, "taller_entry_id", "email").dropna().distinct()


def connections(tables: Tables, keep_copies: bool = False) -> DataFrame:
    """Return the Zoom intervals outside the waiting room whose `start` is before their `end`."""
    return (
        _get_zoom_intervals(tables, keep_copies).filter(_IS_CONNECTION).drop("waiting")
    )


def _get_zoom_intervals(tables: Tables, keep_copies: bool = False) -> DataFrame:
    read_rows = tables.rows if keep_copies else tables.current
    intervals = read_rows(
        ZOOM, "row_id", "email", "hora_entrada", "hora_salida", "waiting"
    )
    return intervals.withColumnsRenamed({"hora_entrada": "start", "hora_salida": "end"})
