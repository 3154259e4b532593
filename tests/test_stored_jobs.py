"""Tests for persisted job outputs and rerun behaviour. All emails and names are synthetic."""

import os
import re
from datetime import date, datetime
from inspect import signature

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from padron.operators.metrics import Median
from padron.operators.segments import Segment
from padron.plans.audience.members import segment_contact_list
from padron.plans.identity.master import consolidate_master, master_upsert
from padron.plans.ingestion.transforms import transform_zoom
from padron.plans.ingestion.validation import validate_and_quarantine
from padron.plans.publishing.dashboard import monthly_report
from padron.plans.publishing.loading import build_warehouse
from padron.plans.publishing.warehouse import report_month, report_period
from padron.plans.quality.loads import load_quality_monitor
from padron.plans.workshops.enrolment import enrolment_metrics
from padron.sinks.releases import Release
from padron.sources.programme import SOURCES, ZOOM
from padron.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stopping_after,
    write_tables,
    written_plans,
)


def test_staging_rejects_source_with_missing_column(spark, tmp_path, awkward_dir):
    table = pq.read_table(f"{awkward_dir}/zoom.parquet")
    pq.write_table(table.drop_columns("hora_salida"), tmp_path / "zoom.parquet")
    with pytest.raises(ValueError, match="hora_salida"):
        transform_zoom(spark, str(tmp_path))


def test_validation_accepts_or_quarantines_every_raw_row(spark, tmp_path, awkward_dir):
    validate_and_quarantine(spark, awkward_dir, str(tmp_path))
    accepted_df = Tables(spark, f"{tmp_path}/accepted").raw(ZOOM)
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/zoom").drop("failed_rules")
    assert_same_rows(
        accepted_df.union(rejected_df), Tables(spark, awkward_dir).raw(ZOOM)
    )


def test_consolidation_accounts_for_every_row(spark, tmp_path, awkward_dir):
    master_df = consolidate_master(spark, awkward_dir, str(tmp_path))
    release = Release.current(spark, str(tmp_path))
    identity_df = release.table("identity_map")
    assert (
        identity_df.count()
        == Tables(spark, awkward_dir).rows(SOURCES, "row_id").count()
    )
    assert_same_rows(
        identity_df.select("person_id").dropna().distinct(),
        master_df.select("person_id"),
    )
    unassigned_counts_df = (
        identity_df.filter("person_id IS NULL").groupBy("source").count()
    )
    assert_same_rows(release.table("unassigned"), unassigned_counts_df)


def test_interrupted_consolidation_preserves_previous_release(spark, tmp_path):
    def get_release_summary():
        release = Release.current(spark, output_dir)
        return release.number, *(
            release.table(name).count() for name in ("master", "identity_map")
        )

    output_dir = f"{tmp_path}/out"
    accounts = [{"member_id": "1"}, {"member_id": "2"}]
    previous_df = consolidate_master(
        spark, write_tables(tmp_path / "a", registro=accounts[:1]), output_dir
    )
    full_input_dir = write_tables(tmp_path / "b", registro=accounts)
    with stopping_after("master"):
        consolidate_master(spark, full_input_dir, output_dir)
    assert get_release_summary() == (1, 1, 1)
    consolidate_master(spark, full_input_dir, output_dir)
    assert get_release_summary() == (2, 2, 2) and previous_df.count() == 1


def test_upsert_is_incremental_and_idempotent(spark, tmp_path):
    def make_account(email, month, **fields):
        return {
            "email": f"{email}@correo.example",
            "loaded_at": datetime(2025, month, 1),
            **fields,
        }

    def upsert_batch(name, *rows):
        input_dir = write_tables(tmp_path / name, registro=list(rows))
        master_df = master_upsert(spark, input_dir, str(tmp_path / "out"))
        return master_df.select(
            "nombre", "genero", "n_rows", "action", "profile_changed"
        )

    upsert_batch(
        "old",
        make_account("a", 1, nombre="Ana", genero="f"),
        make_account("b", 2, nombre="Beto"),
    )
    batch = make_account("a", 10, genero="?"), make_account("c", 11, nombre="Cris")
    ana = ("Ana", "femenino", 2, "updated", False)
    cris = ("Cris", "no_especificado", 1, "inserted", False)
    for attempt in ("first", "again"):
        beto = ("Beto", "no_especificado", 1, "untouched", False)
        assert_same_rows(upsert_batch(attempt, *batch), [ana, beto, cris])
    renamed = ("Alberto", "no_especificado", 2, "updated", True)
    assert_same_rows(
        upsert_batch("more", *batch, make_account("b", 12, nombre="Alberto")),
        [ana, renamed, cris],
    )


def test_out_of_order_upserts_match_full_rebuild(spark, tmp_path, awkward_dir):
    loads = {
        source.name: pq.read_table(f"{awkward_dir}/{source.name}.parquet").to_pylist()
        for source in SOURCES
    }
    latest = max(row["loaded_at"] for row in loads["registro"])
    out_of_order_batches = [
        {"registro": [row for row in loads["registro"] if row["loaded_at"] == latest]},
        {"zoom": loads["zoom"]},
        {
            name: [row for row in rows if row["loaded_at"] < latest]
            for name, rows in loads.items()
        },
        loads,
    ]
    for batch_id, tables in enumerate(out_of_order_batches):
        input_dir = write_tables(tmp_path / str(batch_id), **tables)
        merged_df = master_upsert(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(merged_df, master_upsert(spark, awkward_dir))


def test_late_load_dated_before_cutoff_is_treated_as_on_time(spark, tmp_path):
    def make_account(row_id, email, month, day, nombre):
        loaded_at = datetime(2025, month, day)
        address = f"{email}@correo.example"
        return {
            "row_id": row_id,
            "email": address,
            "loaded_at": loaded_at,
            "nombre": nombre,
        }

    on_time_rows = [
        make_account(1, "a", 9, 1, "Ana"),
        make_account(2, "a", 10, 6, "Anita"),
    ]
    on_time_rows += [
        make_account(3, "b", 10, 6, "Beto"),
        make_account(4, "c", 9, 1, "Cris"),
    ]
    late_rows = [
        make_account(5, "d", 9, 22, "Dora"),
        make_account(6, "a", 9, 22, "Anita"),
    ]
    late_rows += [make_account(7, "b", 9, 22, "Alberto")]
    master_upsert(
        spark,
        write_tables(tmp_path / "timely", registro=on_time_rows),
        f"{tmp_path}/out",
    )
    full_input_dir = write_tables(tmp_path / "all", registro=on_time_rows + late_rows)
    merged_df = master_upsert(spark, full_input_dir, f"{tmp_path}/out")
    assert_matches_sql(master_upsert, merged_df, full_input_dir)
    assert_same_rows(merged_df.filter("profile_changed").select("nombre"), [("Beto",)])


def test_load_with_new_rows_is_reprocessed_without_double_counting(spark, tmp_path):
    def make_account(email, month, nombre):
        address = f"{email}@correo.example"
        return {
            "email": address,
            "loaded_at": datetime(2025, month, 6),
            "nombre": nombre,
        }

    rows = [
        make_account("a", 9, "Ana"),
        make_account("a", 10, None),
        make_account("b", 10, "Beto"),
    ]
    second_batch = [
        make_account("a", 10, "Anita"),
        make_account("c", 10, "Cris"),
        make_account("d", 9, "Dora"),
    ]
    for batch_id, new_rows in enumerate(
        [[], second_batch, [make_account("a", 10, None)], []]
    ):
        # Prepending changes the IDs of existing rows, as happens when exports are re-extracted.
        rows = new_rows + rows
        input_dir = write_tables(tmp_path / str(batch_id), registro=rows)
        merged_df = master_upsert(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(master_upsert, merged_df, input_dir)


def test_report_month_reads_only_matching_warehouse_partitions(
    spark, tmp_path, sample_dir
):
    build_warehouse(spark, sample_dir, f"{tmp_path}/typed")
    with written_plans(spark) as plans:
        report_df = report_month(spark, f"{tmp_path}/typed", str(tmp_path))
    assert_same_rows(report_df, monthly_report(spark, sample_dir))
    plan = plans[None][0]
    assert len(re.findall(r"PartitionFilters: [^]]*month#\d+ >= 2025-10", plan)) == len(
        SOURCES
    )
    assert sample_dir not in plan
    for start_date in (date(2025, 1, 15), date(2025, 10, 1), date(2025, 1, 15)):
        report_period(spark, f"{tmp_path}/typed", str(tmp_path), start_date)
    kpi_df = spark.read.parquet(f"{tmp_path}/period_reports").filter("report = 'kpi'")
    assert_same_rows(
        kpi_df.select("from"), [(date(2025, 1, 15),), (date(2025, 10, 1),)]
    )


def test_incremental_run_preserves_quality_history(spark, tmp_path):
    def run_monitor(name, *loads):
        rows = [
            {"loaded_at": datetime(2025, month, 1), "email": email}
            for month, email in loads
        ]
        history_df = load_quality_monitor(
            spark, write_tables(tmp_path / name, zoom=rows), str(tmp_path)
        )
        columns = (F.month("loaded_at"), "n_null", "previous_rows", "volume_alert")
        return history_df.filter("column_name = 'email'").select(*columns)

    run_monitor("first", (1, "a"), (3, "a"))
    # The March load is already recorded with one row, so its null email here is never profiled.
    updated_df = run_monitor("late", (2, None), (2, "a"), (3, None))
    assert_same_rows(
        updated_df, [(1, 0, None, False), (2, 1, 1, True), (3, 0, 2, False)]
    )


def test_monthly_report_rerun_preserves_other_months(
    spark, tmp_path, awkward_dir, empty_dir
):
    monthly_report(spark, awkward_dir, str(tmp_path))
    stored_rows = spark.read.parquet(f"{tmp_path}/monthly_report").collect()
    assert {row.period for row in stored_rows} == {date(2025, 11, 1), date(2025, 12, 1)}
    monthly_report(spark, empty_dir, str(tmp_path))
    november_rows = [row for row in stored_rows if row.period.month == 11]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/monthly_report"), november_rows)


def test_quality_monitor_is_idempotent(spark, tmp_path, awkward_dir):
    first_run_rows = load_quality_monitor(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(
        load_quality_monitor(spark, awkward_dir, str(tmp_path)), first_run_rows
    )
    alert_rows = [row for row in first_run_rows if row.volume_alert or row.null_alert]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quality_alerts"), alert_rows)


def test_jobs_accept_custom_segments_dimensions_and_metrics(spark, tmp_path):
    emails = [f"{name}@correo.example" for name in "abc"]
    start = datetime(2025, 1, 3)
    input_dir = write_tables(
        tmp_path,
        registro=[
            {"email": email, "comuna": c}
            for email, c in zip(emails, ["Ñuño", "ÑUÑO", "A"])
        ],
        minga=[{"email": email} for email in emails[1:]],
        talleres=[
            {"taller_entry_id": "1", "fecha_inscripcion": f"{d}/1/2025"} for d in (1, 2)
        ],
        calendario=[
            {
                "taller_entry_id": "1",
                "starts_at": start,
                "ends_at": start.replace(hour=1),
            }
        ],
    )
    segment = Segment(one_of={"comuna": ["nuno"]}, flags={"chatted": True})
    contacts_df = segment_contact_list(spark, input_dir, segment)
    assert_same_rows(contacts_df.select("email"), [("b@correo.example",)])
    metrics = {"forms": F.count("*"), "lead": Median("lead")}
    result_df = enrolment_metrics(spark, input_dir, ["taller_entry_id"], metrics)
    assert_same_rows(result_df, [("1", 2, 1.5 * 86_400)])
