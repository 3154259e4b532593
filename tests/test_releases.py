"""Tests for release jobs with interruptions, reruns and late-arriving data. All rows are synthetic."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from padron.plans.publishing.loading import (
    build_warehouse,
    load_delivery,
    query_warehouse,
)
from padron.plans.quality.drift import load_distribution_drift
from padron.sinks.releases import Release
from padron.sources.programme import PRIORITY_FIELDS, SOURCES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query,
    stopping_after,
    write_tables,
    written_plans,
)

ANA = "ana@correo.example"
BETO = "beto@correo.example"


def test_overlapping_out_of_order_deliveries_match_full_build(
    spark, tmp_path, awkward_dir
):
    rows_by_source = {
        s.name: pq.read_table(f"{awkward_dir}/{s.name}.parquet").to_pylist()
        for s in SOURCES
    }
    for i, row_slice in enumerate(
        [slice(0, None, 2), slice(0, None, 3), slice(1, None, 2)]
    ):
        delivery = {name: rows[row_slice] for name, rows in rows_by_source.items()}
        load_delivery(
            spark, write_tables(tmp_path / str(i), **delivery), f"{tmp_path}/grown"
        )
    people_df = build_warehouse(spark, awkward_dir, f"{tmp_path}/built")
    incremental_release, full_release = (
        Release.current(spark, f"{tmp_path}/{name}") for name in ("grown", "built")
    )
    for name in full_release.tables:
        assert_same_rows(incremental_release.table(name), full_release.table(name))
    first_activity_sql = (
        "(SELECT min(event_time) FROM activities a WHERE a.email = people.email)"
    )
    expected_sql = (
        f"SELECT email, {', '.join(PRIORITY_FIELDS)}, {first_activity_sql} FROM people"
    )
    assert_same_rows(people_df, query(awkward_dir, expected_sql))


def test_delivery_rewrites_only_changed_month_partitions(spark, tmp_path):
    def make_enrolment(row_id, key, email, month):
        base_fields = {
            "row_id": row_id,
            "loaded_at": datetime(2025, 6, row_id),
            "email": email,
        }
        return {
            **base_fields,
            "formulario_entry_id": key,
            "fecha_inscripcion": f"1/{month}/2025",
        }

    def load(name, *enrolments):
        report_df = load_delivery(
            spark,
            write_tables(tmp_path / name, talleres=list(enrolments)),
            warehouse_dir,
        )
        return report_df.drop("source"), Release.current(spark, warehouse_dir)

    warehouse_dir = f"{tmp_path}/warehouse"
    _, old_release = load(
        "first",
        make_enrolment(2, "a", ANA, 1),
        make_enrolment(3, "b", ANA, 2),
        make_enrolment(4, None, BETO, 3),
    )
    next_delivery = (
        make_enrolment(5, "a", BETO, 4),
        make_enrolment(1, "b", ANA, 5),
        make_enrolment(4, None, BETO, 3),
    )
    with stopping_after("talleres"):
        load("stopped", *next_delivery)
    assert Release.current(spark, warehouse_dir) == old_release

    report_df, new_release = load("rerun", *next_delivery)
    unchanged = [("2025-02", 1, 1, 0, 0), ("2025-03", 1, 1, 0, 0)]
    assert_same_rows(
        report_df, [("2025-01", 0, 0, 0, 1), *unchanged, ("2025-04", 1, 1, 1, 0)]
    )
    (new_partition,) = set(new_release.folders("talleres")) - set(
        old_release.folders("talleres")
    )
    assert new_partition.endswith("month=2025-04")
    assert_same_rows(spark.sql("SELECT row_id FROM warehouse_talleres"), zip([3, 4, 5]))
    first_activity_sql = "SELECT email, month(first_activity) FROM warehouse_people"
    assert_same_rows(
        query_warehouse(spark, warehouse_dir, first_activity_sql), [(ANA, 2), (BETO, 3)]
    )
    assert load("again", *next_delivery)[1] == new_release


def test_partition_rewrite_does_not_shuffle_unchanged_rows(spark, tmp_path):
    def make_enrolment(row_id, key):
        return {
            "row_id": row_id,
            "formulario_entry_id": key,
            "fecha_inscripcion": "1/1/2025",
        }

    warehouse_dir = f"{tmp_path}/warehouse"
    initial_rows = [make_enrolment(1, "a"), make_enrolment(2, "b")]
    load_delivery(
        spark, write_tables(tmp_path / "first", talleres=initial_rows), warehouse_dir
    )
    with written_plans(spark) as captured_plans:
        load_delivery(
            spark,
            write_tables(tmp_path / "later", talleres=[make_enrolment(3, "a")]),
            warehouse_dir,
        )
    (rewrite_plan,) = (plan for plan in captured_plans[None] if "REBALANCE" in plan)
    assert rewrite_plan.index("Union") < rewrite_plan.index("Exchange")
    assert rewrite_plan.count("Exchange hashpartitioning") == 1
    assert_same_rows(spark.sql("SELECT row_id FROM warehouse_talleres"), zip([2, 3]))


def test_full_build_reads_and_writes_zoom_rows_once(spark, tmp_path):
    zoom_rows = [{"email": ANA, "hora_entrada": "5/1/2025"}] * 2 + [{"email": BETO}]
    with written_plans(spark) as captured_plans:
        people_df = build_warehouse(
            spark, write_tables(tmp_path, zoom=zoom_rows), f"{tmp_path}/built"
        )
    assert sum("nombre_zoom" in plan for plan in captured_plans[None]) == 1
    expected = [(ANA, datetime(2025, 1, 5)), (BETO, None)]
    assert_same_rows(people_df.select("email", "first_activity"), expected)


def make_chat_rows(month: int, base_income: int, homeowners_per_ten: int) -> list[dict]:
    return [
        {
            "row_id": 1_000 * month + i,
            "loaded_at": datetime(2025, month, 1),
            "ingresos": str(base_income + 1_000 * i) if i % 5 else None,
            "tiene_propiedad": "sí" if i % 10 < homeowners_per_ten else "no",
        }
        for i in range(200)
    ]


def test_drift_triggers_alert_when_row_and_null_counts_are_unchanged(spark, tmp_path):
    rows = (
        make_chat_rows(1, 400_000, 1)
        + make_chat_rows(2, 400_000, 1)
        + make_chat_rows(3, 500_000, 9)
    )
    history_df = load_distribution_drift(
        spark, write_tables(tmp_path, minga=rows), f"{tmp_path}/out"
    )
    assert_same_rows(
        history_df.filter("month(loaded_at) = 2").select("distance"), [(0.0,), (0.0,)]
    )
    alerts_df = Release.current(spark, f"{tmp_path}/out").table("drift_alerts")
    assert_same_rows(
        alerts_df.select(F.month("loaded_at"), "column_name", F.round("distance", 3)),
        [(3, "ingresos", 0.5), (3, "tiene_propiedad", 0.531)],
    )


def test_drift_history_after_late_partial_and_repeated_loads_matches_full_run(
    spark, tmp_path
):
    def run_drift_job(name, rows):
        return load_distribution_drift(
            spark, write_tables(tmp_path / name, minga=rows), output_dir
        )

    output_dir = f"{tmp_path}/out"
    loads = {m: make_chat_rows(m, 9_000 * m**2, m) for m in range(1, 7)}
    for month in (4, 6):
        loads[month][0]["ahorro"] = "100"
    # May first arrives as a partial load with a savings value; its complete load has none.
    run_drift_job(
        "first",
        loads[1] + loads[2] + loads[4] + [{**loads[5][0], "ahorro": "7"}] + loads[6],
    )
    with written_plans(spark) as captured_plans:
        run_drift_job("late", loads[3])
    partition_filters = re.findall(
        r"distributions/.*?PartitionFilters: (\[.*?\])", "\n".join(captured_plans[None])
    )
    assert set(re.findall(r"2025-0(\d)", "".join(partition_filters))) == set("234")
    full_input_dir = write_tables(tmp_path / "all", minga=sum(loads.values(), []))
    for attempt in ("completed", "again"):
        history_df = run_drift_job(attempt, loads[2] + loads[5])
        assert_matches_sql(load_distribution_drift, history_df, full_input_dir)
        assert Release.current(spark, output_dir).number == 3
