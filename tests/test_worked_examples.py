"""Tests against hand-calculated results. All people, phone numbers and chats are synthetic."""

from datetime import datetime

from padron.operators import components
from padron.plans.audience.members import participation_by_demographic
from padron.plans.identity.fuzzy import (
    find_confirmed_duplicates,
    merged_member_identities,
)
from padron.plans.identity.linking import resolve_identities
from padron.plans.publishing.warehouse import warehouse_analytics_run
from padron.plans.quality.loads import stated_figure_audit
from padron.plans.workshops.attendance import connection_session_assignment
from padron.plans.workshops.enrolment import enrolment_status_changes
from padron.sources.tables import Tables
from tests.support import assert_same_rows, write_tables

ANA = "ana@correo.example"
BETO = "beto@correo.example"
LOAD = datetime(2025, 1, 6)


def test_only_personal_phone_numbers_confirm_duplicates(spark, tmp_path):
    def make_accounts(id_prefix, phone, *names):
        shared = {
            "apellido": "Soto",
            "fecha_nacimiento": "1/2/1990",
            "comuna": "Ñuño",
            "whatsapp": phone,
        }
        return [
            {"member_id": f"{id_prefix}{n}", "nombre": name, **shared}
            for n, name in enumerate(names)
        ]

    accounts = [
        *make_accounts("equal", "+56 9 1111 2222", *["Ana"] * 5),
        *make_accounts("chain", "933334444", "Ana", "Anita", "Juanita", "Roberto"),
        *make_accounts("placeholder", "000000000", "Ana", "Ana"),
        *make_accounts("denied", "955556666", *["Ana"] * 6),
    ]
    input_dir = write_tables(tmp_path, registro=accounts)
    merged_df = merged_member_identities(spark, input_dir).filter(
        "person_id != 'member:' || member_id"
    )
    expected = [(f"equal{n}", "member:equal0") for n in range(1, 5)]
    assert_same_rows(
        merged_df, [*expected, ("chain1", "member:chain0"), ("chain2", "member:chain0")]
    )
    pairs_df = find_confirmed_duplicates(Tables(spark, input_dir))
    assert pairs_df.filter("left_member_id LIKE 'equal%'").count() == 4


def test_distributed_connected_components_resolves_email_chain(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(components, "FINISHING_EDGES", 0)
    chained_accounts = [
        {"member_id": str(n), "email": f"{n + offset:02}@correo.example"}
        for n in range(20)
        for offset in (0, 1)
    ]
    input_dir = write_tables(
        tmp_path,
        registro=chained_accounts,
        zoom=[{"email": "20@correo.example"}, {"email": ANA}, {}],
    )
    assert_same_rows(
        resolve_identities(spark, input_dir).groupBy("person_id", "n_keys").count(),
        [("email:00@correo.example", 41, 41), (f"email:{ANA}", 1, 1), (None, 0, 1)],
    )


def test_stated_figure_audit_reports_mismatches(spark, tmp_path):
    connection = {"hora_entrada": "1/1/2025 10:00", "hora_salida": "1/1/2025 10:29:30"}
    chat = {"transcript": "Usuario: hola\nsigo\nAsistente: buenas"}
    input_dir = write_tables(
        tmp_path,
        zoom=[
            {**connection, "duracion_minutos": reported}
            for reported in ("29", "31", "40", "26", None)
        ],
        minga=[{**chat, "num_mensajes": reported} for reported in ("2", "3")],
    )
    assert_same_rows(
        stated_figure_audit(spark, input_dir),
        [("zoom", LOAD, 4, 2, 6), ("minga", LOAD, 2, 1, 1)],
    )


def test_enrolment_status_changes(spark, tmp_path):
    versions = [("1", 1, "Nueva"), ("1", 3, "nueva"), ("1", 8, "Lista"), ("1", 9, None)]
    versions += [
        ("2", 1, "nueva"),
        ("2", 5, "anulada"),
        ("2", 5, "lista"),
        (None, 9, "lista"),
    ]
    forms = [
        {
            "formulario_entry_id": form_id,
            "loaded_at": datetime(2025, 1, day),
            "formulario_status": status,
        }
        for form_id, day, status in versions
    ]
    assert_same_rows(
        enrolment_status_changes(spark, write_tables(tmp_path, talleres=forms)),
        [("nueva", "lista", 2, 5.5), ("lista", "sin_dato", 1, 1.0)],
    )


def test_participation_by_demographic(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        registro=[
            {
                "email": ANA,
                "genero": "Mujer",
                "fecha_nacimiento": "1/1/1996",
                "cuantas_personas_viven": "5",
            },
            {
                "email": BETO,
                "genero": "f",
                "fecha_nacimiento": "2/1/1996",
                "cuantas_personas_viven": "9",
            },
        ],
        talleres=[{"email": BETO}, {"email": "invitada@correo.example"}],
        zoom=[{"email": ANA}, {"email": BETO, "en_sala_espera": "sí"}],
    )
    shared_buckets = [
        ("genero", "femenino"),
        ("hogar", "5+"),
        ("situacion_habitacional", "sin_dato"),
    ]
    by_age = [("edad", "30-44", 1, 0, 0, 1, 1.0), ("edad", "18-29", 1, 1, 0, 0, 0.0)]
    expected = [(*bucket, 2, 1, 0, 1, 0.5) for bucket in shared_buckets] + by_age
    assert_same_rows(participation_by_demographic(spark, input_dir), expected)


def test_session_assignment_prefers_enrolment_over_longer_overlap(spark, tmp_path):
    start = datetime(2025, 3, 1, 23)
    midnight = datetime(2025, 3, 2)
    connection = {"hora_entrada": "1/3/2025 23:50", "hora_salida": "2/3/2025 0:20"}
    input_dir = write_tables(
        tmp_path,
        calendario=[
            {"taller_entry_id": "short", "starts_at": start, "ends_at": midnight},
            *[
                {
                    "taller_entry_id": "long",
                    "starts_at": start,
                    "ends_at": midnight.replace(hour=1),
                }
            ]
            * 2,
        ],
        talleres=[{"taller_entry_id": "short", "email": ANA}] * 2,
        zoom=[
            {**connection, "email": ANA},
            connection,
            {"hora_entrada": "2/3/2025 1:00", "hora_salida": "2/3/2025 2:00"},
        ],
    )
    assert_same_rows(
        connection_session_assignment(spark, input_dir),
        [
            (1, 1, "short", True, 600, 2),
            (2, 2, "long", False, 1800, 2),
            (3, None, None, None, None, 0),
        ],
    )


def test_period_reports(spark, tmp_path):
    chat = {"fecha_conversacion": "1/10/2025", "num_mensajes": "3", "ingresos": "100"}
    input_dir = write_tables(
        tmp_path,
        registro=[{"email": ANA, "region": "Río", "fecha_creacion": "30/9/2025 23:59"}],
        minga=[
            {**chat, "email": ANA},
            {**chat, "email": ANA},
            {**chat, "email": BETO, "ingresos": "400"},
        ],
        zoom=[
            {"email": ANA, "hora_entrada": "31/12/2025", "duracion_minutos": "5"},
            {"email": BETO, "hora_entrada": "1/1/2026"},
            {"hora_entrada": "2/10/2025"},
        ],
    )
    assert_same_rows(
        warehouse_analytics_run(spark, input_dir),
        [
            ("kpi", "ALL", 5, 2, 1, 9, 5, 100.0),
            ("participation", "minga", 3, 2, 1, 9, 0, 100.0),
            ("participation", "zoom", 2, 1, 0, 0, 5, None),
            ("geography", "rio", 3, 1, 0, 6, 5, 100.0),
            ("geography", "sin_region", 2, 1, 1, 3, 0, 400.0),
            ("engagement", "2-4", 3, 1, 0, 6, 5, 100.0),
            ("engagement", "1", 1, 1, 1, 3, 0, 400.0),
            ("engagement", "sin_dato", 1, 0, 0, 0, 0, None),
        ],
    )
