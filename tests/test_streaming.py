"""Tests for streaming jobs, stopped and resumed after each batch. All test data is synthetic."""

import os
import re
from datetime import date, datetime
from random import Random

import pytest
from padron.session import STATE_STORE_SETTINGS
from padron.streaming.enrolments import current_enrolments, quick_enrolments
from padron.streaming.tallies import daily_attendance, poll_results
from padron.streaming.visits import chat_visits
from tests import brute_force
from tests.support import assert_same_rows, write_table

ANA = "ana@correo.example"
BETO = "beto@correo.example"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds one file per table to the inbox and runs a job until caught up.

    Each file's modification time is a year earlier than the previous one's, to simulate files
    restored from an archive.
    """

    def run_batch(job, **tables):
        for name, rows in tables.items():
            file_index = len(list(tmp_path.glob(f"inbox/{name}/*")))
            path = tmp_path / "inbox" / name / f"{file_index}.parquet"
            write_table(path, name, rows)
            os.utime(path, (0, datetime(2025 - file_index, 1, 1).timestamp()))
        return job(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))

    return run_batch


def test_poll_results_deduplicates_redelivered_responses(deliver):
    def make_response(response_id, *answers):
        entries = [{"pregunta": "Tema", "respuesta": answer} for answer in answers]
        return {"respuesta_id": response_id, "respuestas": entries or None}

    assert deliver(poll_results, encuestas=[make_response(3)]).count() == 0
    deliver(poll_results, encuestas=[make_response(1, "Sí", "si", " ")])
    results_df = deliver(
        poll_results,
        encuestas=[make_response(1, "Sí", "si", " "), make_response(2, "no", "SI")],
    )
    assert_same_rows(
        results_df,
        [("sin_dato", "tema", "si", 3, 0.75), ("sin_dato", "tema", "no", 1, 0.25)],
    )


def test_late_event_merges_two_visits(deliver):
    def make_chats(email, *times):
        return [{"email": email, "fecha_conversacion": time} for time in times]

    initial_chats = make_chats(
        ANA, "7/9/2024 23:45", "8/9/2024 0:45", "8/9/2024 1:15:01", "ayer"
    )
    assert (
        deliver(chat_visits, minga=initial_chats + make_chats(BETO, "8/9/2024")).count()
        == 4
    )
    visits_df = deliver(
        chat_visits, minga=make_chats(ANA, "8/9/2024 0:15", "2024-09-08 00:45")
    )
    assert_same_rows(
        visits_df,
        [
            (ANA, datetime(2024, 9, 7, 23, 45), datetime(2024, 9, 8, 0, 45), 3),
            (ANA, datetime(2024, 9, 8, 1, 15, 1), datetime(2024, 9, 8, 1, 15, 1), 1),
            (BETO, datetime(2024, 9, 8), datetime(2024, 9, 8), 1),
        ],
    )


def test_sign_ups_join_forms_regardless_of_arrival_order(deliver):
    def make_form(member_id, time):
        return {
            "member_id": member_id,
            "formulario_entry_id": time,
            "fecha_inscripcion": time,
        }

    first, second = (
        {"member_id": member_id, "fecha_creacion": "1/1/2025"} for member_id in "12"
    )
    forms = [
        make_form("2", "7/1/2025 23:59:59"),
        make_form("2", "8/1/2025"),
        make_form("2", "31/12/2024"),
    ]
    assert deliver(quick_enrolments, registro=[first], talleres=forms).count() == 0
    matches_df = deliver(
        quick_enrolments,
        registro=[first, second],
        talleres=[forms[0], make_form("1", "1/1/2025")],
    )
    assert_same_rows(
        matches_df.select("member_id", "seconds_to_enrol"), [("1", 0), ("2", 604_799)]
    )


def test_skewed_member_key_is_spread_across_state_partitions(spark, tmp_path, deliver):
    forms = [
        {
            "member_id": "1",
            "formulario_entry_id": str(i),
            "fecha_inscripcion": "2/1/2025",
        }
        for i in range(400)
    ]
    sign_up = {"member_id": "1", "fecha_creacion": "1/1/2025"}
    assert deliver(quick_enrolments, registro=[sign_up], talleres=forms).count() == len(
        forms
    )
    checkpoint = f"{tmp_path}/out/checkpoints/quick_enrolments"
    state_df = spark.read.load(checkpoint, "statestore", joinSide="right")
    partition_sizes = [
        size for _, size in state_df.groupBy("partition_id").count().collect()
    ]
    assert sum(partition_sizes) == len(forms) and max(partition_sizes) < len(forms) / 2


def test_sign_up_state_uses_rocksdb_and_only_salt_buckets_with_forms(
    spark, tmp_path, deliver
):
    default_session = spark.newSession()
    for name in STATE_STORE_SETTINGS:
        default_session.conf.unset(name)
    sign_ups = [{"member_id": str(i), "fecha_creacion": "1/1/2025"} for i in range(50)]
    form = {
        "member_id": "1",
        "formulario_entry_id": "a",
        "fecha_inscripcion": "2/1/2025",
    }
    matches_df = deliver(
        lambda _, *dirs: quick_enrolments(default_session, *dirs),
        registro=sign_ups,
        talleres=[form],
    )
    assert_same_rows(
        matches_df.select("member_id", "seconds_to_enrol"), [("1", 86_400)]
    )
    checkpoint = tmp_path / "out/checkpoints/quick_enrolments"
    assert spark.read.load(str(checkpoint), "statestore", joinSide="left").count() == 1
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets/0").read_text()
    assert not any(
        default_session.conf.get(name, None) for name in STATE_STORE_SETTINGS
    )
