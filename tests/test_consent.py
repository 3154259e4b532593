"""Test consent erasure against hand-computed results. All people and emails are fictional."""

import shutil
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from padron.plans.identity import consent
from padron.plans.identity.consent import (
    IncompleteErasureError,
    consent_erasure,
    read_stored_table,
)
from padron.sources.programme import ENCUESTAS, REGISTRO, ZOOM
from tests.support import assert_same_rows, write_tables

ANA, ANITA, BETO, ROOM = (
    f"{name}@correo.example" for name in ("ana", "anita", "beto", "sala")
)
FIRST = datetime(2025, 1, 6)
SECOND = datetime(2025, 1, 13)

# Ana has two accounts and two emails, and withdraws consent. Beto opts out, then opts in.
TABLES = {
    "registro": [
        {"member_id": "a1", "email": ANA, "acepta_terminos": "Sí"},
        {"member_id": "a2", "email": f" {ANA.upper()}", "acepta_terminos": "no"},
        {
            "member_id": "a2",
            "email": ANITA,
            "acepta_terminos": "quizás",
            "loaded_at": SECOND,
        },
        {"member_id": "b", "email": BETO, "acepta_terminos": "1", "loaded_at": SECOND},
        {"member_id": "b", "email": BETO, "acepta_terminos": "0"},
        {"email": ROOM, "acepta_terminos": "no"},
    ],
    "talleres": [
        {"member_id": member_id, "email": ROOM} for member_id in ("a1", *"bcdef")
    ],
    "minga": [{"email": ANITA}],
    "zoom": [
        {"email": ANA, "en_sala_espera": "Sí"},
        {"email": ROOM},
        {"nombre_zoom": " Ana "},
    ],
    "encuestas": [
        {"respuesta_id": n, "email": email} for n, email in [(1, ANA), (2, BETO)] * 2
    ],
}
RETAINED_ROW_IDS = dict(
    registro=[4, 5, 6], talleres=[2, 3, 4, 5, 6], minga=[], zoom=[2, 3], encuestas=[2]
)
EXPECTED_REPORT = [
    ("registro", FIRST, 2, 2, 1),
    ("registro", SECOND, 1, 1, 1),
    ("talleres", FIRST, 5, 1, 1),
    ("minga", FIRST, 0, 1, 1),
    ("zoom", FIRST, 2, 1, 1),
    ("encuestas", FIRST, 2, 2, 1),
]


def assert_only_retained_rows_on_disk(input_dir: str, output_dir: Path) -> None:
    for name, retained_ids in RETAINED_ROW_IDS.items():
        rows = pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        assert len(rows) == len(TABLES[name])
        files = (output_dir / name).rglob("*.parquet")
        assert_same_rows(
            [row for file in files for row in pq.read_table(file).to_pylist()],
            [row for row in rows if next(iter(row.values())) in retained_ids],
        )


def test_opt_out_erases_all_linked_accounts_and_emails_and_no_others(spark, tmp_path):
    input_dir = write_tables(tmp_path / "given", **TABLES)
    output_dir = tmp_path / "stored"
    for _ in range(2):
        assert_same_rows(
            consent_erasure(spark, input_dir, str(output_dir)), EXPECTED_REPORT
        )
        assert_only_retained_rows_on_disk(input_dir, output_dir)
    other_input_dir = write_tables(tmp_path / "others", zoom=[{"email": BETO}])
    with pytest.raises(Exception, match="name a new folder"):
        consent_erasure(spark, other_input_dir, str(output_dir))


def test_rerun_resumes_after_failure_and_reports_stale_copy(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path / "given", **TABLES)
    output_dir = tmp_path / "stored"
    original_erase = consent.erase

    def fail_on_zoom(raw, source, refusals):
        if source is ZOOM:
            raise InterruptedError
        return original_erase(raw, source, refusals)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(consent, "erase", fail_on_zoom)
        consent_erasure(spark, input_dir, str(output_dir))
    assert read_stored_table(spark, str(output_dir), ZOOM).count() == 3

    with pytest.raises(IncompleteErasureError) as exc_info:
        consent_erasure(spark, input_dir, str(output_dir))
    assert read_stored_table(spark, str(output_dir), ZOOM).count() == 2
    [stale_dir] = output_dir.glob("zoom/whole-*")
    assert [urlparse(folder).path for folder in exc_info.value.folders] == [
        str(stale_dir)
    ]

    shutil.rmtree(stale_dir)
    assert_same_rows(
        consent_erasure(spark, input_dir, str(output_dir)), EXPECTED_REPORT
    )
    assert_only_retained_rows_on_disk(input_dir, output_dir)


def test_incremental_loads_append_and_later_opt_out_erases_stored_rows(spark, tmp_path):
    def run_erasure(name, *extra_rows):
        tables = TABLES | {"registro": [*TABLES["registro"], *extra_rows]}
        return consent_erasure(
            spark, write_tables(tmp_path / name, **tables), output_dir
        )

    output_dir = f"{tmp_path}/stored"
    new_member = {"member_id": "z", "loaded_at": datetime(2025, 1, 20)}
    opt_out = {
        "member_id": "b",
        "acepta_terminos": "no",
        "loaded_at": datetime(2025, 1, 27),
    }
    run_erasure("first")
    run_erasure("second", new_member)
    assert_same_rows(
        read_stored_table(spark, output_dir, REGISTRO).select("row_id"),
        zip([4, 5, 6, 7]),
    )
    with pytest.raises(IncompleteErasureError) as exc_info:
        run_erasure("third", new_member, opt_out)
    assert_same_rows(
        read_stored_table(spark, output_dir, REGISTRO).select("row_id"), zip([6, 7])
    )
    assert read_stored_table(spark, output_dir, ENCUESTAS).count() == 0

    for folder in exc_info.value.folders:
        shutil.rmtree(urlparse(folder).path)
    assert (
        sum(
            row.rows_kept for row in run_erasure("again", new_member, opt_out).collect()
        )
        == 8
    )
    files = Path(output_dir).rglob("*.parquet")
    assert all(BETO not in pq.read_table(file)["email"].to_pylist() for file in files)
