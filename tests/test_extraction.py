"""Tests for CSV export ingestion. All file contents, including malformed ones, are synthetic."""

import csv
import io
import os
import re
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from padron.plans.chat.conversations import transcript_turns
from padron.plans.ingestion.imports import import_table, ingest_surveys
from padron.plans.workshops.feedback import survey_integration
from padron.sources.programme import SOURCES, ZOOM
from padron.sources.spec import ADDRESS, TIME, Field, Source
from padron.sources.tables import Tables
from tests import brute_force
from tests.support import assert_same_rows, write_table

CALLS = Source(
    name="llamadas",
    file_name="registro_llamadas.csv",
    fields=(
        Field("Correo", "email", ADDRESS),
        Field("Día", "dia", TIME),
        Field("Nota", "nota"),
    ),
    main_time="dia",
)


def test_ingested_surveys_feed_survey_integration(spark, tmp_path):
    header = "respuesta_id;email;enviada_en;posicion;pregunta;respuesta\n"
    row_prefix = "1;Ana@correo.example;5/3/2025 9:00"
    (input_dir := tmp_path / "in/encuestas").mkdir(parents=True)
    csv_text = f'{header}{row_prefix};10;tema;"sí; ""ya"""\n{row_prefix};3;;suelta\n2;;;;;\nx;;;0;a;b\n3;corta\n'
    (input_dir / "a.csv").write_text(csv_text, "latin-1")
    (input_dir / "b.csv").write_text(
        f"{header}{row_prefix};2; nota ;\n".replace(";", "|"), "utf-8-sig"
    )
    (input_dir / "a again.csv").write_text(csv_text, "utf-8")
    assert_same_rows(
        ingest_surveys(spark, f"{tmp_path}/in", str(tmp_path)),
        [
            (
                1,
                "ana@correo.example",
                None,
                datetime(2025, 3, 5, 9),
                [("nota", None), ("tema", 'sí; "ya"')],
            ),
            (2, None, None, None, []),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/malformed_surveys").count() == 4
    for source in SOURCES:
        write_table(
            tmp_path / f"raw/{source.name}.parquet",
            source.name,
            [{"email": "ana@correo.example"}],
        )
    linked_df = survey_integration(spark, f"{tmp_path}/raw").select(
        "respuesta_id", "link", "n_answers"
    )
    assert_same_rows(linked_df, [(1, "known", 1), (2, "anonymous", 0)])


def test_import_maps_source_headers_to_table_schema(spark, tmp_path):
    (tmp_path / "zoom.json").write_text(
        '{"Hora de entrada": "5/3/2024", "Duración (minutos)": 7}', "utf-8"
    )
    (tmp_path / "comunas.csv").write_text(
        "Hogares,comunaId,COMUNA,Region\n12,1,Ñuño,Sur\n", "utf-8"
    )
    import_table(spark, f"{tmp_path}/zoom.json", "zoom", str(tmp_path), "json")
    import_table(spark, f"{tmp_path}/comunas.csv", "comunas", str(tmp_path))
    tables = Tables(spark, str(tmp_path))
    assert_same_rows(
        tables.activities(ZOOM, "event_time", "minutes"), [(datetime(2024, 3, 5), 7)]
    )
    assert_same_rows(tables.table("comunas"), [(1, "Ñuño", "Sur", 12)])


def test_import_appends_new_loads_and_is_idempotent_per_load_date(spark, tmp_path):
    (tmp_path / "dump.csv").write_text(
        "conv_id,date\n1,5/3/2024\n1,5/3/2024\n", "utf-8"
    )
    for load_date in (date(2025, 1, day) for day in (1, 8, 8)):
        df = import_table(
            spark, f"{tmp_path}/dump.csv", "minga", str(tmp_path), loaded_on=load_date
        )
    assert sorted(row.loaded_at.day for row in df.collect()) == [1, 1, 8, 8]
    assert df.select("row_id").distinct().count() == 4


def test_csv_import_handles_mixed_dialects_and_quarantines_malformed_records_once(
    spark, tmp_path
):
    (dump_dir := tmp_path / "dump").mkdir()
    (dump_dir / "a").write_text("date;conv_id\n5/3/2024;año\ncorta\n", "latin-1")
    (dump_dir / "b").write_text(
        'conv_id|date|conv_id\n"dos\nlíneas"|6/3/2024|no\n', "utf-8-sig"
    )
    with pytest.raises(ValueError, match="lacks the column Hora de entrada"):
        import_table(spark, str(dump_dir), "zoom", str(tmp_path))
    for _ in range(2):
        df = import_table(spark, str(dump_dir), "minga", str(tmp_path))
    expected = [("año", "5/3/2024"), ("dos\nlíneas", "6/3/2024")]
    assert_same_rows(df.select("conv_id", "fecha_conversacion"), expected)
    malformed_df = spark.read.parquet(f"{tmp_path}/malformed_dumps/minga")
    assert_same_rows(malformed_df.select("text"), [("corta",)])


def test_json_import_preserves_number_formatting(spark, tmp_path):
    lines = [f'{{"date": null, "conv_id": {number}}}' for number in (7, 7.5)]
    (tmp_path / "dump").write_text("\n".join(lines))
    df = import_table(spark, f"{tmp_path}/dump", "minga", str(tmp_path), "json")
    assert_same_rows(df.select("conv_id"), [("7",), ("7.5",)])


@pytest.mark.parametrize("broken", ["2,Lota", "dos,Lota,Sur,3"])
def test_failed_import_leaves_reference_table_unchanged(spark, tmp_path, broken):
    def import_districts(line):
        (tmp_path / "dump").write_text(f"comuna_id,comuna,region,hogares\n{line}\n")
        import_table(spark, f"{tmp_path}/dump", "comunas", str(tmp_path))

    import_districts("1,Tome,Sur,12")
    with pytest.raises(Exception, match="FAILED_READ_FILE|CAST_INVALID_INPUT"):
        import_districts(broken)
    assert_same_rows(
        Tables(spark, str(tmp_path)).table("comunas"), [(1, "Tome", "Sur", 12)]
    )
