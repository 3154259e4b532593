"""Unit tests for DataFrame operators. All test data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from padron.operators import validation
from padron.operators.dedup import merge_fields
from padron.operators.identity import resolve_keys
from padron.operators.metrics import metric_cube
from padron.operators.profiling import monitor_quality
from padron.operators.reshape import format_report, normalize_names
from padron.operators.segments import Segment, filter_segment
from padron.operators.staging import apply_schema_mapping, clean_text
from padron.operators.trends import activity_trend
from padron.sources.programme import ZOOM
from padron.sources.tables import Tables
from tests.support import assert_same_rows, make_df, get_executed_plan


def test_schema_mapping_renames_headers_to_declared_columns(spark):
    headers = [
        "Duración  (minutos) ",
        "Correo electrónico",
        "Correo electrónico",
        "Nº de.Sala",
    ]
    raw_df = make_df(spark, "a b c d", [("5", "first", "second", "7")]).toDF(*headers)
    row = apply_schema_mapping(raw_df, ZOOM).first().asDict()
    expected_values = {"duracion_minutos": "5", "email": "first", "n_de_sala": "7"}
    assert row == dict.fromkeys(ZOOM.columns) | expected_values
    with pytest.raises(ValueError, match="hora_entrada"):
        apply_schema_mapping(raw_df, ZOOM, required=["email", "hora_entrada"])


def test_normalizes_column_names_and_labels_to_snake_case(spark):
    df = make_df(spark, "a b", [("redSocial", "Red Social")])
    normalized_df = normalize_names(
        df.toDF("PROVEEDOR REGISTRO", "otraCosa"), ["proveedor_registro"]
    )
    assert normalized_df.first().asDict() == {
        "proveedor_registro": "red_social",
        "otra_cosa": "Red Social",
    }
    for headers in (["a b", "A-B"], ["a", "¿?"]):
        with pytest.raises(ValueError, match="empty or repeated"):
            normalize_names(df.toDF(*headers))


def test_clean_text_converts_null_tokens_to_null(spark):
    df = make_df(spark, "note", [(" N/A",), ("a  b",), ("\t",)])
    assert_same_rows(clean_text(df, ["note"], ["n/a"]), [(None,), ("a b",), (None,)])


def test_report_formats_only_numeric_columns(spark):
    df = make_df(spark, "total label", [(1234.5, "1234.5"), (None, None)])
    assert_same_rows(
        format_report(df, {"total": 1, "label": 1}),
        [("1.234,5", "1234.5"), (None, None)],
    )


def test_merge_fields_prefers_source_priority_over_recency_and_fills_missing_values(
    spark,
):
    rows = [
        ("p", "registro", 1, "Ana", None, "?"),
        ("p", "zoom", 3, "Tablet", "Lago", "f"),
    ]
    rows += [("p", "zoom", 2, None, "Mago", None), ("q", "zoom", 1, None, None, "?")]
    merged_df = merge_fields(
        make_df(spark, "person source time name place gender", rows),
        "person",
        ["name", "place", "gender"],
        precedence=["time"],
        placeholders={"gender": "?"},
        source_order=["registro", "zoom"],
    )
    assert_same_rows(merged_df, [("p", "Ana", "Lago", "f"), ("q", None, None, "?")])


def test_resolve_keys_links_known_duplicates_but_not_shared_emails(spark):
    rows = [
        ("1", "b"),
        ("2", "a"),
        ("3", "room"),
        ("4", "room"),
        (None, "room"),
        (None, "c"),
    ]
    pairs_df = make_df(spark, "left_member_id right_member_id", [("1", "2")])
    keys_df = resolve_keys(
        make_df(spark, "member_id email", rows), pairs_df, most_accounts=1
    )
    linked = [
        (key, "email:a", 4) for key in ("email:a", "email:b", "member:1", "member:2")
    ]
    singletons = [(key, key, 1) for key in ("member:3", "member:4", "email:c")]
    assert_same_rows(keys_df, linked + singletons)


def test_only_required_rule_rejects_nulls(spark):
    rules = [
        validation.required("no_id", "id"),
        validation.matches("bad_id", "id", "[0-9]+|x"),
        validation.in_range("range", "n", 1, 3),
        validation.in_order("range", "n", "m"),
    ]
    df = make_df(spark, "id n m", [("1", None, 0), (None, 3, 3), ("1x", 4, 0)])
    accepted_df, rejected_df = validation.validate_rows(df, rules)
    assert_same_rows(accepted_df, [("1", None, 0)])
    assert_same_rows(
        rejected_df, [(None, 3, 3, ["no_id"]), ("1x", 4, 0, ["bad_id", "range"])]
    )


def test_load_exactly_at_threshold_does_not_alert(spark):
    loads = [(200, 30), (100, 20), (150, 38), (226, 0), (112, 0)]
    rows = [("zoom", "email", i, *load) for i, load in enumerate(loads)]
    history_df = monitor_quality(
        make_df(spark, "source column_name loaded_at n_rows n_null", rows)
    )
    alerts = (
        history_df.orderBy("loaded_at").select("volume_alert", "null_alert").collect()
    )
    assert alerts == [
        (False, False),
        (False, False),
        (False, True),
        (True, False),
        (True, False),
    ]


def test_cube_distinguishes_null_dimension_from_total(spark):
    cube_df = metric_cube(
        make_df(spark, "k n", [(1, 1), (None, 2)]), ["k"], {"n": F.sum("n")}
    )
    assert_same_rows(cube_df, [("1", 1), (None, 2), ("ALL", 3)])


def test_segment_period_is_half_open(spark):
    df = make_df(
        spark, "time", [(datetime(2025, 1, 1),), (datetime(2025, 2, 1),), (None,)]
    )
    january = Segment(periods={"time": (date(2025, 1, 1), date(2025, 2, 1))})
    assert_same_rows(filter_segment(df, january), [(datetime(2025, 1, 1),)])
    assert (
        filter_segment(df, Segment(periods={"time": (date(2025, 1, 1), None)})).count()
        == 2
    )


def test_monthly_trend_includes_empty_months(spark):
    rows = [
        ("a", datetime(2025, 1, 31)),
        (None, datetime(2025, 3, 1)),
        ("a", datetime(2025, 3, 9)),
    ]
    assert_same_rows(
        activity_trend(
            make_df(spark, "who event_time", rows), "who", [], "month", mean_periods=2
        ),
        [
            (date(2025, 1, 1), 1, 1, 1, None, 1, 1.0),
            (date(2025, 2, 1), 0, 0, 0, -1, 1, 0.5),
            (date(2025, 3, 1), 2, 1, 0, 2, 3, 1.0),
        ],
    )


def test_view_prunes_unrequested_columns_and_parses_once(spark, awkward_dir):
    tables = Tables(spark, awkward_dir, loaded_before=date(2025, 1, 1))
    plan = get_executed_plan(
        tables.rows(ZOOM, "email").filter("email IS NOT NULL AND email > 'a'")
    )
    assert "struct<loaded_at:timestamp_ntz,email:string>" in plan
    assert plan.count("regexp_extract(") == 1
    with pytest.raises(ValueError, match="no column 'nombre'"):
        tables.rows(ZOOM, "nombre")
