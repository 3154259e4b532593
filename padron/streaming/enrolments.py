"""Streaming jobs for enrolment forms."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import normalize_text, is_not_blank
from padron.functions.times import interval_literal, interval_to_seconds
from padron.operators.dedup import LOAD_ORDER, drop_duplicate_rows
from padron.operators.staging import read_columns
from padron.session import run_concurrently
from padron.sources.programme import REGISTRO, TALLERES
from padron.streaming.runner import read_inbox_stream, drain

_FORM_KEY = TALLERES.record_key


def current_enrolments(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Upsert the latest version of each form into `enrolments`, regardless of arrival order.

    Rows without a form id are written to `enrolment_quarantine` with their raw values.
    """
    raw = read_inbox_stream(spark, inbox, TALLERES)
    fields = ["taller_entry_id", "email", "formulario_status", "fecha_inscripcion"]
    versions = read_columns(
        raw.filter(is_not_blank(_FORM_KEY)), TALLERES, [_FORM_KEY, *LOAD_ORDER, *fields]
    )
    latest_forms = drop_duplicate_rows(
        versions, [_FORM_KEY], versions=F.count("*")
    ).select(
        _FORM_KEY,
        "row_id",
        "taller_entry_id",
        "email",
        normalize_text("formulario_status").alias("status"),
        "fecha_inscripcion",
        "versions",
    )
    quarantined = raw.filter(~is_not_blank(_FORM_KEY))
    enrolments, _ = run_concurrently(
        spark,
        [
            partial(drain, latest_forms, output, "enrolments", [_FORM_KEY]),
            partial(drain, quarantined, output, "enrolment_quarantine", ["row_id"]),
        ],
    )
    return enrolments


def quick_enrolments(
    spark: SparkSession, inbox: str, output: str, within_days: int = 7, lanes: int = 8
) -> DataFrame:
    """Write forms submitted less than `within_days` days after sign-up to `quick_enrolments`.

    Either side may arrive first. The streams are joined on member id, a time bucket of
    `within_days` days and one of `lanes` salt values. Each form gets one salt, which spreads a
    skewed member id across tasks even within a single bucket. Sign-ups are replicated only to the
    salts that have a form, which for most is none. Do not change `within_days` or `lanes` when
    resuming from a checkpoint.
    """

    def time_bucket(time_column: str) -> Column:
        return F.floor(F.unix_date(F.to_date(time_column)) / within_days)

    signed_up_at = F.col("signed_up_at")
    enrolled_at = F.col("enrolled_at")
    sign_ups = (
        read_columns(
            read_inbox_stream(spark, inbox, REGISTRO),
            REGISTRO,
            ["member_id", "event_time"],
        )
        .withColumnRenamed("event_time", "signed_up_at")
        .dropna()
        .distinct()
        .withColumn(
            "span",
            F.explode(
                F.array(time_bucket("signed_up_at"), time_bucket("signed_up_at") + 1)
            ),
        )
    )
    forms = (
        read_columns(
            read_inbox_stream(spark, inbox, TALLERES),
            TALLERES,
            ["member_id", _FORM_KEY, "event_time"],
        )
        .withColumnRenamed("event_time", "enrolled_at")
        .dropna()
        .withColumn("span", time_bucket("enrolled_at"))
        .withColumn("lane", F.pmod(F.hash(_FORM_KEY, "enrolled_at"), F.lit(lanes)))
    )
    join_keys = ["member_id", "span", "lane"]
    output_keys = ["member_id", _FORM_KEY, "signed_up_at", "enrolled_at"]
    deadline = signed_up_at + interval_literal(timedelta(days=within_days))
    matches = (
        sign_ups.join(forms.select(join_keys).distinct(), ["member_id", "span"])
        .join(forms.distinct(), join_keys)
        .filter((enrolled_at >= signed_up_at) & (enrolled_at < deadline))
        .select(
            *output_keys,
            interval_to_seconds(enrolled_at - signed_up_at).alias("seconds_to_enrol")
        )
    )
    return drain(matches, output, "quick_enrolments", output_keys, mode="append")
