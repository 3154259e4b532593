"""Staging jobs for each source: one clean, typed row per raw row, written to `staged/<source>`.

Unparseable values become null and are reported in `parse_errors` without failing the job. A
missing column fails the job.
"""

from pyspark.sql import DataFrame, SparkSession

from padron.functions.values import parse_key_value_pairs
from padron.operators.staging import stage
from padron.sinks.files import publish
from padron.sources.programme import MINGA, REGISTRO, TALLERES, ZOOM
from padron.sources.spec import Source
from padron.sources.tables import Tables
from padron.storage import resolve_output_folder


def transform_registro(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage member registrations, normalizing emails, phone numbers and genders."""
    return _store(_stage_source(spark, data_dir, REGISTRO), REGISTRO, output)


def transform_talleres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage enrolment forms, parsing their question-answer pairs into `answers`."""
    forms = _stage_source(spark, data_dir, TALLERES).withColumnRenamed(
        "preguntas_respuestas", "answers"
    )
    return _store(
        forms.withColumn("answers", parse_key_value_pairs("answers")), TALLERES, output
    )


def transform_minga(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage chatbot conversations, parsing monetary amounts and leaving transcripts intact."""
    return _store(_stage_source(spark, data_dir, MINGA), MINGA, output)


def transform_zoom(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage online meeting attendance, including waiting-room rows."""
    return _store(_stage_source(spark, data_dir, ZOOM), ZOOM, output)


def _stage_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return stage(Tables(spark, data_dir).verified(source), source)


def _store(staged: DataFrame, source: Source, output: str | None) -> DataFrame:
    folder = resolve_output_folder(staged.sparkSession, output)
    return publish(staged, folder, f"staged/{source.name}").drop("loaded_at")
