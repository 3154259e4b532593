"""Ingestion of surveys and table dumps, which are not among the four sources' CSV exports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from padron.functions.times import start_of_day
from padron.operators.dedup import LOAD_ORDER, drop_duplicate_rows
from padron.operators.reshape import normalize_names
from padron.operators.staging import apply_schema_mapping, read_columns
from padron.plans.dates import REPORTING_DATE
from padron.session import run_concurrently
from padron.sinks.files import publish
from padron.sources.dialects import scan_lines
from padron.sources.landing import (
    describe_exports,
    malformed_records,
    read_exports,
    read_records,
    source_table,
)
from padron.sources.programme import ENCUESTAS, SOURCES, SURVEY_ANSWERS
from padron.sources.spec import IDENTIFIER, Source
from padron.sources.tables import SUPPORTING_SCHEMAS, Tables
from padron.storage import materialize, list_folder

_DUMP_OPTIONS = {
    "csv": {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"},
    # Read primitives as strings, or type inference turns 7 into "7.0" in a column containing 7.5.
    "json": {"primitivesAsString": True, "mode": "FAILFAST"},
    "orc": {"mergeSchema": True},
    "parquet": {"mergeSchema": True},
}


def ingest_surveys(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Rebuild survey responses from CSV exports of any dialect that have one record per answer.

    Records are deduplicated by response and position, keeping the latest, so files can be
    redelivered or split at any record. Writes `raw/encuestas.parquet`, alongside the tables from
    `extract_exports`, and `malformed_surveys`, which includes records with no valid response id.
    """
    key = ENCUESTAS.record_key
    detail_columns = ("email", "taller_entry_id", "enviada_en")
    records = read_exports(spark, landing, [SURVEY_ANSWERS])
    response_id = IDENTIFIER.read(F.col("fields")[SURVEY_ANSWERS.columns.index(key)])
    records = records.withColumns(
        {
            "malformed": response_id.isNull(),
            "reason": F.coalesce("reason", F.lit(f"no readable {key}")),
            "text": F.coalesce("text", F.to_json("fields")),
        }
    )
    columns = [*LOAD_ORDER, *SURVEY_ANSWERS.columns]
    answer_rows = read_columns(
        source_table(records, SURVEY_ANSWERS), SURVEY_ANSWERS, columns
    )
    answer = F.struct("pregunta", "respuesta").alias("answer")
    indexed_answer = F.when(F.isnotnull("pregunta"), F.struct("posicion", answer))
    responses = (
        drop_duplicate_rows(answer_rows, [key, "posicion"])
        .groupBy(key)
        .agg(
            F.max(F.struct(*LOAD_ORDER, *detail_columns)).alias("newest"),
            F.sort_array(F.collect_list(indexed_answer))["answer"].alias("respuestas"),
        )
        .select(key, "newest.*", "respuestas")
        .drop("row_id")
    )
    published, _ = run_concurrently(
        spark,
        [
            partial(publish, responses, output, f"raw/{ENCUESTAS.name}.parquet"),
            partial(publish, malformed_records(records), output, "malformed_surveys"),
        ],
    )
    answers = F.col("respuestas").cast(
        "array<struct<question: string, answer: string>>"
    )
    renamed = published.select(key, *detail_columns, answers.alias("answers"))
    return renamed.withColumnRenamed(ENCUESTAS.main_time, "event_time")


def import_table(
    spark: SparkSession,
    path: str,
    name: str,
    output: str,
    file_format: str = "csv",
    loaded_on: date = REPORTING_DATE,
) -> DataFrame:
    """Import a CSV, JSON, ORC or Parquet dump into the table `name` under `output`.

    A source dump uses the source's export headers and is appended to the load dated `loaded_on`.
    Rows already in that load are skipped, so the import is idempotent. Its CSV files may use any
    dialect, and their malformed records are quarantined in `malformed_dumps/<name>`. Any other
    table, such as `calendario`, is overwritten, with headers converted to snake case to match its
    columns. A malformed record in such a table, or in JSON, fails the import before any write.
    """
    source = next((source for source in SOURCES if source.name == name), None)
    if not source:
        schema = StructType.fromDDL(SUPPORTING_SCHEMAS[name])
        rows = normalize_names(_read_dump(spark, path, file_format))
        table = materialize(
            rows.select(*(F.col(f.name).cast(f.dataType) for f in schema))
        )
        return publish(table, output, f"{name}.parquet")
    if file_format == "csv":
        records = _read_csv_dump(spark, path, source)
        malformed = malformed_records(records).select(
            "file", "record", "reason", "text"
        )
        quarantine = f"{output}/malformed_dumps/{name}"
        _exclude_loaded_rows(malformed, quarantine, loaded_on).write.parquet(
            quarantine, mode="append"
        )
        rows = source_table(records, source)
    else:
        dump = _read_dump(spark, path, file_format)
        # An empty JSON dump has no inferred columns, so don't require any.
        rows = apply_schema_mapping(
            dump, source, [source.main_time] if dump.columns else []
        )
    return _add_load(rows, source, output, loaded_on)


def _read_dump(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    return spark.read.load(path, file_format, **_DUMP_OPTIONS[file_format])


def _read_csv_dump(spark: SparkSession, path: str, source: Source) -> DataFrame:
    """Read a CSV dump, raising if a file lacks the main time column (likely the wrong source)."""
    files = materialize(describe_exports(scan_lines(spark, path)).drop("checksum"))
    header = source.fields[source.columns.index(source.main_time)].header
    if (
        invalid := files.filter(F.array_position("headers", header) == 0)
        .select("file")
        .first()
    ):
        raise ValueError(f"{invalid.file} lacks the column {header} of {source.name}")
    return read_records(files, [source])


def _add_load(df: DataFrame, source: Source, folder: str, load_date: date) -> DataFrame:
    tables = Tables(df.sparkSession, folder)
    path = f"{folder}/{source.name}.parquet"
    first_id = 0
    if list_folder(tables.spark, path):
        first_id = tables.raw(source).agg(F.max("row_id") + 1).first()[0] or 0
    values = df.select(*(F.col(column).cast("string") for column in source.columns))
    row_id = (F.monotonically_increasing_id() + first_id).alias("row_id")
    _exclude_loaded_rows(values, path, load_date).select(row_id, "*").write.parquet(
        path, mode="append"
    )
    return tables.raw(source)


def _exclude_loaded_rows(df: DataFrame, path: str, load_date: date) -> DataFrame:
    """Add `loaded_at` and subtract the rows that load already has at `path` (EXCEPT ALL)."""
    spark = df.sparkSession
    incoming = df.select(start_of_day(load_date).alias("loaded_at"), "*")
    if not list_folder(spark, path):
        return incoming
    existing = (
        spark.read.schema(incoming.schema)
        .parquet(path)
        .filter(F.col("loaded_at") == start_of_day(load_date))
    )
    return incoming if existing.isEmpty() else incoming.exceptAll(existing)
