"""The programme's row-level validation rules and the job that enforces them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.reshape import union_all
from padron.operators.staging import provides_column, typed_column
from padron.operators.validation import (
    Rule,
    in_order,
    in_range,
    matches,
    one_of,
    required,
    validate_rows,
)
from padron.session import run_concurrently
from padron.sinks.files import publish
from padron.sources.programme import SOURCES
from padron.sources.spec import Source
from padron.sources.tables import Tables
from padron.storage import resolve_output_folder

# Each rule applies to every source that has its columns.
RULES = (
    required("missing_time", "event_time"),
    in_order("future_time", "event_time", "loaded_at"),
    matches("bad_member_id", "member_id", "[0-9]+"),
    one_of("bad_status", "formulario_status", ("confirmada", "pendiente", "cancelada")),
    in_range("out_of_range", "cuantas_personas_viven", 1, 30),
    in_range("out_of_range", "edad_minga", 0, 120),
    in_order("bad_order", "hora_entrada", "hora_salida"),
    in_order("bad_order", "fecha_creacion", "fecha_paso2"),
)


def validate_and_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Accept rows that pass every rule and quarantine the rest with their failure reasons.

    Sources with a record key also get a `missing_key` rule. Rows keep their raw values:
    `accepted/<source>.parquet` mirrors the input layout, so other jobs can run on that folder,
    and `quarantine/<source>` adds `failed_rules`. Returns the list of quarantined rows.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    jobs = [partial(_validate, tables, source, rules, folder) for source in SOURCES]
    return union_all(run_concurrently(spark, jobs))


def _validate(
    tables: Tables, source: Source, rules: Sequence[Rule], folder: str
) -> DataFrame:
    rules = [
        rule
        for rule in rules
        if all(provides_column(source, name) for name in rule.columns)
    ]
    if source.record_key:
        rules.append(required("missing_key", source.record_key))
    raw = tables.verified(source)
    accepted, rejected = validate_rows(raw, rules, partial(typed_column, source))
    accepted, rejected = run_concurrently(
        tables.spark,
        [
            partial(publish, accepted, folder, f"accepted/{source.name}.parquet"),
            partial(publish, rejected, folder, f"quarantine/{source.name}"),
        ],
    )
    if accepted.count() + rejected.count() != raw.count():
        raise RuntimeError(
            f"Accepted and quarantined rows of {source.name} don't add up"
        )
    return rejected.select(F.lit(source.name).alias("source"), "row_id", "failed_rules")
