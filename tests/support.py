"""Test helpers for building input tables and comparing results."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from padron.plans.statements import expand_query, get_job_sql
from padron.sinks.releases import Draft
from padron.sources.programme import SOURCES

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_ANSWERS_TYPE = pa.list_(pa.struct({"pregunta": _TEXT, "respuesta": _TEXT}))
SCHEMAS = {
    **{
        source.name: {
            "row_id": _ID,
            "loaded_at": _TIME,
            **dict.fromkeys(source.columns, _TEXT),
        }
        for source in SOURCES
    },
    "export_files": dict(
        file_id=_ID, loaded_at=_TIME, source=_TEXT, file_name=_TEXT, content=pa.binary()
    ),
    "encuestas": dict(
        respuesta_id=_ID,
        loaded_at=_TIME,
        email=_TEXT,
        taller_entry_id=_TEXT,
        enviada_en=_TIME,
        respuestas=_ANSWERS_TYPE,
    ),
    "match_reviews": dict(
        pair_id=_ID,
        left_row_id=_ID,
        right_row_id=_ID,
        reviewed_at=_TIME,
        is_match=pa.bool_(),
    ),
    "calendario": dict(
        sesion_id=_ID, taller_entry_id=_TEXT, starts_at=_TIME, ends_at=_TIME
    ),
    "comunas": dict(comuna_id=_ID, comuna=_TEXT, region=_TEXT, hogares=_ID),
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file, defaulting to sequential IDs and a fixed `loaded_at`."""
    schema = pa.schema(SCHEMAS[name])
    rows_with_defaults = [
        {schema.names[0]: row_id, "loaded_at": datetime(2025, 1, 6), **row}
        for row_id, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table in `SCHEMAS` to a directory, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from space-separated column names and rows, inferring types."""
    table = pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_landing_files(landing_dir: Path, files: list[dict]) -> str:
    """Write rows with the `export_files` schema as files in a landing directory."""
    landing_dir.mkdir(exist_ok=True)
    for file in files:
        name = f"{file['loaded_at']:%Y%m%dT%H%M%S.%f}_{file['file_id']}_export.csv"
        (landing_dir / file["source"]).mkdir(exist_ok=True)
        (landing_dir / file["source"] / name).write_bytes(file["content"])
    return str(landing_dir)


def load_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the shared views and return its rows."""
    return load_duckdb(data_dir).execute(expand_query(sql)).fetchall()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        if isinstance(value, dict):
            value = list(value.values())
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected: {extra[:3]}, missing: {missing[:3]}"


def assert_matches_sql(job: Callable, result_df: DataFrame, data_dir: str) -> None:
    conn = load_duckdb(data_dir)
    sql_result = conn.sql(get_job_sql(job))
    assert result_df.columns == sql_result.columns
    assert_result_schema(job.__name__, result_df)
    expected = sql_result.fetchall()
    assert expected, "an empty result would prove nothing"
    assert_same_rows(result_df, expected)


def assert_result_schema(job_name: str, result_df: DataFrame) -> None:
    """A job's columns and types are those that `result_columns.txt` lists for it."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    expected_schemas = dict(line.split(": ") for line in lines)
    assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schemas[job_name]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[dict[str | None, list[str]]]:
    """Capture the physical plan of each DataFrame written in the block, by job description."""
    plans = defaultdict(list)
    get_writer = type(spark.range(0)).write.fget

    def write(df: DataFrame):
        plans[spark.sparkContext.getLocalProperty("spark.job.description")].append(
            get_executed_plan(df)
        )
        return get_writer(df)

    with patch.object(type(spark.range(0)), "write", property(write)):
        yield plans


@contextmanager
def stopping_after(table: str) -> Iterator[None]:
    """Inject a failure after a release writes the files for `table`; expect the block to raise."""
    original_store = Draft._store

    def store_and_fail(draft: Draft, name: str, *args):
        folders = original_store(draft, name, *args)
        if name == table:
            raise OSError("power cut")
        return folders

    with patch.object(Draft, "_store", store_and_fail), pytest.raises(
        OSError, match="power cut"
    ):
        yield
