"""Parse a source's raw text into clean, typed columns. None of these operators shuffle."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.text import clean, is_not_blank, name_key
from padron.operators.dedup import LOAD_ORDER
from padron.operators.reshape import computed_once, normalize_header
from padron.sources.spec import Source


def apply_schema_mapping(
    df: DataFrame, source: Source, required: Sequence[str] = ()
) -> DataFrame:
    """Rename export headers to the source's declared column names.

    Duplicate headers resolve to the first occurrence, and unknown headers are converted to snake
    case. A missing declared column is filled with null, or raises ValueError if it is `required`.
    """
    mapping = {field.header: field.name for field in source.fields}
    headers = [" ".join(header.split()) for header in df.columns]
    indices = {
        name: headers.index(header)
        for header, name in mapping.items()
        if header in headers
    }
    if missing := [name for name in required if name not in indices]:
        raise ValueError(f"{source.name} lacks the columns {missing}")
    columns = {name: F.lit(None).cast("string") for name in source.columns}
    columns |= {name: F.col(f"_{index}") for name, index in indices.items()}
    for index, header in enumerate(headers):
        if header not in mapping and normalize_header(header):
            columns.setdefault(normalize_header(header), F.col(f"_{index}"))
    positional_df = df.toDF(*(f"_{index}" for index in range(len(headers))))
    return positional_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def require_columns(raw: DataFrame, source: Source) -> None:
    """Raise ValueError if a raw table is missing any load metadata or declared column."""
    expected = dict.fromkeys([source.row_id, "loaded_at", *source.columns])
    if missing := [name for name in expected if name not in raw.columns]:
        raise ValueError(f"{source.name} lacks the columns {missing}")


def clean_text(
    df: DataFrame, columns: Sequence[str], null_values: Sequence[str] = ()
) -> DataFrame:
    """Clean text columns without casting them. `null_values`, given in lower case, become null."""
    df = df.withColumns({name: _clean_column(name) for name in columns})
    if not null_values:
        return df
    return df.withColumns(
        {
            name: F.when(~F.lower(name).isin(*null_values), F.col(name))
            for name in columns
        }
    )


def stage(raw: DataFrame, source: Source) -> DataFrame:
    """Build a source's staging table: typed export columns, `event_time` and `parse_errors`.

    `parse_errors` is a sorted array of the columns whose non-blank value failed to parse.
    """
    checked_cols = sorted(field.name for field in source.fields if field.kind.checked)
    typed_df = raw.select(
        *(name for name in raw.columns if name not in source.columns),
        *(typed_column(source, name) for name in source.columns),
        F.struct(*(is_not_blank(name).alias(name) for name in checked_cols)).alias(
            "filled"
        ),
    )
    errors = [
        F.when(F.col(f"filled.{name}") & F.isnull(name), name) for name in checked_cols
    ]
    return typed_df.withColumns(
        {
            "event_time": F.col(source.main_time),
            "parse_errors": F.array_compact(F.array(*errors).cast("array<string>")),
        }
    ).drop("filled")


def read_columns(raw: DataFrame, source: Source, names: Sequence[str]) -> DataFrame:
    """Select and parse only the given columns of a source.

    Besides its export columns and aliases, a source provides `row_id`, `loaded_at`, `source` (its
    name), `event_time`, `waiting`, `record_key` (a hash of all raw values if it declares no key)
    and, if it has person names, `name_key`.
    """
    df = raw.select(*(typed_column(source, name) for name in names))
    parsed_cols = [name for name in names if name not in (*LOAD_ORDER, "source")]
    return computed_once(df, parsed_cols) if parsed_cols else df


def staged_columns(
    staged: DataFrame, source: Source, names: Sequence[str]
) -> DataFrame:
    """Select the `names` available in a staged table, including aliases, `source` and `waiting`."""
    derived = {alias: F.col(name) for alias, name in source.aliases.items()}
    derived["source"] = F.lit(source.name)
    derived["waiting"] = _is_true(
        F.col(source.waiting_flag) if source.waiting_flag else None
    )
    return staged.withColumns(derived).select(
        *(n for n in names if n in (*staged.columns, *derived))
    )


def provides_column(source: Source, name: str) -> bool:
    """Return whether `read_columns` supports this column for the source."""
    if name == "name_key":
        return source.person_name is not None
    common_cols = (*LOAD_ORDER, "source", "event_time", "waiting", "record_key")
    return name in common_cols or name in source.columns or name in source.aliases


@cache
def typed_column(source: Source, name: str) -> Column:
    """Build the expression that derives a typed column from a source's raw rows."""
    if not provides_column(source, name):
        raise ValueError(f"{source.name} has no column {name!r}")
    if name in LOAD_ORDER:
        return F.col(name)
    if name == "source":
        expr = F.lit(source.name)
    elif name == "name_key":
        expr = name_key(source.person_name())
    elif name == "waiting":
        expr = _is_true(
            _parse_column(source, source.waiting_flag) if source.waiting_flag else None
        )
    elif name == "record_key" and not source.record_key:
        expr = F.sha2(F.to_json(F.struct(*source.columns)), 256)
    else:
        aliases = {
            "event_time": source.main_time,
            "record_key": source.record_key,
            **source.aliases,
        }
        expr = _parse_column(source, aliases.get(name, name))
    return expr.alias(name)


@cache
def _clean_column(name: str) -> Column:
    return clean(name)


def _parse_column(source: Source, name: str) -> Column:
    return source.fields[source.columns.index(name)].kind.read(F.col(name))


def _is_true(flag: Column | None) -> Column:
    return F.lit(False) if flag is None else flag.eqNullSafe(True)
