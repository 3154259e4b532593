"""Helpers for reshaping, renaming and formatting DataFrames."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from padron.functions.numbers import format_chilean_number
from padron.functions.text import WORD_BOUNDARY_PATTERN, snake_case


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs
    if not rest:
        return first
    # Spark analyses every intermediate union, so a balanced tree is much faster for many inputs.
    mid = len(rest) // 2
    left = union_all([first, *rest[:mid]])
    right = union_all(rest[mid:])
    return left.unionByName(right, allowMissingColumns=True)


def melt(
    rows: DataFrame,
    id_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
    label_col: str,
    value_col: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and `value_exprs` entry, with its name in `label_col`."""
    wide_df = rows.select(
        *id_cols, *(expr.alias(name) for name, expr in value_exprs.items())
    )
    return wide_df.unpivot(list(id_cols), list(value_exprs), label_col, value_col)


def computed_once(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so that downstream filters don't recompute expensive columns.

    The optimizer pushes a filter below the projection that defines its column by inlining the
    expression, so a parsed column would be parsed again for every predicate on it, including the
    null checks inferred from joins. It doesn't push filters through a generator.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *rows.columns
    )


def normalize_header(header: str) -> str:
    """Convert a column name to snake case."""
    return re.sub(WORD_BOUNDARY_PATTERN, "_", header).strip("_").lower()


def normalize_names(rows: DataFrame, label_cols: Sequence[str] = ()) -> DataFrame:
    """Convert column names, and the values of `label_cols` (given by new name), to snake case."""
    names = [normalize_header(header) for header in rows.columns]
    counts = Counter(names)
    invalid = [
        header
        for header, name in zip(rows.columns, names)
        if not name or counts[name] > 1
    ]
    if invalid:
        raise ValueError(f"These headers give an empty or repeated name: {invalid}")
    return rows.toDF(*names).withColumns(
        {name: snake_case(name) for name in label_cols}
    )


def format_report(rows: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Format the given columns in Chilean number notation, skipping non-numeric columns."""
    return rows.withColumns(
        {
            name: format_chilean_number(name, places)
            for name, places in decimals.items()
            if isinstance(rows.schema[name].dataType, NumericType)
        }
    )
