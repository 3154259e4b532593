"""Row-level validation rules and table-level integrity checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.text import normalize_text
from padron.operators.reshape import computed_once


@dataclass(frozen=True)
class Rule:
    """A validation rule, violated when `fails` is true (not null) for a row's `columns`.

    Several rules may share a name.
    """

    name: str
    columns: tuple[str, ...]
    fails: Callable[..., Column]


def required(name: str, column: str) -> Rule:
    """Require a non-null value. This is the only rule type that rejects nulls."""
    return Rule(name, (column,), F.isnull)


def matches(name: str, column: str, pattern: str) -> Rule:
    """Require the whole value to match a regular expression."""
    return Rule(name, (column,), lambda value: ~value.rlike(rf"^(?:{pattern})\z"))


def one_of(name: str, column: str, allowed: Sequence[str]) -> Rule:
    """Require the normalized value to be in `allowed`."""
    return Rule(name, (column,), lambda value: ~normalize_text(value).isin(*allowed))


def in_range(name: str, column: str, min_value: float, max_value: float) -> Rule:
    """Require the value to be between `min_value` and `max_value`, inclusive."""
    return Rule(name, (column,), lambda value: ~value.between(min_value, max_value))


def in_order(name: str, start_col: str, end_col: str) -> Rule:
    """Require `start_col` to be less than or equal to `end_col`."""
    return Rule(name, (start_col, end_col), lambda start, end: start > end)


def validate_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    resolve_column: Callable[[str], Column] = F.col,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows, adding a sorted `failed_rules` to the rejected.

    `resolve_column` maps a column name to the expression that rules evaluate, so raw rows can be
    validated on their typed values and still be returned unchanged.
    """
    inputs = {
        f"_{name}": resolve_column(name) for rule in rules for name in rule.columns
    }
    violations = [
        F.when(rule.fails(*(F.col(f"_{name}") for name in rule.columns)), rule.name)
        for rule in sorted(rules, key=lambda rule: rule.name)
    ]
    failed_rules = F.array_except(
        F.array(*violations), F.array(F.lit(None).cast("string"))
    )
    checked_df = df.withColumns(inputs).select(
        *df.columns, failed_rules.alias("failed_rules")
    )
    checked_df = computed_once(checked_df, ["failed_rules"])
    is_valid = F.size("failed_rules") == 0
    return checked_df.filter(is_valid).drop("failed_rules"), checked_df.filter(
        ~is_valid
    )


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null `value` of a column, with its `n_rows`."""
    return _value_counts(df, column).filter("n_rows > 1")


def find_orphan_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return each non-null `value` missing from the same column of `parent_df`, with `n_rows`."""
    parent_keys = parent_df.select(F.col(column).alias("value")).distinct()
    return _value_counts(df, column).join(parent_keys, "value", "left_anti")


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n_rows"))
    )
