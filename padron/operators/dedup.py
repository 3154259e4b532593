"""Deduplicate records and merge their versions.

These operators use aggregations rather than window functions, so partial aggregation reduces even
a record with a billion duplicates to one row per task before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort columns that order rows from oldest to newest.
LOAD_ORDER = ("loaded_at", "row_id")


def drop_duplicate_rows(
    df: DataFrame,
    columns: Sequence[str],
    keep_latest: bool = True,
    **aggregates: Column
) -> DataFrame:
    """Deduplicate on `columns`, keeping the latest (or earliest) row. Nulls compare equal.

    `aggregates` are additional columns computed over each group of duplicates.
    """
    other_columns = [
        *LOAD_ORDER,
        *(c for c in df.columns if c not in (*columns, *LOAD_ORDER)),
    ]
    agg_fn = F.max if keep_latest else F.min
    return (
        df.groupBy(*columns)
        .agg(
            agg_fn(F.struct(*other_columns)).alias("_kept"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(*columns, "_kept.*", *aggregates)
    )


def deduplicate_by_key(
    df: DataFrame, key: str, keep_latest: bool = True, **aggregates: Column
) -> DataFrame:
    """Keep the latest (or earliest) row per `key`. Rows with a null key are separate records.

    `aggregates` are additional columns computed over each record's versions.
    """
    keyed = df.withColumn("_keyless", F.when(F.isnull(key), F.col("row_id")))
    return drop_duplicate_rows(
        keyed, [key, "_keyless"], keep_latest, **aggregates
    ).drop("_keyless")


def claim(
    field: str, precedence: Sequence[str] = LOAD_ORDER, placeholder: str | None = None
) -> Column:
    """Build a struct of `precedence` and the field's `value`; null for a null or placeholder value.

    Claims are merged by taking the maximum, so they can be aggregated in any order and in stages.
    """
    value = F.col(field)
    has_value = value.isNotNull() if placeholder is None else value != placeholder
    return F.when(has_value, F.struct(*precedence, value.alias("value")))


def claimed_value(best_claim: Column, placeholder: str | None = None) -> Column:
    """Extract the value of a claim, falling back to the placeholder if the claim is null."""
    return F.coalesce(best_claim["value"], F.lit(placeholder))


def merge_fields(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    precedence: Sequence[str] = LOAD_ORDER,
    placeholders: Mapping[str, str] | None = None,
    source_order: Sequence[str] = (),
) -> DataFrame:
    """Return one row per `key`, taking each field from the highest-ranked row that has a value.

    Fields are merged independently, so an older row fills in values missing from a newer one. Rows
    rank by `source_order` (most trusted `source` first), then by `precedence`, then by the value
    itself. A field's placeholder is used only if no row has a real value.
    """
    if source_order:
        source_priority = F.array_position(
            F.lit(list(reversed(source_order))), F.col("source")
        )
        df = df.withColumn("_trust", source_priority)
        precedence = ("_trust", *precedence)
    merged_columns = []
    for field in fields:
        placeholder = (placeholders or {}).get(field)
        best_claim = F.max(claim(field, precedence, placeholder))
        merged_columns.append(claimed_value(best_claim, placeholder).alias(field))
    return df.filter(F.isnotnull(key)).groupBy(key).agg(*merged_columns)
