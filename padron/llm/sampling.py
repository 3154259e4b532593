"""Deterministic, bounded-size sampling for model fitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLING_RESOLUTION = 2**52


def draw(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom value in [0, 1)."""
    return (
        F.pmod(F.xxhash64(*columns), F.lit(_SAMPLING_RESOLUTION)) / _SAMPLING_RESOLUTION
    )


def bounded_sample(
    df: DataFrame, max_rows: int, key_columns: Sequence[str]
) -> DataFrame:
    """Return up to `max_rows` rows, keeping those with the lowest `draw` over `key_columns`.

    Each task prefilters by a hash threshold, so few rows reach the final top-k selection.
    """
    row_count = df.count()
    if row_count <= max_rows:
        return df
    return (
        df.filter(draw(*key_columns) < (1.1 * max_rows + 100) / row_count)
        .orderBy(draw(*key_columns))
        .limit(max_rows)
    )
