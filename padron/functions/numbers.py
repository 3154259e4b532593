"""Number formatting and table checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_chilean_number(number: Column | str, decimals: int = 0) -> Column:
    """Format a number in Chilean notation: 1234567.89 to one decimal is '1.234.567,9'.

    The exact value is rounded once, half to even. Negative `decimals` are treated as 0, nulls are
    preserved, and non-finite values are formatted as 'nan', 'inf' and '-inf'.
    """
    formatted = F.translate(F.format_number(number, max(decimals, 0)), ",.N", ".,n")
    return F.replace(formatted, F.lit("∞"), F.lit("inf"))


def table_checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of `columns` that is independent of row order."""
    # xxhash64 skips nulls, so hash the null indicators as well to capture their positions.
    hashes = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20)")
    return F.concat_ws(":", F.count("*"), F.sum(hashes))
