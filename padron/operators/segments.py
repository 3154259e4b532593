"""Declarative dashboard filters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.times import start_of_day


@dataclass(frozen=True)
class Segment:
    """Filter conditions keyed by column name and combined with AND. Nulls never match.

    Attributes:
        one_of: The allowed values of each column.
        flags: The required value of each boolean column.
        periods: The half-open date range [start, stop) of each time column; None means unbounded.
    """

    one_of: Mapping[str, Sequence] = field(default_factory=dict)
    flags: Mapping[str, bool] = field(default_factory=dict)
    periods: Mapping[str, tuple[date | None, date | None]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The columns referenced by the conditions."""
        return list(dict.fromkeys([*self.one_of, *self.flags, *self.periods]))


def filter_segment(df: DataFrame, segment: Segment) -> DataFrame:
    """Return the rows that satisfy all of the segment's conditions."""
    for name, values in segment.one_of.items():
        df = df.filter(F.col(name).isin(list(values)))
    for name, value in segment.flags.items():
        df = df.filter(F.col(name) == value)
    for name, (start, stop) in segment.periods.items():
        if start:
            df = df.filter(F.col(name) >= start_of_day(start))
        if stop:
            df = df.filter(F.col(name) < start_of_day(stop))
    return df
