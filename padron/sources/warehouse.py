"""The warehouse layer: stored, typed tables that reports read without parsing or deduplicating."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.times import is_in_date_range, month_label
from padron.operators.dedup import LOAD_ORDER
from padron.operators.reshape import union_all
from padron.operators.staging import staged_columns
from padron.sinks.releases import Release
from padron.sources.spec import Source
from padron.sources.tables import Tables

NO_DATE = "sin_fecha"


def build_warehouse_rows(
    tables: Tables, source: Source, *extra_columns: str
) -> DataFrame:
    """Return a source's current typed rows with the `month` partition column."""
    month = F.coalesce(month_label(source.main_time), F.lit(NO_DATE))
    return tables.current(
        source, *LOAD_ORDER, *source.columns, *extra_columns
    ).withColumn("month", month)


class Warehouse:
    """A release with `people` and each source's `build_warehouse_rows`, partitioned by month."""

    def __init__(self, release: Release):
        self.spark = release.spark
        self.release = release

    def activities(
        self, sources: Sequence[Source], *columns: str, during: tuple[date, date]
    ) -> DataFrame:
        """Like `Tables.activities`, but prunes month partitions outside `during`."""
        month_range = f"{during[0]:%Y-%m}", f"{during[1] - timedelta(days=1):%Y-%m}"

        def read_activities(source: Source) -> DataFrame:
            rows = (
                self.release.table(source.name)
                .withColumn("event_time", F.col(source.main_time))
                .filter(
                    F.col("month").between(*month_range)
                    & is_in_date_range(F.col("event_time"), *during)
                )
            )
            return staged_columns(rows, source, [*columns, "waiting"]).filter(
                "NOT waiting"
            )

        return union_all(map(read_activities, sources)).select(*columns)

    def people(self, *columns: str) -> DataFrame:
        """Return the requested columns per `email`: profile fields or the `first_activity` time."""
        return self.release.table("people").select("email", *columns)
