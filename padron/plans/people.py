"""Person-level views shared by reports. Here a person is a distinct email address."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.text import normalize_text_or_default
from padron.operators.dedup import merge_fields
from padron.sources.programme import (
    MINGA,
    PLACEHOLDERS,
    REGISTRO,
    SOURCES,
    TALLERES,
    ZOOM,
)
from padron.sources.spec import Source
from padron.sources.tables import Tables
from padron.sources.warehouse import Warehouse

NO_REGION = "sin_region"
NO_COMUNA = "sin_comuna"

# Participation flag for each source. Waiting-room rows don't count as participation.
PARTICIPATION = {
    REGISTRO: "registered",
    TALLERES: "enrolled",
    MINGA: "chatted",
    ZOOM: "attended",
}


def build_profiles(tables: Tables | Warehouse, *fields: str) -> DataFrame:
    """Return the latest non-missing registration value of each field per `email`."""
    if isinstance(tables, Warehouse):
        return tables.people(*fields)
    rows = tables.rows(REGISTRO, "email", "loaded_at", "row_id", *fields)
    return merge_fields(rows, "email", fields, placeholders=PLACEHOLDERS)


def with_profile(
    per_person: DataFrame, tables: Tables | Warehouse, *fields: str
) -> DataFrame:
    """Join profile fields onto a DataFrame already aggregated to a few rows per `email`."""
    defaults = {name: value for name, value in PLACEHOLDERS.items() if name in fields}
    joined = per_person.join(build_profiles(tables, *fields), "email", "left")
    return joined.fillna(defaults) if defaults else joined


def people(tables: Tables, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Return one row per distinct `email` in `sources`, with a participation flag per source."""
    participation_flags = (
        F.bool_or((F.col("source") == source.name) & ~F.col("waiting")).alias(
            PARTICIPATION[source]
        )
        for source in sources
    )
    rows = tables.rows(sources, "source", "email", "waiting")
    return rows.filter("email IS NOT NULL").groupBy("email").agg(*participation_flags)


def home_region() -> Column:
    """Return the profile's `region` as a normalized report label."""
    return normalize_text_or_default("region", NO_REGION).alias("region")


def home_comuna() -> Column:
    """Return the profile's `comuna` as a normalized report label."""
    return normalize_text_or_default("comuna", NO_COMUNA).alias("comuna")
