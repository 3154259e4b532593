"""Audits of manually entered values: labels, genders, places and ages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import (
    clean,
    normalize_text,
    normalize_text_or_default,
    snake_case,
)
from padron.functions.times import age_in_years
from padron.functions.values import lookup_value
from padron.operators.joins import skew_join
from padron.operators.reshape import union_all
from padron.operators.similarity import find_nearest_texts
from padron.plans.people import build_profiles
from padron.sources.programme import (
    GENDER_BY_SPELLING,
    MINGA,
    REGISTRO,
    TALLERES,
    UNSPECIFIED,
)
from padron.sources.tables import Tables
from padron.storage import materialize

LABEL_COLUMNS = {
    REGISTRO: ["rol", "proveedor_registro", "situacion_habitacional"],
    TALLERES: ["taller_titulo"],
    MINGA: ["subsidio_recomendado"],
}


def snake_case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize category labels to snake_case codes and count the spellings mapped to each code."""
    tables = Tables(spark, data_dir)
    labels = union_all(
        tables.raw(source).unpivot([], columns, "column_name", "spelling")
        for source, columns in LABEL_COLUMNS.items()
    )
    return (
        labels.groupBy("column_name", "spelling")
        .count()
        .groupBy("column_name", snake_case("spelling").alias("code"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("spelling").alias("n_spellings"),
            F.min("spelling").alias("example"),
        )
    )


def gender_normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalized gender for each spelling and whether the spelling is in the lookup."""
    gender = lookup_value(F.col("spelling"), GENDER_BY_SPELLING)
    return (
        Tables(spark, data_dir)
        .raw(REGISTRO)
        .groupBy(F.coalesce(F.lower(clean("genero")), F.lit("")).alias("spelling"))
        .agg(F.count("*").alias("n_rows"))
        .select(
            "spelling",
            F.coalesce(gender, F.lit(UNSPECIFIED)).alias("genero"),
            gender.isNotNull().alias("in_lookup"),
            "n_rows",
        )
    )


def place_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each registration's district to the official list, within edit distance 1.

    The `outcome` is 'exact', 'near', 'ambiguous', 'unknown' or 'missing'. The reported region
    breaks ties between candidates; `region_conflict` is true if it contradicts the only candidate.
    """
    tables = Tables(spark, data_dir)
    place_keys = ["comuna", "region"]
    # Represent a missing region as an empty string, since null join keys never match.
    normalized_columns = {
        "comuna": normalize_text("comuna"),
        "region": normalize_text_or_default("region", ""),
    }
    registrations = materialize(
        tables.raw(REGISTRO)
        .withColumns(normalized_columns)
        .select("row_id", *place_keys)
    )
    official_places = tables.table("comunas").select(
        "comuna_id",
        normalize_text("comuna").alias("comuna"),
        normalize_text("region").alias("official_region"),
    )
    matches = _match_places(
        registrations.select(*place_keys).distinct(), official_places
    )
    unmatched_outcome = F.when(F.isnull("comuna"), "missing").otherwise("unknown")
    return skew_join(registrations, matches, place_keys).select(
        "row_id",
        F.coalesce("outcome", unmatched_outcome).alias("outcome"),
        "comuna_id",
        F.coalesce("region_conflict", F.lit(False)).alias("region_conflict"),
    )


def cross_source_age_check(
    spark: SparkSession, data_dir: str, tolerance: int = 2
) -> DataFrame:
    """Find chats whose reported age and registered birth date disagree by over `tolerance` years."""
    tables = Tables(spark, data_dir)
    chats = tables.activities(
        MINGA, "row_id", "email", "event_time", "edad_minga"
    ).dropna()
    return (
        skew_join(
            materialize(chats),
            build_profiles(tables, "fecha_nacimiento"),
            ["email"],
            "inner",
        )
        .select(
            "row_id",
            "email",
            F.col("edad_minga").alias("stated_age"),
            age_in_years("fecha_nacimiento", F.to_date("event_time")).alias(
                "registered_age"
            ),
        )
        .filter(F.abs(F.col("stated_age") - F.col("registered_age")) > tolerance)
    )


def _match_places(places: DataFrame, official_places: DataFrame) -> DataFrame:
    """Return the match result for each distinct (`comuna`, `region`) that has a candidate."""
    candidates = find_nearest_texts(
        places, official_places, [], "comuna", max_distance=1
    ).join(official_places.withColumnRenamed("comuna", "match"), "match")
    is_same_region = F.col("region") == F.col("official_region")
    matched_id = F.when(F.count("*") == 1, F.min("comuna_id")).when(
        F.count_if(is_same_region) == 1,
        F.min(F.when(is_same_region, F.col("comuna_id"))),
    )
    is_matched = F.isnotnull("comuna_id")
    outcome = (
        F.when(~is_matched, "ambiguous")
        .when(F.col("distance") == 0, "exact")
        .otherwise("near")
    )
    return (
        places.join(candidates, "comuna")
        .groupBy("comuna", "region", "distance")
        .agg(
            matched_id.alias("comuna_id"), F.count_if(is_same_region).alias("agreeing")
        )
        .select(
            "comuna",
            "region",
            "comuna_id",
            outcome.alias("outcome"),
            (is_matched & (F.col("region") != "") & (F.col("agreeing") == 0)).alias(
                "region_conflict"
            ),
        )
    )
