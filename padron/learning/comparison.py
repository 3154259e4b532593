"""Field-level comparison of registration pairs. All comparisons are symmetric."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.text import normalize_text, name_key
from padron.functions.values import nullify_placeholder_phone
from padron.operators.dedup import LOAD_ORDER
from padron.sources.programme import REGISTRO
from padron.sources.tables import Tables

COMPARISON_FIELDS = ("given_name", "surnames", "birth_date", "phone", "email", "comuna")


def get_personal_details(tables: Tables) -> DataFrame:
    """Return each registration's normalized comparison fields, load-order columns and member id."""
    columns = ("nombre", "apellido", "fecha_nacimiento", "phone", "email", "comuna")
    return tables.rows(REGISTRO, *LOAD_ORDER, "member_id", *columns).select(
        *LOAD_ORDER,
        "member_id",
        # Use only the first name, since middle names and nicknames are entered inconsistently.
        first_word(name_key("nombre")).alias("given_name"),
        name_key("apellido").alias("surnames"),
        F.col("fecha_nacimiento").alias("birth_date"),
        nullify_placeholder_phone("phone").alias("phone"),
        "email",
        normalize_text("comuna").alias("comuna"),
    )


def agreement_levels(left: Column, right: Column) -> dict[str, Column]:
    """Return the agreement level for each field of two structs, or null if either value is null."""

    def compare(field: str, **partial_matches: Column) -> Column:
        level = F.when(left[field] == right[field], "same")
        for name, condition in partial_matches.items():
            level = level.when(condition, name)
        return level.when(left[field] != right[field], "different")

    surnames = left["surnames"], right["surnames"]
    first_surname_matches = _is_fuzzy_match(*map(first_word, surnames))
    both_have_second_surname = surnames[0].contains(" ") & surnames[1].contains(" ")
    dates = left["birth_date"], right["birth_date"]
    n_matching_date_parts = sum(
        (part(dates[0]) == part(dates[1])).cast("int")
        for part in (F.year, F.month, F.dayofmonth)
    )
    return {
        "given_name": compare(
            "given_name", typo=_is_fuzzy_match(left["given_name"], right["given_name"])
        ),
        "surnames": compare(
            "surnames",
            typo=_is_fuzzy_match(*surnames),
            shortened=first_surname_matches & ~both_have_second_surname,
            first_only=first_surname_matches,
        ),
        "birth_date": compare("birth_date", typo=n_matching_date_parts == 2),
        "phone": compare("phone"),
        "email": compare("email"),
        "comuna": compare(
            "comuna", typo=_is_fuzzy_match(left["comuna"], right["comuna"])
        ),
    }


def first_word(text: Column | str) -> Column:
    """Return the text before the first space."""
    return F.substring_index(text, " ", 1)


def _is_fuzzy_match(left: Column, right: Column) -> Column:
    # Allow an edit distance of 2, the cost of transposing two letters.
    return F.levenshtein(left, right, 2) >= 0
