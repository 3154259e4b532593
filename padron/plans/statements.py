"""Builds the DuckDB SQL queries equivalent to each job's result."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CLEAN_SQL = r"nullif(trim(regexp_replace(#, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' '), '')"
_UNACCENT_SQL = r"translate(regexp_replace(lower(#), '[\x{300}-\x{36F}]', '', 'g'), 'áéíóúüñ', 'aeiouun')"

# SQL templates for MACRO[argument], with # as the argument placeholder. Unlike DuckDB macros, text
# expansion keeps each statement a single query. All but the first three expect cleaned text.
_MACROS = {
    "CLEAN": _CLEAN_SQL,
    "FOLD": _CLEAN_SQL.replace("#", _UNACCENT_SQL),
    "NAME_KEY": _CLEAN_SQL.replace(
        "#", f"regexp_replace({_UNACCENT_SQL}, '[^a-z]', ' ', 'g')"
    ),
    "ADDRESS": r"CASE WHEN regexp_full_match(#, '[^@ ]+@[^@ ]+\.[^@ ]+') THEN lower(#) END",
    "PHONE": r"nullif(regexp_extract(regexp_replace(#, '[^0-9]', '', 'g'), '.{9}$'), '')",
    "COUNT": r"CASE WHEN regexp_full_match(#, '[0-9]{1,9}') THEN try_cast(# AS INTEGER) END",
    "FLAG": """CASE WHEN lower(#) IN ('si', 'sí', 'yes', 'true', '1') THEN true
        WHEN lower(#) IN ('no', 'false', '0') THEN false END""",
    "GENDER": """CASE WHEN lower(#) IN ('m', 'masculino', 'male', 'hombre', 'h') THEN 'masculino'
        WHEN lower(#) IN ('f', 'femenino', 'female', 'mujer') THEN 'femenino'
        WHEN lower(#) IN ('otro', 'other', 'no binario') THEN 'otro' ELSE 'no_especificado' END""",
    "AMOUNT": r"""CASE WHEN regexp_full_match(#, '(\$ ?)?(\d{1,15}|\d{1,3}(\.\d{3}){1,4})(,\d\d?)?')
        THEN try_cast(replace(regexp_replace(#, '[$ .]', '', 'g'), ',', '.') AS DECIMAL(18, 2))
        END""",
    "TIME": r"""CASE WHEN regexp_full_match(#,
            '((19|20)\d\d-\d\d-\d\d|\d\d?/\d\d?/(19|20)\d\d)([ T]([01]?\d|2[0-3])(:[0-5]\d){1,2})?')
        THEN try_strptime(replace(#, 'T', ' '), [
            '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d',
            '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']) END""",
    "NEWEST": "first(# ORDER BY loaded_at DESC, row_id DESC) FILTER (# IS NOT NULL)",
    "SECONDS": "floor(epoch(#))::BIGINT",
}
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\[([^][]*)\]")
_VIEW_NAME_PATTERN = re.compile(r"^(\w+).* AS\b", re.MULTILINE)


def get_job_sql(job: Callable) -> str | None:
    """Return a job's equivalent DuckDB query on the loaded tables, or None without a SQL file."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return expand_query(sql_path.read_text("utf-8")) if sql_path.exists() else None


def expand_query(query: str) -> str:
    """Expand the macros in a query, prepending the shared views if it references any."""
    shared_views = Path(__file__).with_name("shared_views.sql").read_text("utf-8")
    referenced_views = set(_VIEW_NAME_PATTERN.findall(shared_views)) & set(
        re.findall(r"\w+", query)
    )
    sql = f"{shared_views}SELECT * FROM (\n{query})" if referenced_views else query
    return _MACRO_PATTERN.sub(
        lambda match: f"({_MACROS[match[1]].replace('#', match[2])})", sql
    )
