"""Naive Python reference implementations of the CSV jobs, used to verify the Spark results."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime

from padron.sources.programme import GENDER_BY_SPELLING, SOURCES, UNSPECIFIED

SOURCES_BY_NAME = {source.name: source for source in SOURCES}


def clean(text):
    return re.sub("[ \t\r\n\xa0]+", " ", text or "").strip(" ") or None


def normalize_email(text):
    return (
        text.lower() if text and re.fullmatch(r"[^@ ]+@[^@ ]+\.[^@ ]+", text) else None
    )


def time(text):
    pattern = r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})(?:[ T](\d\d?:\d\d(?::\d\d)?))?"
    if not (match := re.fullmatch(pattern, text or "", re.ASCII)):
        return None
    date_parts = match[1].split("-") if "-" in match[1] else match[1].split("/")[::-1]
    try:
        parsed = datetime(*map(int, date_parts + (match[2] or "0").split(":")))
    except ValueError:
        return None
    return parsed if 1900 <= parsed.year <= 2099 else None


def snake_case(text):
    words = re.findall("[A-Za-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", text))
    return "_".join(word.lower() for word in words)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def components(groups):
    """Map each node to its connected component, given groups of connected nodes."""
    component_by_node = {}
    for group in groups:
        merged = frozenset(group).union(
            *(component_by_node.get(node, ()) for node in group)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def parse_csv(content):
    """Parse CSV bytes and return the encoding, delimiter, headers and records."""
    try:
        encoding, text = "utf-8-sig", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    header_line = next(
        (line for line in re.split("\r?\n", text) if line.strip("\r")), None
    )
    if header_line is None:
        return encoding, None, None, []
    delimiter = max(",;|\t", key="".join(header_line.split('"')[::2]).count)
    headers, *rows = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    )
    return encoding, delimiter, list(map(clean, headers)), rows


def detect_dialects(files):
    for file in files:
        encoding, delimiter, headers, _ = parse_csv(file["content"])
        has_bom = file["content"].startswith(b"\xef\xbb\xbf")
        yield file["file_id"], encoding, has_bom, delimiter, len(headers or [])


def header_drift(files):
    counts = Counter()
    for file in files:
        headers = parse_csv(file["content"])[2]
        if headers and file["source"] in SOURCES_BY_NAME:
            declared = {
                field.header: field.name
                for field in SOURCES_BY_NAME[file["source"]].fields
            }
            for header in {*headers, *declared} - {None}:
                declared_status = "mapped" if header in headers else "missing"
                status = declared_status if header in declared else "unknown"
                counts[
                    file["source"],
                    header,
                    status,
                    declared.get(header, snake_case(header)),
                ] += 1
    return [(*key, count) for key, count in counts.items()]


def records(files):
    """Yield (file, values by column name) for each record, or (file, None) if it is malformed."""
    for file in files:
        if source := SOURCES_BY_NAME.get(file["source"]):
            _, _, headers, rows = parse_csv(file["content"])
            for row in rows:
                cells = dict(zip(reversed(headers), reversed(row)))
                values = {
                    field.name: clean(cells.get(field.header))
                    for field in source.fields
                }
                yield file, values if len(row) == len(headers) else None


def extract_records(files):
    for file, values in records(files):
        yield file["file_id"], file["source"], values is None, values and list(
            values.values()
        )


def group_records_by_person(files):
    """Group records by resolved person id. Each record also includes its file's columns."""
    rows = [{**file, **values} for file, values in records(files) if values]
    member_ids_by_email = defaultdict(set)
    for row in rows:
        member_ids_by_email[normalize_email(row["email"])] |= {row.get("member_id")} - {
            None
        }

    def get_identity_keys(row):
        email = normalize_email(row["email"])
        member_id = row.get("member_id")
        candidate_keys = [
            email and len(member_ids_by_email[email]) <= 5 and f"email:{email}",
            member_id and f"member:{member_id}",
        ]
        return [key for key in candidate_keys if key]

    component_by_key = components(map(get_identity_keys, rows))
    rows_by_person = defaultdict(list)
    for row in filter(get_identity_keys, rows):
        rows_by_person[min(component_by_key[get_identity_keys(row)[0]])].append(row)
    return rows_by_person


def batch_master(files):
    def parse_gender(text):
        value = GENDER_BY_SPELLING.get((text or "").lower())
        return None if value == UNSPECIFIED else value

    def is_waiting(row):
        return (row.get("en_sala_espera") or "").lower() in (
            "si",
            "sí",
            "yes",
            "true",
            "1",
        )

    def get_latest_value(rows, field, parse=lambda text: text):
        versions = [(row["loaded_at"], parse(row.get(field))) for row in rows]
        return max(
            (version for version in versions if version[1]), default=(None, None)
        )[1]

    for person_id, rows in group_records_by_person(files).items():
        birth_date = get_latest_value(rows, "fecha_nacimiento", time)
        yield (
            person_id,
            *(
                get_latest_value(rows, field)
                for field in ("nombre", "apellido", "region", "comuna")
            ),
            get_latest_value(rows, "genero", parse_gender) or UNSPECIFIED,
            birth_date and birth_date.date(),
            *(
                len({row.get(key) for row in rows} - {None})
                for key in ("formulario_entry_id", "conv_id")
            ),
            len(
                {time(row.get("hora_entrada")) for row in rows if not is_waiting(row)}
                - {None}
            ),
        )


def refreshed_master(files):
    for person_id, rows in group_records_by_person(files).items():
        event_times = {
            time(row[SOURCES_BY_NAME[row["source"]].main_time]) for row in rows
        } - {None}
        n_files, n_sources = (
            len({row[name] for row in rows}) for name in ("file_id", "source")
        )
        first_seen = min(event_times, default=None)
        last_seen = max(event_times, default=None)
        yield person_id, len(rows), n_files, n_sources, first_seen, last_seen
