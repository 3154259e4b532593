"""Generators for small test tables with many key collisions, boundary values and malformed data.

All names, email addresses, chat messages and corrupted values are synthetic.
"""

import csv
import io
import unicodedata
from datetime import datetime, timedelta
from random import Random

from padron.sources import spec
from padron.sources.programme import SOURCES

NBSP = "\N{NO-BREAK SPACE}"

# Day and month boundaries, the jobs' default dates, and Chile's daylight saving time gap.
ANCHOR_TIMES = [
    datetime(2024, 2, 29),
    datetime(2024, 9, 8),
    datetime(2025, 1, 1),
    datetime(2025, 1, 8),
    datetime(2025, 3, 1),
    datetime(2025, 7, 1),
    datetime(2025, 11, 1),
    datetime(2025, 12, 1),
    datetime(2025, 12, 2),
    datetime(2026, 1, 1),
]
OFFSET_SECONDS = [
    -7200,
    -1800,
    -301,
    -300,
    -61,
    -60,
    -1,
    0,
    0,
    1,
    60,
    300,
    301,
    1800,
    1801,
    3600,
    5400,
]
LOAD_TIMES = [
    *ANCHOR_TIMES[1:6],
    datetime(2025, 9, 30, 23, 59, 59, 500000),
    datetime(2025, 10, 1),
    *ANCHOR_TIMES[7:],
]

MALFORMED_VALUES = {
    spec.TIME: [
        "31/02/2024",
        "2024",
        "2024-3-5",
        "5/3/24",
        "1899-12-31",
        "2100-01-01",
        "2024-03-05 24:00",
        "2024-03-05 9:60",
        "2024-03-05 10:00:00Z",
        "2024-03-05t10:00",
        "2024-03-05 10",
        "-- ",
        "٢٠٢٤-٠٣-٠٥",
    ],
    spec.ADDRESS: [
        "sin-correo",
        "a@b",
        "a@@b.cl",
        "a b@c.cl",
        "a@.cl",
        "a@b.",
        "@b.cl",
        "a@b.cl c",
    ],
}
VALUES_BY_TYPE = {
    spec.FLAG: [
        "Sí",
        "SI",
        "yes",
        "TRUE",
        "1",
        "No",
        "no",
        "false",
        "0",
        "NO",
        "quizás",
        "s í",
    ],
    spec.COUNT: [
        "0",
        "1",
        "2",
        "4",
        "5",
        "30",
        "31",
        "36",
        "007",
        "121",
        "999999999",
        "-1",
        "1.0",
    ],
    spec.AMOUNT: [
        *(
            "0",
            "2,5",
            "3,5",
            "0,05",
            "0,15",
            "450.000",
            "$ 1.234,5",
            "$500000",
            f"${NBSP} 12",
        ),
        *(
            "999.999.999.999.999,99",
            "1234567890123456",
            "450.5",
            "1,234",
            "-5",
            "12.34.567",
        ),
    ],
    spec.DATE: [
        "1992-02-29",
        "29/2/1992",
        "1990-01-01",
        "2/1/2008 0:00",
        "1/1/1900",
        "2026-01-02",
    ],
    spec.PHONE: [
        *(f"+56 9 0000 00{n:02}" for n in range(40)),
        "900000001",
        "12345",
        "000000000",
    ],
}
GIVEN_NAMES = ["Ana", "Anna", "Añá", "José", "Jose Luis", 'Elena "Eli"', "Al", "李"]
SURNAMES = [
    "Muñoz",
    "Munoz Soto",
    "Muños Soto",
    "Mnuoz Soto",
    "O'Higgins, Díaz",
    "Soto\\",
]
REGIONS = [
    "Valle Céntrico",
    "Río Añil",
    "Costa Brumosa",
    "Pampa",
    "sin_region",
    "\N{COMBINING TILDE}",
]
COMUNAS = ["Lago", "Lagos", "Mago", "Ñuño", "Lag🌻", "Çerro Alto", "A"]
WORKSHOPS = ["1", "1", "2", "3", "4", "10", "1.0", "x", "y", "z", "sin_dato"]
VALUES_BY_COLUMN = {
    "nombre": GIVEN_NAMES,
    "apellido": SURNAMES,
    "region": REGIONS,
    "comuna": [*COMUNAS, "Lag", "Pago", "Cerro Alto", "Lgao", "B", "Lag🌻🌻"],
    "genero": [
        "M",
        "h",
        "Mujer",
        "f",
        "No  Binario",
        "other",
        "no_especificado",
        "fem.",
    ],
    "taller_entry_id": WORKSHOPS,
    "formulario_status": ["Confirmada", "pendiente", "Cancelada", "Borrador"],
    "preguntas_respuestas": [
        "¿Cómo?: Radio; Hora: 19:00",
        "¿como? : radio;¿CÓMO?:Radio ;;",
        "sin respuesta; : huérfana; Etapa:",
        "\N{COMBINING TILDE}: a\nb; a:b:c",
    ],
    "transcript": [
        "Usuario: hola\nAsistente: Pasos:\n- uno\r\n- dos\nUsuario:\nUsuario:  ¿y?",
        "saludo\n Usuario: no abre\nAsistente:sí\rUsuario: tampoco\nusuario: ni esto\n",
        "sin etiquetas",
    ],
    "preguntas_usuario": [
        "¿Cómo postulo? | como  postulo|¿?",
        "|a ? b||¿A B?",
        "ahorro | Ahorró |",
    ],
}
OTHER_TEXT = [
    "redSocial",
    "Red social",
    "HTTPServer",
    "Duración (minutos)",
    "---",
    "a;b|c",
    "😀",
    "ﬀ",
]


def generate_edge_case_tables(seed: int, n_rows: int = 400) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {source.name: source_rows(rng, source, n_rows) for source in SOURCES}
    tables["calendario"] = [_random_session(rng) for _ in range(30)]
    tables["comunas"] = [
        {
            "comuna": comuna,
            "region": region,
            "hogares": rng.choice([None, 0, -1, 10, 10, 20]),
        }
        for comuna in COMUNAS
        for region in rng.choices(REGIONS[:5], k=rng.choice([1, 1, 2, 3]))
    ]
    responses = [
        _random_response(rng, response_id) for response_id in range(n_rows // 2)
    ]
    tables["encuestas"] = responses + rng.choices(responses, k=n_rows // 8)
    tables["match_reviews"] = [
        {
            "left_row_id": rng.randrange(n_rows + 20),
            "right_row_id": rng.randrange(n_rows + 20),
            "reviewed_at": rng.choice([None, *ANCHOR_TIMES]),
            "is_match": rng.choice([None, True, False]),
        }
        for _ in range(n_rows // 4)
    ]
    tables["export_files"] = export_files(rng, 40)
    return tables


def source_rows(rng: Random, source: spec.Source, n_rows: int) -> list[dict]:
    rows = [_random_row(rng, source) for _ in range(n_rows - n_rows // 8)]
    rows += rng.choices(rows[:20], k=n_rows // 8)
    row_ids = rng.sample(range(n_rows), n_rows)
    return [
        {**row, "row_id": row_id, "loaded_at": rng.choice(LOAD_TIMES)}
        for row_id, row in zip(row_ids, rows)
    ]


def export_files(rng: Random, n_files: int) -> list[dict]:
    files = []
    for file_id in range(n_files):
        source = rng.choice(SOURCES)
        content = _random_csv_file(rng, source)
        if file_id % 10 == 9:
            content = rng.choice(
                [b"", b"\xef\xbb\xbf", b"\r\n\n", content.split(b"\n")[0]]
            )
        files.append(
            {
                "file_id": file_id,
                "loaded_at": rng.choice(LOAD_TIMES),
                "source": "otra fuente" if file_id == 5 else source.name,
                "file_name": "export.csv",
                "content": content,
            }
        )
    return files


def _random_csv_file(rng: Random, source: spec.Source) -> bytes:
    columns = [
        (field.header, field.name) for field in source.fields if rng.random() > 0.05
    ]
    extra_columns = [
        ("Código, interno; a|b", "rol"),
        (" ", "rol"),
        ("email", "rol"),
        (columns[0][0], "rol"),
    ]
    columns += rng.sample(extra_columns, rng.choice([0, 0, 1, 4]))
    rng.shuffle(columns)
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        delimiter=rng.choice(",;|\t"),
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(line_ending * rng.choice([0, 0, 0, 2]))
    writer.writerow([header + rng.choice(["", "", " "]) for header, _ in columns])
    for _ in range(rng.randrange(1, 25)):
        values = _random_row(rng, source)
        fields = [values.get(name, 'dos\n\n"líneas",\n') for _, name in columns]
        writer.writerow(
            rng.choices([fields, fields[:-1], [*fields, ""], [" "]], [20, 1, 1, 1])[0]
        )
        buffer.write(line_ending * (rng.random() < 0.1))
    content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return content.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")


def _random_row(rng: Random, source: spec.Source) -> dict:
    event_time = _random_time(rng)
    person_id = rng.randrange(120)
    name = f"{rng.choice(GIVEN_NAMES)} {rng.choice(SURNAMES)}"
    emails = [f"p{person_id}@correo.example"] * 30 + [
        f"p{person_id + 1}@correo.example"
    ]
    candidates_by_column = {
        **VALUES_BY_COLUMN,
        "member_id": [str(person_id)] * 30 + [f"{person_id}.0", f"0{person_id}"],
        "formulario_entry_id": [str(rng.randrange(400))] * 5 + ["F", "f"],
        "conv_id": [f"cv-{rng.randrange(400)}"] * 5 + ["cv-0"],
        "nombre_zoom": [
            name,
            name,
            f"Tablet ({name})",
            f"{name} (a (b))",
            f"{name} ()",
            "Ana",
        ],
        "nombre_pantalla": [name],
        "email": [
            *emails,
            *["sala@sede.example"] * 15,
            'ñ,"x"@.a.example',
            *rng.sample(MALFORMED_VALUES[spec.ADDRESS], 4),
        ],
        "en_sala_espera": [*VALUES_BY_TYPE[spec.FLAG], *["No"] * 8],
    }
    row = {}
    for field in source.fields:
        if field.kind is spec.TIME:
            offset = timedelta(
                seconds=rng.choice([*OFFSET_SECONDS[5:], 86_400, 200_000])
            )
            formatted = _format_time(
                rng,
                event_time if field.name == source.main_time else event_time + offset,
            )
            candidates = [formatted] * 12 + [rng.choice(MALFORMED_VALUES[spec.TIME])]
        else:
            candidates = candidates_by_column.get(field.name) or VALUES_BY_TYPE.get(
                field.kind, OTHER_TEXT
            )
        row[field.name] = _add_noise(
            rng, rng.choice(candidates), recase=field.kind is not spec.TIME
        )
    return row


def _add_noise(rng: Random, text: str, recase: bool = True) -> str | None:
    draw = rng.random()
    if draw < 0.08:
        return rng.choice([None, None, "", f" \t{NBSP}"])
    if draw < 0.2:
        return (
            rng.choice([" ", NBSP, "\r\n"])
            + text.replace(" ", " \t")
            + rng.choice(" \n")
        )
    if draw < 0.3 and recase:
        return rng.choice(
            [text.upper(), text.lower(), unicodedata.normalize("NFD", text)]
        )
    return text


def _random_time(rng: Random) -> datetime:
    return rng.choice(ANCHOR_TIMES) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _format_time(rng: Random, time: datetime) -> str:
    date_string = rng.choice(
        [f"{time:%Y-%m-%d}", f"{time:%d/%m/%Y}", f"{time.day}/{time.month}/{time.year}"]
    )
    time_strings = [
        f"{time:%H:%M:%S}",
        f"{time.hour}:{time:%M}" if not time.second else f"{time:%H:%M:%S}",
    ]
    if time.time() == datetime.min.time() and rng.random() < 0.5:
        return date_string
    return date_string + rng.choice(" T") + rng.choice(time_strings)


def _random_session(rng: Random) -> dict:
    start = _random_time(rng) + timedelta(microseconds=rng.choice([0, 0, 0, 250_000]))
    end = start + timedelta(seconds=rng.choice([-60, 0, 0.5, 60, 3600, 7200, 100_000]))
    return {
        "taller_entry_id": _add_noise(rng, rng.choice(WORKSHOPS[:-2])),
        "starts_at": start,
        "ends_at": end if rng.random() < 0.95 else None,
    }


def _random_response(rng: Random, response_id: int) -> dict:
    answers = [
        {
            "pregunta": _add_noise(
                rng, rng.choice(["satisfaccion", "Recomendación", "tema"])
            ),
            "respuesta": _add_noise(
                rng, rng.choice(["0", "1", "6", "07", "8", "9", "10", "11", "Sí"])
            ),
        }
        for _ in range(rng.randrange(6))
    ]
    email = rng.choice(
        [f"p{rng.randrange(150)}@correo.example", "sala@sede.example", "a@b"]
    )
    return {
        "respuesta_id": response_id,
        "email": _add_noise(rng, email),
        "taller_entry_id": _add_noise(rng, rng.choice(WORKSHOPS)),
        "enviada_en": rng.choice([None, _random_time(rng)]),
        "respuestas": rng.choice([answers] * 8 + [None, [None, *answers]]),
    }
