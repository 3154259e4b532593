"""Source definitions for the housing programme: export headers, column names and field types."""

from pyspark.sql import functions as F

from padron.functions.text import extract_original_name
from padron.sources.spec import (
    ADDRESS,
    AMOUNT,
    COUNT,
    DATE,
    FLAG,
    IDENTIFIER,
    PHONE,
    TIME,
    VERBATIM,
    Field,
    Source,
    pretyped_field_type,
    category,
)

UNSPECIFIED = "no_especificado"

# The four canonical gender values and their accepted spellings. Note that 'm' maps to 'masculino'.
GENDERS = {
    "masculino": ("m", "masculino", "male", "hombre", "h"),
    "femenino": ("f", "femenino", "female", "mujer"),
    "otro": ("otro", "other", "no binario"),
    UNSPECIFIED: (UNSPECIFIED, ""),
}
GENDER_BY_SPELLING = {
    spelling: gender for gender, spellings in GENDERS.items() for spelling in spellings
}
GENDER = category(GENDER_BY_SPELLING, UNSPECIFIED)

# Profile fields included in every master table.
PRIORITY_FIELDS = (
    "nombre",
    "apellido",
    "region",
    "comuna",
    "genero",
    "fecha_nacimiento",
)

# Missing-value placeholders: they never override a real value and are used when there is none.
PLACEHOLDERS = {"genero": UNSPECIFIED}

# Member accounts.
REGISTRO = Source(
    name="registro",
    file_name="registro_rcv.csv",
    fields=(
        Field("MEMBER_ID", "member_id"),
        Field("ROL", "rol"),
        Field("NOMBRE", "nombre"),
        Field("APELLIDO", "apellido"),
        Field("EMAIL", "email", ADDRESS),
        Field("FECHA_NACIMIENTO", "fecha_nacimiento", DATE),
        Field("WHATSAPP", "whatsapp", PHONE),
        Field("REGION", "region"),
        Field("COMUNA", "comuna"),
        Field("REGISTRO_COMPLETO", "registro_completo", FLAG),
        Field("ACEPTA_TERMINOS", "acepta_terminos", FLAG),
        Field("FECHA_CREACION", "fecha_creacion", TIME),
        Field("GENERO", "genero", GENDER),
        Field("CUANTAS_PERSONAS_VIVES", "cuantas_personas_viven", COUNT),
        Field("PERTENECES_COMITE_VIVIENDA", "pertenece_comite", FLAG),
        Field("SITUACION_HABITACIONAL", "situacion_habitacional"),
        Field("ESTADO", "estado_registro"),
        Field("CAMPOS_COMPLETOS", "campos_completos"),
        Field("FECHA", "fecha_paso2", TIME),
        Field("PASO 2 COMPLETO", "paso2_completo", FLAG),
        Field("PROVEEDOR REGISTRO", "proveedor_registro"),
    ),
    main_time="fecha_creacion",
    record_key="member_id",
    person_name=lambda: F.concat_ws(" ", "nombre", "apellido"),
    aliases={"item_id": "member_id", "phone": "whatsapp"},
)

# Workshop enrolment forms.
TALLERES = Source(
    name="talleres",
    file_name="talleres.csv",
    fields=(
        Field("TALLER_ENTRY_ID", "taller_entry_id"),
        Field("TALLER_TITLE", "taller_titulo"),
        Field("TALLER_URL", "taller_url"),
        Field("MEMBER_ID", "member_id"),
        Field("MEMBER_SCREEN_NAME", "nombre_pantalla"),
        Field("MEMBER_EMAIL", "email", ADDRESS),
        Field("MEMBER_URL", "member_url"),
        Field("FORMULARIO_ENTRY_ID", "formulario_entry_id"),
        Field("FORMULARIO_URL", "formulario_url"),
        Field("FORMULARIO_STATUS", "formulario_status"),
        Field("FORMULARIO_ENTRY_DATE", "fecha_inscripcion", TIME),
        Field("PREGUNTAS - RESPUESTAS", "preguntas_respuestas"),
    ),
    main_time="fecha_inscripcion",
    record_key="formulario_entry_id",
    person_name=lambda: F.col("nombre_pantalla"),
    aliases={"item_id": "taller_entry_id"},
)

# Chatbot conversations.
MINGA = Source(
    name="minga",
    file_name="historial_analizado.csv",
    fields=(
        Field("conv_id", "conv_id"),
        Field("date", "fecha_conversacion", TIME),
        Field("transcript", "transcript", VERBATIM),
        Field("num_msgs", "num_mensajes", COUNT),
        Field("email_usuario", "email", ADDRESS),
        Field("preguntas_usuario", "preguntas_usuario"),
        Field("resumen", "resumen"),
        Field("subsidio_recomendado", "subsidio_recomendado"),
        Field("rsh", "rsh"),
        Field("con_quien_postula", "con_quien_postula"),
        Field("edad", "edad_minga", COUNT),
        Field("tiene_propiedad", "tiene_propiedad", FLAG),
        Field("tiene_subsidio_habitacional", "tiene_subsidio", FLAG),
        Field("nacionalidad", "nacionalidad"),
        Field("ingresos", "ingresos", AMOUNT),
        Field("ahorro", "ahorro", AMOUNT),
    ),
    main_time="fecha_conversacion",
    record_key="conv_id",
    aliases={"item_id": "conv_id", "messages": "num_mensajes"},
)

# Online meeting attendance intervals.
ZOOM = Source(
    name="zoom",
    file_name="zoom_asistencia.csv",
    fields=(
        Field("Nombre (nombre original)", "nombre_zoom"),
        Field("Correo electrónico", "email", ADDRESS),
        Field("Hora de entrada", "hora_entrada", TIME),
        Field("Hora de salida", "hora_salida", TIME),
        Field("Duración (minutos)", "duracion_minutos", COUNT),
        Field("Invitado", "es_invitado", FLAG),
        Field(
            "Respuesta al descargo de responsabilidad relativa a la grabación",
            "acepta_grabacion",
            FLAG,
        ),
        Field("En sala de espera", "en_sala_espera", FLAG),
    ),
    main_time="hora_entrada",
    waiting_flag="en_sala_espera",
    person_name=lambda: extract_original_name("nombre_zoom"),
    aliases={"minutes": "duracion_minutos"},
)

# Survey responses. They arrive already typed and do not add to the set of known people.
ENCUESTAS = Source(
    name="encuestas",
    fields=(
        Field("respuesta_id", "respuesta_id", pretyped_field_type("bigint")),
        Field("email", "email", ADDRESS),
        Field("taller_entry_id", "taller_entry_id"),
        Field("enviada_en", "enviada_en", pretyped_field_type("timestamp_ntz")),
        Field(
            "respuestas",
            "respuestas",
            pretyped_field_type("array<struct<pregunta:string,respuesta:string>>"),
        ),
    ),
    main_time="enviada_en",
    record_key="respuesta_id",
    row_id="respuesta_id",
)

# The same responses in the survey tool's CSV export format: one row per answer.
SURVEY_ANSWERS = Source(
    name="encuestas",
    file_name="encuestas.csv",
    fields=(
        Field("respuesta_id", "respuesta_id", IDENTIFIER),
        Field("email", "email", ADDRESS),
        Field("taller_entry_id", "taller_entry_id"),
        Field("enviada_en", "enviada_en", TIME),
        Field("posicion", "posicion", COUNT),
        Field("pregunta", "pregunta"),
        Field("respuesta", "respuesta"),
    ),
    main_time="enviada_en",
)

SOURCES = (REGISTRO, TALLERES, MINGA, ZOOM)
