"""Transcript parsing, frequent questions and enrolment attribution for chatbot conversations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import clean, normalize_text
from padron.functions.times import period_start, interval_to_seconds
from padron.operators.groups import top_k
from padron.operators.running import as_of_join
from padron.sources.programme import MINGA, TALLERES
from padron.sources.tables import Tables
from padron.storage import materialize

# Speaker labels. A line starting with a label followed by a colon begins a new message.
USER = "Usuario"
ASSISTANT = "Asistente"


def transcript_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each current transcript into numbered messages, with continuation lines joined."""
    return (
        Tables(spark, data_dir)
        .current(MINGA, "row_id", "transcript")
        .select(
            "row_id", F.posexplode(split_transcript("transcript")).alias("turn", "text")
        )
        .filter("turn > 0")
        .select(
            "row_id",
            "turn",
            F.lower(F.substring_index("text", ":", 1)).alias("speaker"),
            F.substr("text", F.instr("text", ":") + 1).alias("message"),
        )
        .withColumn("message", clean("message"))
    )


def split_transcript(transcript: Column | str) -> Column:
    """Split a transcript into its preamble (index 0), then each message with its speaker label."""
    return F.split(F.concat(F.lit("\n"), transcript), f"\n(?=(?:{USER}|{ASSISTANT}):)")


def frequent_user_questions(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the top `k` questions per month, ignoring case, accents and question marks."""
    questions = F.split(
        normalize_text(F.regexp_replace("preguntas_usuario", "[¿?]", "")), r" ?\| ?"
    )
    counts = (
        Tables(spark, data_dir)
        .activities(MINGA, "email", "event_time", "preguntas_usuario")
        .withColumn("question", F.explode(F.array_distinct(questions)))
        .filter("question != ''")
        .groupBy(period_start("event_time", "month").alias("month"), "question")
        .agg(
            F.count("*").alias("conversations"),
            F.count_distinct("email").alias("users"),
        )
    )
    return top_k(
        counts, [F.desc("conversations"), "question"], k, per=["month"]
    ).select("month", "position", "question", "conversations", "users")


def chat_to_enrolment_attribution(
    spark: SparkSession, data_dir: str, within_days: int = 7
) -> DataFrame:
    """Attribute each enrolment to the person's latest chat in the lookback window, if any."""
    tables = Tables(spark, data_dir)
    columns = ("email", "event_time", "row_id")
    enrolments = materialize(
        tables.activities(TALLERES, *columns).filter("email IS NOT NULL")
    )
    chats = tables.activities(MINGA, *columns, "subsidio_recomendado")
    chat = F.col("chat")
    return as_of_join(
        enrolments, chats, ["email"], "event_time", "chat", timedelta(days=within_days)
    ).select(
        "row_id",
        chat["row_id"].alias("chat_row_id"),
        interval_to_seconds(F.col("event_time") - chat["event_time"]).alias(
            "seconds_before"
        ),
        normalize_text(chat["subsidio_recomendado"]).alias("subsidy"),
    )
