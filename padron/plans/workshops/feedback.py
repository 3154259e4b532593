"""Reports on enrolment form answers and survey responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import (
    normalize_text,
    normalize_text_or_default,
    is_not_blank,
)
from padron.functions.values import read_count, parse_key_value_pairs
from padron.operators.groups import with_share
from padron.operators.joins import skew_join
from padron.operators.reshape import computed_once
from padron.plans.people import NO_REGION, home_region, with_profile
from padron.plans.workshops.attendance import get_bookings
from padron.sinks.files import publish
from padron.sources.programme import ENCUESTAS, SOURCES, TALLERES
from padron.sources.tables import Tables
from padron.storage import materialize_all, resolve_output_folder

# Inclusive net promoter score (NPS) thresholds on the 0 to 10 recommendation scale.
PROMOTER_MIN_SCORE = 9
DETRACTOR_MAX_SCORE = 6


def form_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each answer per question in the current enrolment forms."""
    forms = Tables(spark, data_dir).current(TALLERES, "preguntas_respuestas")
    return answer_distribution(forms, "preguntas_respuestas")


def answer_distribution(
    forms: DataFrame, answers_column: str, pair_sep: str = ";", key_value_sep: str = ":"
) -> DataFrame:
    """Compute `n_answers`, `n_forms` and `share` for each normalized question and answer.

    Many forms have identical answers, so each distinct string is parsed once and weighted by count.
    """

    def normalize_pair(pair: Column) -> Column:
        return F.struct(
            *(
                normalize_text_or_default(pair[field]).alias(field)
                for field in ("question", "answer")
            )
        )

    pairs = F.sort_array(
        F.transform(
            parse_key_value_pairs(answers_column, pair_sep, key_value_sep),
            normalize_pair,
        )
    )
    is_first_in_form = ~F.col("pair").eqNullSafe(F.get("pairs", F.col("index") - 1))
    counts = (
        forms.groupBy(answers_column)
        .count()
        .select("count", pairs.alias("pairs"))
        .transform(computed_once, ["pairs"])
        .select("*", F.posexplode("pairs").alias("index", "pair"))
        .groupBy("pair.question", "pair.answer")
        .agg(
            F.sum("count").alias("n_answers"),
            F.sum(F.when(is_first_in_form, F.col("count"))).alias("n_forms"),
        )
    )
    return with_share(counts, ["question"], "n_answers")


def survey_integration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage survey responses and join them to known people and their enrolments.

    Writes `staged/encuestas`. A response's `link` is 'known', 'new' or 'anonymous'.
    """
    tables = Tables(spark, data_dir)
    responses = publish(
        tables.current(ENCUESTAS, *ENCUESTAS.columns, "loaded_at", "event_time"),
        resolve_output_folder(spark, output),
        f"staged/{ENCUESTAS.name}",
    )
    valid_answers = F.filter(
        "respuestas",
        lambda entry: is_not_blank(entry["pregunta"])
        & is_not_blank(entry["respuesta"]),
    )
    responses = responses.withColumn(
        "n_answers", F.array_size(valid_answers).cast("bigint")
    )
    emails = tables.rows(SOURCES, "email").dropna().distinct()
    known_people, bookings = materialize_all(
        with_profile(emails, tables, "region").select("email", home_region()),
        get_bookings(tables).withColumn("was_enrolled", F.lit(True)),
    )
    for lookup, join_keys in (
        (known_people, ["email"]),
        (bookings, ["email", "taller_entry_id"]),
    ):
        responses = skew_join(responses, lookup, join_keys, spread_by=["respuesta_id"])
    link = (
        F.when(F.isnull("email"), "anonymous")
        .when(F.isnull("region"), "new")
        .otherwise("known")
    )
    return responses.select(
        "respuesta_id",
        "email",
        "taller_entry_id",
        "event_time",
        link.alias("link"),
        "region",
        "was_enrolled",
        "n_answers",
    ).fillna({"region": NO_REGION, "was_enrolled": False, "n_answers": 0})


def survey_workshop_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each workshop by mean satisfaction (1 to 7) and net promoter score (-100 to 100)."""
    recommendation = F.col("recommendation")
    net_promoters = F.count_if(recommendation >= PROMOTER_MIN_SCORE) - F.count_if(
        recommendation <= DETRACTOR_MAX_SCORE
    )
    return (
        Tables(spark, data_dir)
        .rows(ENCUESTAS, "respuesta_id", "taller_entry_id", "respuestas")
        .filter("taller_entry_id IS NOT NULL")
        .select(
            "respuesta_id",
            "taller_entry_id",
            _last_rating("satisfaccion", 1, 7).alias("satisfaction"),
            _last_rating("recomendacion", 0, 10).alias("recommendation"),
        )
        .distinct()
        .groupBy("taller_entry_id")
        .agg(
            F.count("*").alias("responses"),
            F.count("satisfaction").alias("n_satisfaction"),
            F.count(recommendation).alias("n_recommendation"),
            F.avg("satisfaction").alias("mean_satisfaction"),
            F.try_divide(100 * net_promoters, F.count(recommendation)).alias(
                "net_promoter"
            ),
        )
    )


def _last_rating(question: str, min_rating: int, max_rating: int) -> Column:
    """Return a response's last in-range rating for `question`, or null if there is none."""
    entries = F.filter(
        "respuestas", lambda entry: normalize_text(entry["pregunta"]) == question
    )
    ratings = F.transform(entries, lambda entry: read_count(entry["respuesta"]))
    return F.try_element_at(
        F.filter(ratings, lambda n: n.between(min_rating, max_rating)), F.lit(-1)
    )
