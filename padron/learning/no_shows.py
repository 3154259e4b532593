"""Workshop no-show prediction, used to prioritize reminders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.text import normalize_text
from padron.functions.times import start_of_day
from padron.functions.values import parse_key_value_pairs
from padron.learning.classifier import (
    area_under_roc,
    train_and_score,
    report_quality_metrics,
    threshold_features,
    categorical_feature,
)
from padron.operators.intervals import overlap_seconds
from padron.operators.joins import dimension_join, skew_join
from padron.plans.dates import TRAINING_END
from padron.plans.workshops.attendance import connections
from padron.plans.workshops.enrolment import get_first_sessions
from padron.sinks.files import publish
from padron.sources.programme import TALLERES, ZOOM
from padron.sources.tables import Tables
from padron.storage import materialize, materialize_all, resolve_output_folder

_WORKSHOP_KEY = "taller_entry_id"
_LEAD_DAY_THRESHOLDS = (0, 3, 6, 9, 12, 16, 21, 28, 42)
_HISTORY_DAY_THRESHOLDS = (1, 2, 3, 5, 8, 13, 21, 34)


def learned_no_show_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = TRAINING_END,
) -> DataFrame:
    """Predict the no-show probability (`risk`) of each enrolment in a scheduled workshop.

    Features come from the enrolment form, the schedule and the person's history as of two days
    before the first session. Workshops starting before `train_before` form the training set and
    the rest form the test set. Writes `model`, `scores` and `quality` to `no_show_risk/`.
    """
    tables = Tables(spark, data_dir)
    output_dir = f"{resolve_output_folder(spark, output)}/no_show_risk"
    columns = ("member_id", "formulario_status", "preguntas_respuestas", "event_time")
    enrolments = materialize(
        tables.current(TALLERES, "row_id", "email", _WORKSHOP_KEY, *columns).filter(
            "email IS NOT NULL"
        )
    )
    scheduled = dimension_join(
        enrolments, get_first_sessions(tables), [_WORKSHOP_KEY], "inner"
    ).withColumn("day", F.to_date("first_start") - 2)
    connections_df = connections(tables, keep_copies=True).filter("email IS NOT NULL")
    zoom_events = tables.activities(ZOOM, "email", "event_time", keep_copies=True)
    history, attendance = materialize_all(
        _compute_attendance_history(scheduled, enrolments, zoom_events),
        overlap_seconds(connections_df, ["email"], tables.sessions(), [_WORKSHOP_KEY]),
    )
    enriched = skew_join(
        skew_join(scheduled, history, ["email", "day"]),
        attendance,
        ["email", _WORKSHOP_KEY],
    )
    split = F.when(
        F.col("first_start") < start_of_day(train_before), "train"
    ).otherwise("test")
    examples = enriched.select(
        "row_id",
        split.alias("split"),
        F.isnull("seconds").cast("int").alias("target"),
        _build_features().alias("traits"),
        _answer_features().alias("answers"),
    )
    feature_cols = ("traits", "answers")
    scored = train_and_score(
        materialize(examples), f"{output_dir}/model", feature_cols
    ).select(
        "row_id",
        "split",
        (F.col("target") == 1).alias("no_show"),
        F.col("chances")[1].alias("risk"),
    )
    scores = publish(scored, output_dir, "scores")
    report_quality_metrics(
        area_under_roc(scores.filter("split = 'test'"), "no_show", "risk"), output_dir
    )
    return scores


def _compute_attendance_history(
    cutoffs: DataFrame, enrolments: DataFrame, zoom_events: DataFrame
) -> DataFrame:
    """Count cumulative enrolment and attendance days for each (`email`, `day`) in `cutoffs`."""
    day = F.to_date("event_time").alias("day")
    # The window runs after aggregation, so each person has at most one row per calendar day.
    cumulative_window = Window.partitionBy("email").orderBy("day")
    kinds = ("asked", "enrolled", "attended")
    return (
        cutoffs.select("email", "day", F.lit("asked").alias("kind"))
        .union(enrolments.select("email", day, F.lit("enrolled")))
        .union(zoom_events.select("email", day, F.lit("attended")))
        .dropna()
        .groupBy("email", "day")
        .agg(*(F.bool_or(F.col("kind") == kind).alias(kind) for kind in kinds))
        .withColumns(
            {
                f"days_{kind}": F.count_if(kind).over(cumulative_window)
                for kind in kinds[1:]
            }
        )
        .filter("asked")
        .drop(*kinds)
    )


def _answer_features() -> Column:
    return F.transform(
        parse_key_value_pairs(normalize_text("preguntas_respuestas")),
        lambda pair: F.concat_ws("=", pair["question"], pair["answer"]),
    )


def _build_features() -> Column:
    return F.concat(
        categorical_feature("status", normalize_text("formulario_status")),
        categorical_feature("guest", F.isnull("member_id")),
        categorical_feature("weekday", F.weekday(F.to_date("first_start"))),
        threshold_features(
            "lead_days", F.datediff("first_start", "event_time"), _LEAD_DAY_THRESHOLDS
        ),
        threshold_features(
            "days_enrolled", F.col("days_enrolled"), _HISTORY_DAY_THRESHOLDS
        ),
        threshold_features(
            "days_attended", F.col("days_attended"), _HISTORY_DAY_THRESHOLDS
        ),
    )
