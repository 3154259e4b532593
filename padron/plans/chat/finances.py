"""Reports on self-reported income and savings from chatbot conversations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import normalize_text_or_default
from padron.functions.times import period_start
from padron.operators.joins import skew_join
from padron.operators.metrics import Median, aggregate_metrics
from padron.operators.reshape import format_report
from padron.plans.people import NO_REGION, home_region, build_profiles, with_profile
from padron.sources.programme import MINGA
from padron.sources.tables import Tables
from padron.storage import materialize

AMOUNTS = ["ingresos", "ahorro"]

# A KLL sketch of this size has a rank error of about 0.1%, and is exact for fewer values than this.
_SKETCH_SIZE = 4096


def conversation_metrics(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = ("subsidy",)
) -> DataFrame:
    """Aggregate chatbot usage and user finances by `dimensions` (default: recommended subsidy)."""
    columns = ["subsidio_recomendado", "email", "num_mensajes", *AMOUNTS]
    columns += [name for name in dimensions if name not in ("subsidy", *columns)]
    chats = Tables(spark, data_dir).current(MINGA, *columns)
    metrics = {
        "conversations": F.count("*"),
        "users": F.count_distinct("email"),
        "messages": F.coalesce(F.sum("num_mensajes"), F.lit(0)),
        "mean_messages": F.avg("num_mensajes"),
        "median_income": Median("ingresos"),
        "median_savings": Median("ahorro"),
    }
    labelled_chats = chats.withColumn(
        "subsidy", normalize_text_or_default("subsidio_recomendado")
    )
    return aggregate_metrics(labelled_chats, dimensions, metrics)


def formatted_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported income and savings by month and home region, in Chilean number format."""
    tables = Tables(spark, data_dir)
    person_totals = (
        tables.activities(MINGA, "email", "event_time", *AMOUNTS)
        .groupBy("email", period_start("event_time", "month").alias("month"))
        .agg(
            F.count("*").alias("conversations"),
            *(F.sum(name).alias(name) for name in AMOUNTS)
        )
    )
    income, savings = (
        F.coalesce(F.sum(name), F.lit(0)).cast("decimal(36,2)") for name in AMOUNTS
    )
    region_totals = (
        with_profile(person_totals, tables, "region")
        .groupBy("month", home_region())
        .agg(
            F.sum("conversations").alias("conversations"),
            income.alias("income"),
            savings.alias("savings"),
            (savings - income).alias("balance"),
        )
    )
    return format_report(
        region_totals, {"conversations": 0, "income": 1, "savings": 0, "balance": 2}
    )


def approx_income_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate income and savings percentiles per home region, without interpolation."""
    tables = Tables(spark, data_dir)
    chats = materialize(tables.current(MINGA, "row_id", "email", *AMOUNTS))
    regions = build_profiles(tables, "region").select("email", home_region())
    # Build the sketch on integer cents, since a double can't represent every amount exactly.
    sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * 100).cast("bigint"), _SKETCH_SIZE
    )
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([p / 100 for p in percentiles])
    )
    return (
        skew_join(chats, regions, ["email"])
        .fillna({"region": NO_REGION})
        .unpivot("region", AMOUNTS, "measure", "amount")
        .dropna()
        .groupBy("region", "measure")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), quantile_cents).alias("cents"),
        )
        .select(
            "region",
            "measure",
            F.explode("cents").alias("percentile", "cents"),
            "n_values",
        )
        .withColumn(
            "amount", (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
        )
        .drop("cents")
    )
