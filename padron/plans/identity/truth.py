"""Truth discovery: resolve priority fields using the reliability of each sign-up channel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.text import NO_DATA, normalize_text, normalize_text_or_default
from padron.operators.dedup import LOAD_ORDER, claim
from padron.operators.identity import MAX_ACCOUNTS_PER_KEY
from padron.operators.joins import skew_join
from padron.operators.truth import learn_reliability, resolve_claims
from padron.sinks.files import publish
from padron.sources.programme import PLACEHOLDERS, PRIORITY_FIELDS, REGISTRO
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder

_ITEM_KEYS = ["email", "field"]


def field_truth_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None, iterations: int = 20
) -> DataFrame:
    """Resolve each person's priority fields using the estimated reliability of sign-up channels.

    Channels that tend to agree with the others get more weight, regardless of how recent a
    conflicting row is. Writes the estimates to `channel_reliability`.
    """
    claims = materialize(get_channel_claims(Tables(spark, data_dir)))
    estimates = learn_reliability(claims, _ITEM_KEYS, iterations, fixed=[NO_DATA])
    reliability = publish(
        estimates, resolve_output_folder(spark, output), "channel_reliability"
    )
    return resolve_claims(claims, reliability, _ITEM_KEYS, "recency")


def get_channel_claims(tables: Tables) -> DataFrame:
    """Return the latest `value` per `channel`, `email` and `field`.

    Emails shared by more than `MAX_ACCOUNTS_PER_KEY` accounts are excluded.
    """
    excluded_emails = (
        tables.rows(REGISTRO, "email", "member_id")
        .groupBy("email")
        .agg(F.count_distinct("member_id").alias("accounts"))
        .filter(F.col("accounts") > MAX_ACCOUNTS_PER_KEY)
    )
    latest_claims = materialize(
        tables.rows(
            REGISTRO, "email", "proveedor_registro", *LOAD_ORDER, *PRIORITY_FIELDS
        )
        .filter("email IS NOT NULL")
        .withColumns({name: _normalize_field(name) for name in PRIORITY_FIELDS})
        .groupBy(
            "email", normalize_text_or_default("proveedor_registro").alias("channel")
        )
        .agg(
            *(
                F.max(claim(n, placeholder=PLACEHOLDERS.get(n))).alias(n)
                for n in PRIORITY_FIELDS
            )
        )
    )
    return (
        skew_join(latest_claims, excluded_emails, ["email"], "left_anti", ["channel"])
        .unpivot(["email", "channel"], list(PRIORITY_FIELDS), "field", "claim")
        .filter("claim IS NOT NULL")
        .withColumn("recency", F.col("claim").dropFields("value"))
        .select(*_ITEM_KEYS, "channel", "claim.value", "recency")
    )


def _normalize_field(field: str) -> Column:
    return normalize_text(F.col(field).cast("string"))
