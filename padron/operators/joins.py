"""Joins that handle skewed keys by salting or broadcasting."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.session import get_size_setting_bytes
from padron.storage import materialize

# A key is salted once it exceeds one bucket: 1/200 of the rows, clamped to these bounds.
_SALT_BUCKETS_PER_TABLE = 200
_MIN_BUCKET_ROWS = 1_000
_MAX_BUCKET_ROWS = 2_000_000
# Up to this many hot keys are inlined in the query plan. Beyond that, a lookup table is joined.
_MOST_LISTED_KEYS = 1_000
# Key counts are estimated from a 1-in-N sample, which still has about 20 rows of the smallest bucket.
_SAMPLING_FACTOR = 50

BROADCAST_BYTES = 16 * 1024 * 1024


def skew_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Equi-join with salting, distributing each hot key of `df`, including null, over many tasks.

    Adaptive query execution can't split a skewed partition when the other side comes directly from
    an aggregation, as most lookups do. So key frequencies in `df` are estimated first; hot keys are
    salted by the `spread_by` columns, and only their matching rows in `other` are replicated. Unless
    it is small enough for one task, `df` is read twice, so materialize it if it is expensive.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Repeating rows of the right side would change a {how} join")
    with_salt_count = _make_salt_counter(df, F.xxhash64(*on))
    if not with_salt_count:
        return df.join(other, list(on), how)
    salt = F.pmod(F.xxhash64(*spread_by), F.col("_pieces")).cast("int")
    salted = with_salt_count(df).withColumn("_salt", salt).drop("_pieces")
    # Equal join keys only hash to the same value if their types match.
    other = other.withColumns(
        {name: F.col(name).cast(df.schema[name].dataType) for name in on}
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    replicated = with_salt_count(other).withColumn("_salt", salts).drop("_pieces")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def dimension_join(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = ("row_id",),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a dimension table, broadcasting it if small enough and using `skew_join` otherwise."""
    if measured_bytes(dimension) <= broadcast_bytes:
        return df.join(F.broadcast(dimension), list(on), how)
    return skew_join(df, dimension, on, how, spread_by)


def measured_bytes(df: DataFrame) -> int:
    """Measure the size of `df` as JSON, to decide whether it can be broadcast."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the broadcast threshold. Runs no job."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= get_size_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def _make_salt_counter(
    df: DataFrame, key_hash: Column
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a transform adding each key's salt count as `_pieces`, or None if no key is hot."""
    if is_broadcastable(df):
        return None
    # Hashes are never null, so the rollup's null row is the total, and it sorts first.
    key_counts = (
        df.select(key_hash.alias("_key"))
        .sample(1 / _SAMPLING_FACTOR, seed=0)
        .rollup("_key")
        .agg((F.count("*") * _SAMPLING_FACTOR).alias("count"))
        .filter(F.col("count") > _MIN_BUCKET_ROWS)
    )
    top_counts = dict(
        key_counts.orderBy(F.desc("count"), "_key")
        .limit(_MOST_LISTED_KEYS + 2)
        .collect()
    )
    bucket_size = min(
        max(top_counts.pop(None, 0) // _SALT_BUCKETS_PER_TABLE, _MIN_BUCKET_ROWS),
        _MAX_BUCKET_ROWS,
    )
    entries = [
        f"{hot_key}L, {math.ceil(n / bucket_size)}"
        for hot_key, n in top_counts.items()
        if n > bucket_size
    ]
    if not entries:
        return None
    if len(entries) <= _MOST_LISTED_KEYS:
        inline_salt_count = F.try_element_at(
            F.expr(f"map({', '.join(entries)})"), key_hash
        )
        return lambda side: side.withColumn(
            "_pieces", F.coalesce(inline_salt_count, F.lit(1))
        )
    salt_count = F.ceil(F.col("count") / bucket_size).cast("int").alias("_pieces")
    hot_keys = materialize(
        key_counts.dropna().select("_key", salt_count).filter("_pieces > 1")
    )
    # If the hot keys are too large to broadcast, AQE can split a skewed join to a materialized table.
    hot_keys = (
        F.broadcast(hot_keys)
        if measured_bytes(hot_keys) <= BROADCAST_BYTES
        else hot_keys
    )
    return lambda side: (
        side.withColumn("_key", key_hash)
        .join(hot_keys, "_key", "left")
        .drop("_key")
        .fillna(1, "_pieces")
    )
