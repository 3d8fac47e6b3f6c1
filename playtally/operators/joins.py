"""Joins that handle data skew."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.session import fits_broadcast, get_shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01

# Split hot keys into salt buckets much smaller than a partition, because several will hash to the same partition.
PIECES_PER_PARTITION = 16


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    *,
    skewed_like: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with few rows per key.

    The dimension is broadcast if it fits the session's broadcast threshold. Otherwise hot keys are salted,
    and only their dimension rows are replicated across the salts. Hot keys are detected by sampling `facts`,
    or `skewed_like` if given, which is useful when the facts are expensive to compute.
    If that table is pre-aggregated, `weight` names its count column, which is summed instead of sampling.
    `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    # If each dimension partition fits in memory, a shuffle hash join avoids sorting the facts.
    use_hash_join = fits_broadcast(
        dimension, pieces=get_shuffle_partitions(facts.sparkSession)
    )
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(facts.schema[name].dataType) for name in key]
    )
    hot_keys = _find_hot_keys(
        facts if skewed_like is None else skewed_like, key_hash, weight
    )
    if hot_keys is not None:
        facts, dimension = _salt_hot_keys(facts, dimension, key_hash, hot_keys)
        key.append("_salt")
    return facts.join(
        dimension.hint("shuffle_hash") if use_hash_join else dimension, key, how
    ).drop("_salt")


def null_safe_anti_join(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing`, treating nulls as equal. Either side may have duplicate keys."""
    existing_keys = existing.select(
        *[F.col(name).alias(f"_stored_{name}") for name in key]
    ).distinct()
    return df.join(
        existing_keys,
        [F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in key],
        "left_anti",
    )


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, key_hash: Column, hot_keys: DataFrame
) -> tuple[DataFrame, ...]:
    """Add `_salt` to both sides. For hot keys, each fact gets one salt and dimension rows are replicated per salt."""
    num_salts = F.col("_salts")
    # The partition ID spreads identical rows across salts and, unlike a random salt, is stable across retries.
    row_hash = F.xxhash64(F.spark_partition_id(), F.struct(facts["*"]))
    fact_salt = F.when(num_salts.isNull(), 0).otherwise(F.pmod(row_hash, num_salts))
    dimension_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(num_salts - 1, F.lit(0)))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col("_hash"), "left")
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    return with_salt(facts, fact_salt), with_salt(dimension, dimension_salts)


def _find_hot_keys(
    facts: DataFrame, key_hash: Column, weight: str | None
) -> DataFrame | None:
    """Return the hash and salt count of each key that would fill over half a shuffle partition, or None if none do.

    The result is bounded by twice the partition count, regardless of data size. Sampling only affects
    how rows are distributed; every row is still joined.
    """
    spark = facts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    keys = facts.select(key_hash.alias("_hash"), F.expr(weight or "1").alias("rows"))
    counts = (
        (keys if weight else keys.sample(HOT_KEY_SAMPLE_FRACTION, seed=0))
        .rollup("_hash")
        .agg(F.sum("rows").alias("count"))
    )
    top_counts = dict(
        counts.orderBy(F.desc("count"), "_hash").limit(2 * num_partitions + 1).collect()
    )
    rows_per_partition = top_counts.pop(None, 0) / num_partitions
    salt_counts = {
        hash_value: math.ceil(PIECES_PER_PARTITION * row_count / rows_per_partition)
        for hash_value, row_count in top_counts.items()
        if row_count > rows_per_partition / 2
    }
    return (
        spark.createDataFrame(
            pa.table({"_hash": list(salt_counts), "_salts": list(salt_counts.values())})
        )
        if salt_counts
        else None
    )
