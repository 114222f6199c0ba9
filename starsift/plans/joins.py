"""Skew-resistant joins that prevent hot keys from overloading a single task."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.plans.scratch import materialize
from starsift.plans.sizing import estimated_bytes, fits_broadcast, task_count
from starsift.plans.top import top_n_rows

# A key with fewer rows than this is never worth treating as hot.
_HOT_KEY_MIN_ROWS = 100

# Limits on the number of hot keys, tried in order until their lookup rows fit the byte limit.
_HOT_KEY_LIMITS = (4096, 256, 16)
_HOT_KEY_MAX_BYTES = 64 * 1024 * 1024

# Target maximum size of the text in one shard of probes.
_SHARD_BYTES = 8 * 1024 * 1024


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialise a join input if its estimated size exceeds the broadcast threshold.

    An aggregate is often far smaller than estimated. Once its actual size is known it may qualify
    for a broadcast join, which avoids shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to ``lookup``, which has one row per key.

    A side that passes the size check is broadcast. Otherwise, only the ``lookup`` rows for the few
    thousand most frequent keys are broadcast, so hot rows are never shuffled. The rest use a plain
    shuffle join, whose remaining skew adaptive query execution (AQE) can split. If even the lookup
    rows for a few hot keys are too large to broadcast, the hot keys are salted instead.

    ``how`` is ``inner`` or ``left``; a left join requires non-null keys. ``frequency`` names a
    column of ``lookup`` holding each key's row count in ``df``, which avoids recounting.
    """
    keys = list(keys)
    if (
        how == "inner"
        and not frequency
        and not fits_broadcast(lookup)
        and fits_broadcast(df)
    ):
        return F.broadcast(df).join(lookup, keys)
    lookup = materialize_if_large(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), keys, how)

    if frequency:
        key_counts = lookup.select(*keys, F.col(frequency).alias("count"))
    else:
        key_counts = df.groupBy(keys).count()
    candidates = key_counts.filter(F.col("count") >= _HOT_KEY_MIN_ROWS)
    candidate_sets = []
    for limit in _HOT_KEY_LIMITS:
        candidates = materialize(top_n_rows(candidates, [F.desc("count")], limit))
        if candidates.isEmpty():
            break
        candidate_sets.append(candidates)
        hot_keys = F.broadcast(candidates.select(keys))
        hot_lookup = materialize(lookup.join(hot_keys, keys, "semi"))
        if estimated_bytes(hot_lookup) <= _HOT_KEY_MAX_BYTES:
            hot_df = df if how == "inner" else df.join(hot_keys, keys, "semi")
            cold_df = df.join(hot_keys, keys, "anti")
            return hot_df.join(F.broadcast(hot_lookup), keys, how).unionByName(
                cold_df.join(lookup, keys, how)
            )
    if candidate_sets:
        return _salted_join(df, lookup, keys, how, candidate_sets[0])
    return df.join(lookup, keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot_counts: DataFrame
) -> DataFrame:
    """Join with salting, dividing tasks among the ``hot_counts`` keys in proportion to ``count``."""
    fraction = F.col("count") / hot_counts.agg(F.sum("count")).first()[0]
    tasks_per_key = F.ceil(fraction * task_count(df.sparkSession))
    salt_counts = F.broadcast(hot_counts.select(*keys, tasks_per_key.alias("_salts")))
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(F.struct(*df.columns).cast("string"))
    salted = df.join(salt_counts, keys, "left").withColumn(
        "_salt", F.pmod(row_hash, num_salts)
    )
    replicated = replicate_for_salts(
        lookup.join(salt_counts, keys, "left"), keys[0], num_salts, "_salt"
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def replicate_for_salts(
    df: DataFrame, key: str, num_salts: Column, salt_col: str
) -> DataFrame:
    """Replicate each row once per ``salt_col`` value in ``[0, num_salts)`` for a salted join.

    Rows are exploded in two stages with a shuffle in between, so the task holding a heavily skewed
    ``key`` writes only about ``sqrt(num_salts)`` copies of each row.
    """
    stride = F.ceil(F.sqrt(num_salts))
    start_salt = F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1, stride))
    salt = F.explode(
        F.sequence(salt_col, F.least(F.col(salt_col) + stride, num_salts) - 1)
    )
    repartitioned = df.withColumn(salt_col, start_salt).repartition(
        task_count(df.sparkSession), key, salt_col
    )
    return repartitioned.withColumn(salt_col, salt)


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a one-row ``summary`` to every row, using a scalar subquery."""
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def scan_by_shard(
    probes: DataFrame,
    text_col: str,
    scan: Callable[[list[Row]], DataFrame],
    rows_per_shard: int,
) -> DataFrame:
    """Run a ``scan`` that needs its ``probes`` in driver memory, sharding them if necessary.

    ``text_col`` is the unique string column that accounts for most of their size. If their row
    count and byte size fit one shard, the probes are collected at once. Otherwise they are
    hash-partitioned into shards, which are collected and scanned sequentially.
    """
    num_rows, num_bytes = probes.agg(
        F.count("*"), F.sum(F.octet_length(text_col))
    ).first()
    num_shards = math.ceil(
        max(num_rows / rows_per_shard, (num_bytes or 0) / _SHARD_BYTES)
    )
    if num_shards <= 1:
        return scan(probes.collect())

    materialized = materialize(probes)
    shard_id = F.pmod(F.xxhash64(text_col), F.lit(num_shards))
    results = (
        materialize(scan(materialized.filter(shard_id == i).collect()))
        for i in range(num_shards)
    )
    return reduce(DataFrame.unionByName, results)
