"""Top-N selection and sampling that gather a bounded number of rows regardless of task count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.plans.sizing import TASK_BYTES, estimated_bytes, task_count

# Maximum number of candidate rows in the final merge of a top-N query.
MAX_CANDIDATES = 1_000_000


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies this limit before the shuffle too (a partial ``WindowGroupLimit``), so each input
    task shuffles at most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows in sort order. Input rows are expected to be distinct.

    Spark gathers ``n`` candidates from every task. If the total would exceed ``MAX_CANDIDATES``,
    the input is first repartitioned into fewer partitions.
    """
    max_partitions = max(1, MAX_CANDIDATES // max(1, n))
    default_partitions = task_count(df.sparkSession)
    if max(default_partitions, estimated_bytes(df) // TASK_BYTES) > max_partitions:
        df = df.repartition(
            min(default_partitions, max_partitions), F.xxhash64(*df.columns)
        )
    return df.orderBy(*order_by).limit(n)


def hash_sample(
    df: DataFrame, key: str, size: int, total: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` of ``total`` rows by taking the lowest hashes of a unique ``key``.

    Rows are first filtered to the low end of the hash range. It is expected to hold over twice the
    rows needed, which puts the probability of a shortfall below one in 10**40.
    """
    key_hash = F.xxhash64(key, F.lit(seed))
    fraction = (2 * size + 200) / max(1, total)
    if fraction < 1:
        df = df.filter(key_hash < int(fraction * 2**64) - 2**63)
    return df.orderBy(key_hash, key).limit(size)
