"""Distributed ranking and ordering without sorting a whole table or group in one task.

Rows are range-partitioned by the sort key. Each range is sorted independently, and only one
aggregate per range is combined across ranges.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import array_literal
from starsift.plans.scratch import checkpoint
from starsift.plans.sizing import task_count

RANGE_COLUMN = "_range"

_SAMPLES_PER_RANGE = 100


def with_offset(
    df: DataFrame, order_by: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Add ``offset``, the number of preceding rows in sort order, and ``total``, the row count.

    If ``weight`` is given, that column is summed instead of counting rows. ``order_by`` must define
    a total order with no ties.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    # Range boundaries are sampled, so checkpoint to ensure that retried tasks see the same ones.
    checkpointed = checkpoint(
        partitioned.withColumns(
            {RANGE_COLUMN: F.spark_partition_id(), "_row_no": row_index}
        )
    )

    row_weight = F.lit(1)
    local_offset = F.col("_row_no")
    if weight:
        row_weight = F.col(weight)
        local_offset = (
            F.sum(row_weight).over(Window.partitionBy(RANGE_COLUMN).orderBy("_row_no"))
            - row_weight
        )
    sizes = dict(checkpointed.groupBy(RANGE_COLUMN).agg(F.sum(row_weight)).collect())
    ordered_sizes = [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    *range_offsets, total = accumulate(ordered_sizes, initial=0)
    return checkpointed.select(
        *df.columns,
        (
            array_literal(range_offsets, "long")[F.col(RANGE_COLUMN)] + local_offset
        ).alias("offset"),
        F.lit(total).cast("long").alias("total"),
    )


def _quantile_boundaries(df: DataFrame, value: Column, num_ranges: int) -> list[float]:
    """Estimate ascending quantile boundaries. Their accuracy affects balance, not correctness."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(1, df.count()))
    sample = (
        df.select(value.cast("double")).sample(fraction, seed=0).toArrow()[0].to_numpy()
    )
    sorted_sample = np.sort(sample) if len(sample) else np.zeros(1)
    return sorted_sample[
        np.arange(1, num_ranges) * len(sorted_sample) // num_ranges
    ].tolist()


def build_range_bucketizer(df: DataFrame, column: str) -> Bucketizer:
    """Build a ``Bucketizer`` that adds ``RANGE_COLUMN``, the quantile bucket of ``column``."""
    boundaries = _quantile_boundaries(
        df, F.col(column), max(2, task_count(df.sparkSession))
    )
    splits = [-math.inf, *sorted(set(boundaries)), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol=RANGE_COLUMN)


def split_by_range(df: DataFrame, value: Column, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` into ascending ranges of similar size by a numeric, non-null ``value``."""
    bounds = pairwise(
        [-math.inf, *_quantile_boundaries(df, value, num_ranges), math.inf]
    )
    return [df.filter((value > low) & (value <= high)) for low, high in bounds]


def split_into_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    bucketizer: Bucketizer,
    entry: Column,
    block_size: int,
) -> DataFrame:
    """Sort each group by the input column of ``bucketizer`` and split it into numbered blocks.

    Returns ``group_cols``, ``block_no`` (0-based), ``total`` (group row count) and ``entries``, the
    sorted values of ``entry``. The input column must be unique within a group, and ``entry`` must
    sort in the same order. ``df`` is read twice: to count each range, and to assign rows to blocks.
    """
    df = bucketizer.transform(df).withColumn(
        RANGE_COLUMN, F.col(RANGE_COLUMN).cast("int")
    )
    keys = [*group_cols, RANGE_COLUMN]
    running_window = Window.partitionBy(*group_cols).orderBy(RANGE_COLUMN)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_offsets = (
        df.groupBy(keys)
        .count()
        .select(
            *keys,
            (F.sum("count").over(running_window) - F.col("count")).alias("start"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(bucketizer.getInputCol())
    )
    # Neither side has a size bound, and a sort-merge join reuses the window's shuffle and sort.
    return (
        df.withColumn("place", row_number)
        .join(range_offsets.hint("merge"), keys)
        .withColumn(
            "block_no", F.floor((F.col("start") + F.col("place") - 1) / block_size)
        )
        .groupBy(*group_cols, "block_no", "total")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )


def forward_fill(
    df: DataFrame, group_col: str, order_col: str, column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value in the group, if any.

    ``order_col`` must be numeric and unique within a group.
    """
    df = build_range_bucketizer(df, order_col).transform(df)
    keys = [group_col, RANGE_COLUMN]
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_values = (
        df.groupBy(keys)
        .agg(
            F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order_col))).alias(
                "_last"
            )
        )
        .select(
            *keys,
            F.last("_last", ignorenulls=True)
            .over(preceding_window)
            .alias("_inherited"),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = F.coalesce(
        F.last(column, ignorenulls=True).over(running_window), "_inherited"
    )
    return (
        df.join(previous_values, keys)
        .withColumn(column, filled)
        .drop(RANGE_COLUMN, "_inherited")
    )
