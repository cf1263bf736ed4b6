"""Scalable row numbering, running totals and pagination.

A plain window function would send an entire group, or the entire table, to one task. Instead, rows
are range-partitioned on the sort order, each partition is processed independently, and only
subtotals are exchanged. The partitioned data is checkpointed because range boundaries are sampled
and must stay fixed between the two passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.functions.columns import column, quote_identifier
from tablecraft.operators.joins import null_safe_join
from tablecraft.workspace import checkpoint

SLICE, PLACE = "_slice", "_place"

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
ROW_OFFSET_MASK = 2**33 - 1

Order = Sequence[Column | str]


def get_top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``; each task emits at most ``n`` rows."""
    return df.orderBy(*order_by).limit(n)


def page(df: DataFrame, order_by: Order, offset: int, limit: int) -> DataFrame:
    """Return ``limit`` rows from ``offset``; pagination is stable if ``order_by`` has no ties."""
    return df.orderBy(*order_by).offset(offset).limit(limit)


def add_row_numbers(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers by ``order_by``, which should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = F.monotonically_increasing_id().bitwiseAND(ROW_OFFSET_MASK)
    partitioned = checkpoint(
        sorted_df.withColumns({SLICE: F.spark_partition_id(), PLACE: row_offset})
    )
    preceding_partitions = range(partitioned.rdd.getNumPartitions() - 1)
    sizes = (
        dict(partitioned.groupBy(SLICE).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in preceding_partitions), initial=start
    )
    partition_offset = F.get(F.lit(np.fromiter(offsets, np.int64)), F.col(SLICE))
    return partitioned.withColumn(output_col, partition_offset + F.col(PLACE)).drop(
        SLICE, PLACE
    )


def add_row_numbers_by_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers per group by ``order_by``; scales to groups of any size."""
    running_counts = add_running_totals(
        df.withColumn("_one", F.lit(1)), group_by, order_by, ["_one"]
    )
    numbered = running_counts.withColumn(output_col, F.col("_one_before") + start)
    return numbered.drop("_one", "_one_before", "_one_total")


def add_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, weights: Sequence[str]
) -> DataFrame:
    """Add each group's exclusive running sum ``<weight>_before`` and total ``<weight>_total``."""
    group_keys = [quote_identifier(name) for name in group_by]
    range_partitioned = df.repartitionByRange(*group_keys, *order_by)
    partitioned = checkpoint(
        range_partitioned.withColumn(SLICE, F.spark_partition_id())
    )
    sums = _window_sums(weights, [SLICE, *group_keys], order_by)
    n_partitions = partitioned.rdd.getNumPartitions()
    if n_partitions <= 1:
        return partitioned.withColumns(sums).drop(SLICE)

    # Repartition by ID, since the window's hash partitioning would put several ranges in one task.
    local_sums = partitioned.repartitionById(n_partitions, F.col(SLICE)).withColumns(
        sums
    )
    # Only groups that span a partition boundary need offsets: at most two rows per partition.
    with_offsets = null_safe_join(
        local_sums,
        F.broadcast(_compute_partition_offsets(partitioned, group_by, weights)),
        [SLICE, *group_by],
        "left",
    )
    return with_offsets.withColumns(
        {
            name: column(name) + F.coalesce(F.col("_carry")[name], F.lit(0))
            for name in sums
        }
    ).drop(SLICE, "_carry")


def _window_sums(
    weights: Sequence[str], partition_by: Sequence[str], order_by: Order
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{weight}_{suffix}": F.coalesce(F.sum(column(weight)).over(frame), F.lit(0))
        for weight in weights
        for suffix, frame in frames.items()
    }


def _compute_partition_offsets(
    partitioned: DataFrame, group_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """For groups that span partitions, compute each partition's offsets from the others' sums."""
    group_keys = [quote_identifier(name) for name in group_by]
    subtotals = partitioned.groupBy(SLICE, *group_keys).agg(
        *[
            F.coalesce(F.sum(column(weight)), F.lit(0)).alias(weight)
            for weight in weights
        ]
    )
    n_partitions = F.count("*").over(Window.partitionBy(*group_keys))
    running_totals = subtotals.withColumns(
        {**_window_sums(weights, group_keys, [SLICE]), "_parts": n_partitions}
    )
    preceding_sums = [column(f"{weight}_before") for weight in weights]
    other_partition_sums = [
        (column(f"{weight}_total") - column(weight)).alias(f"{weight}_total")
        for weight in weights
    ]
    return running_totals.filter(F.col("_parts") > 1).select(
        SLICE,
        *group_keys,
        F.struct(*preceding_sums, *other_partition_sums).alias("_carry"),
    )
