"""Ranking and order statistics that avoid single-partition sorts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltone.sources.scratch import materialize, create_small_dataframe

HISTOGRAM_BITS = 12


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so even a skewed group shuffles at
    most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_row_index(
    rows: DataFrame, order: Sequence[str], index_col: str = "position"
) -> DataFrame:
    """Add a consecutive 0-based row index, sorted by ``order``.

    Rows are range-partitioned and sorted, then each partition is offset by the row count of the
    preceding partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=0)
    offsets = create_small_dataframe(
        rows.sparkSession,
        "_range int, _shift bigint",
        [partition_id for partition_id, _, _ in partition_stats],
        [
            start - min_id
            for (_, _, min_id), start in zip(partition_stats, starts, strict=False)
        ],
    )
    row_index = (F.col("_serial") + F.col("_shift")).alias(index_col)
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *rows.columns, row_index
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], /, **amounts: Column
) -> DataFrame:
    """Add a cumulative sum of each amount, sorted by ``order`` and including the current row.

    Rows are range-partitioned by ``order``, which should have no ties. Each partition computes
    local cumulative sums and adds the totals of the preceding partitions.
    """
    partitioned = materialize(
        rows.withColumns(amounts)
        .repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            "_range",
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in amounts
            ),
        )
    )
    local_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(local_window) + F.coalesce(f"_before_{name}", F.lit(0))
        for name in amounts
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(totals)
        .drop(*offsets.columns)
    )


def exact_quantile(rows: DataFrame, column: str, quantile: Fraction) -> int | None:
    """Return the ``ceil(quantile * n)``-th smallest of an integer column's n values; None if n is 0.

    Each pass builds a fixed-size histogram and narrows the search to the bucket containing the
    target rank. Epoch seconds take at most three passes.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {quantile}")
    value = F.col(column)
    agg_exprs = (F.min(value), F.max(value), F.count(value))
    ((low, high, count),) = rows.agg(*agg_exprs).collect()
    rank = ceil(quantile * count)
    while low != high:
        bucket = F.shiftright(value, max(0, (high - low).bit_length() - HISTOGRAM_BITS))
        histogram = (
            rows.filter(value.between(low, high)).groupBy(bucket).agg(*agg_exprs)
        )
        for _, low, high, count in sorted(histogram.collect()):
            if rank <= count:
                break
            rank -= count
    return low
