"""Skew-tolerant running totals, previous values and exact medians per key.

A window partitioned by key would sort all rows of a hot key in one task. Instead, rows are range-partitioned
evenly by (key, order) and the window runs within each partition. A key that spans partitions is then combined
with the aggregate carried over from its preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from reelyard.operators.frames import materialize


def sum_before(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], **columns: Column
) -> DataFrame:
    """Add a column per keyword argument with its sum over the key's preceding rows, or 0 for the first row."""
    return _prefix_scan(
        df,
        key_cols,
        order_cols,
        columns,
        total=F.sum,
        running=F.sum,
        combine=lambda local_sum, carryover: coalesce(local_sum, lit(0))
        + coalesce(carryover, lit(0)),
    )


def last_before(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], **columns: Column
) -> DataFrame:
    """Add a column per keyword argument with its last non-null value among the key's preceding rows."""
    return _prefix_scan(
        df,
        key_cols,
        order_cols,
        columns,
        total=lambda value: max_by(value, when(value.isNotNull(), struct(*order_cols))),
        running=lambda value: last(value, ignorenulls=True),
        combine=coalesce,
    )


def exact_median(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute each key's exact `median` from (key, value, count) rows, one per distinct non-null value."""
    # Prepend a row with minus half the total count, so that the running sum crosses zero at the middle values.
    offsets = counts.groupBy(*key_cols).agg((-F.sum("count") / 2).alias("count"))
    with_offsets = counts.select(*key_cols, "value", "count").unionByName(
        offsets, allowMissingColumns=True
    )
    cumulative = sum_before(with_offsets, key_cols, ["value"], before=F.col("count"))
    middle_values = cumulative.filter(
        (F.col("before") <= 0) & (F.col("before") + F.col("count") >= 0)
    )
    return middle_values.groupBy(*key_cols).agg(avg("value").alias("median"))


def _prefix_scan(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: dict[str, Column],
    total: Callable[[Column], Column],
    running: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both branches below the same partition assignment.
    partitioned = materialize(
        df.repartitionByRange(*key_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    join_key = struct("_range", *key_cols).alias("_piece")

    preceding_ranges = (
        Window.partitionBy(*key_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = partitioned.groupBy("_range", *key_cols).agg(
        *(total(column).alias(name) for name, column in columns.items())
    )
    carryover = range_totals.select(
        join_key,
        (count("*").over(preceding_ranges) > 0).alias("_continued"),
        struct(
            *(
                running(F.col(name)).over(preceding_ranges).alias(name)
                for name in columns
            )
        ).alias("_carried"),
    )
    # Only a range's first key can continue from an earlier range, so at most one row per partition is broadcast.
    broadcast_carryover = broadcast(carryover.filter("_continued").drop("_continued"))

    preceding_rows = (
        Window.partitionBy("_range", *key_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_scan = partitioned.select(
        "*",
        join_key,
        *(
            running(col).over(preceding_rows).alias(name)
            for name, col in columns.items()
        )
    )
    result_cols = [
        combine(F.col(name), F.col("_carried")[name]).alias(name) for name in columns
    ]
    return local_scan.join(broadcast_carryover, "_piece", "left").select(
        *df.columns, *result_cols
    )
