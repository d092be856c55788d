"""Shared helpers for sketch-based approximate aggregations."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, spark_partition_id

# 2^14 registers give a standard error of 0.8%.
REGISTER_BITS = 14

MERGE_GROUPS = 512


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate values into a mergeable HyperLogLog sketch (at most 16 KB) for approximate distinct counts."""
    return hll_sketch_agg(values, REGISTER_BITS)


def merge_group() -> Column:
    """Return a grouping key for a two-stage merge, so no single task merges every sketch from a large scan."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
