"""Assign row numbers in file order, for jobs in which later rows override earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelyard.operators.frames import materialize, alias_columns
from reelyard.operators.ordered import sum_before
from reelyard.operators.skew import lookup_join

OFFSET_BYTES = 32


def with_row_numbers(file_scan: DataFrame, column_name: str) -> DataFrame:
    """Prepend a 1-based row number column, ordered by file path and then by position within the file.

    Rows are numbered within each file split and then offset. Only the per-split counts are sorted, never the rows.
    """
    split_key = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed = materialize(
        file_scan.select(
            "*", *alias_columns(_split=split_key, _row=monotonically_increasing_id())
        )
    )

    split_stats = materialize(
        indexed.groupBy("_split").agg(
            *alias_columns(rows=count("*"), first_row=F.min("_row"))
        )
    )
    offsets = sum_before(split_stats, [], ["_split"], before=col("rows")).select(
        *alias_columns(
            _split=xxhash64("_split"), _offset=col("before") - col("first_row") + 1
        )
    )
    hashed = indexed.withColumn("_split", xxhash64("_split"))
    joined = lookup_join(
        hashed, offsets, ["_split"], split_stats.count() * OFFSET_BYTES
    )
    return joined.select(
        (col("_row") + col("_offset")).alias(column_name), *file_scan.columns
    )
