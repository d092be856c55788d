"""Per-key deduplication and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values per key. Nulls sort lowest and the other columns break ties.

    Using an aggregate lets each task reduce a key to one row before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name not in (*key_columns, *order_by)
    ]
    latest_df = df.groupBy(*key_columns).agg(
        F.max(struct(*order_by, *other_columns)).alias("winner")
    )
    return latest_df.select(*key_columns, "winner.*").select(*df.columns)


def top_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based `rank` column.

    Spark optimises the filter into a window group limit on both sides of the shuffle, so each task shuffles
    at most `limit` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)
