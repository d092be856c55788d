"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelyard.llm.sieve import bloom_filter_join
from reelyard.operators.skew import fits_broadcast, estimate_total_bytes, shuffled_join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def attach(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized lookup table, broadcasting it if its measured size allows and salting hot keys otherwise."""
    if _is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    return shuffled_join(df, lookup, join_keys, how)


def join_to_texts(
    texts: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialized annotations to texts on `row_key`, using a broadcast or Bloom filter to limit text shuffling.

    Rows that share a `row_key` are duplicates that salting cannot separate, so hot key detection is skipped.
    """
    if _is_broadcastable(annotations):
        return texts.join(broadcast(annotations), "row_key", how)
    return bloom_filter_join(texts, annotations, "row_key", how)


def _is_broadcastable(lookup: DataFrame) -> bool:
    return fits_broadcast(estimate_total_bytes(lookup, *lookup.columns))


def row_key() -> Column:
    """Return a key that identifies a document across scans, even if its id is null or shared with another text."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("row_key")


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number strictly between 0 and 1 that is stable across runs and task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(2**52)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
