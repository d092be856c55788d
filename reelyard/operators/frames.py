"""Shared DataFrame helpers for truncating lineage and reshaping data."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelyard.sources.paths import new_scratch_path, ensure_checkpoint_dir

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 2**20


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so it is computed once and survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed), observation.get


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet so the optimiser has accurate size statistics.

    A checkpoint retains its plan's size estimate. In an iterative self-join, that estimate is raised to a power
    on every iteration, until computing it takes longer than the job itself.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame to the default parallelism if it has fewer partitions than that."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )


def prepare_for_python_tasks(df: DataFrame) -> DataFrame:
    """Ensure Python tasks can use all cores, and set a small Arrow batch size unless the session already sets one.

    A default-sized batch of documents is tens of megabytes, and each task holds several copies off-heap.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return ensure_min_partitions(df)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and can be scanned without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_missing_keys(
    report: DataFrame,
    key_column: str,
    expected_keys: Iterable[str],
    zeros: Sequence[str],
) -> DataFrame:
    """Add missing keys to a report with at most one row per key, with 0 in the `zeros` columns and null elsewhere."""
    keys_df = literal_table(
        report.sparkSession, [(key,) for key in expected_keys], f"{key_column} string"
    )
    return keys_df.join(broadcast(report), key_column, "left").fillna(0, list(zeros))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetrize_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Emit each row twice, once with the two columns swapped. Unlike a union, this scans the input only once."""
    swapped = struct(col(right).alias(left), col(left).alias(right))
    return pairs.select(
        inline(array(struct(left, right), swapped)), *pairs.drop(left, right).columns
    )


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to Parquet scans."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]
