"""Helpers for reading inputs as file streams and writing streams to warehouse tables.

These streams use no watermarks, because rows can arrive arbitrarily late and must never be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelyard.schemas import INPUTS
from reelyard.sources.csv_files import READ_OPTIONS, read_csv
from reelyard.sources.deliveries import with_file_metadata
from reelyard.sources.inputs import (
    TEXT_FORMATS,
    Inputs,
    conform_csv_input,
    resolve_input_path,
)
from reelyard.sources.tables import Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an `interval` (e.g. '1 minute'), the query processes the available files and stops."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_input_stream(
    spark: SparkSession, inputs: Inputs, name: str, config: Pace
) -> DataFrame:
    """Read an input's existing and future files as a streaming DataFrame with its declared schema.

    Except for deliveries, all CSV files must have the same header as the file present when the stream starts.
    """
    path = resolve_input_path(spark, inputs, name)
    folder, _, basename = path.rpartition("/")
    # Use a glob pattern so that the path can refer to either a single file or a folder.
    path_glob = f"{folder or '.'}/{{{basename}}}"

    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "100000d")
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)

    if path.endswith(".parquet"):
        return reader.schema(INPUTS[name]).parquet(path_glob)
    if name == "metadata_files":
        return with_file_metadata(reader.text(path_glob, wholetext=True))
    if TEXT_FORMATS[name] == "json":
        return reader.json(path_glob, INPUTS[name])

    multiline = name != "ratings"
    header_schema = read_csv(spark, path, multiline).schema
    raw_df = reader.options(**READ_OPTIONS, multiLine=multiline).csv(
        path_glob, header_schema
    )
    # Files can arrive out of order, so inputs that are deduplicated by line number must supply their own line_no.
    return (
        conform_csv_input(raw_df, name, "line_no")
        if "line_no" in INPUTS[name].names
        else conform_csv_input(raw_df, name)
    )


def run_stream(
    stream_df: DataFrame,
    checkpoint_name: str,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
    config: Pace,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its batch ID until the query terminates.

    The checkpoint is stored inside the table folder, so the two are always moved or dropped together. Spark may
    replay the last batch after a restart, so `process_batch` must be idempotent: it must either upsert or tag its
    merge with the batch ID.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/_progress/{checkpoint_name}"
    )
    query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
