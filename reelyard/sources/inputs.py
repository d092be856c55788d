"""Resolve input paths and read each input with its declared schema, regardless of file format."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    to_json,
)

from reelyard.functions.text import regexp_extract_or_null
from reelyard.operators.frames import materialize_with_metrics
from reelyard.operators.keyed import latest_per_key
from reelyard.operators.ordered import sum_before
from reelyard.schemas import INPUTS
from reelyard.sources.csv_files import conform_to_schema, read_csv, read_currency_rates
from reelyard.sources.deliveries import with_file_metadata
from reelyard.sources.json_files import read_json
from reelyard.sources.numbering import with_row_numbers
from reelyard.sources.paths import exists

# Either a directory containing the inputs by name, or a mapping from input name to path.
Inputs = str | Mapping[str, str]

# Optional callback that receives rejected JSON as (file_path, content) rows.
Quarantine = Callable[[DataFrame], object] | None

# Fallback format for each input when it is not provided as Parquet.
TEXT_FORMATS = {
    "movies": "csv",
    "links": "csv",
    "ratings": "csv",
    "currency_rates": "csv",
    "movie_metadata": "csv",
    "manual_metadata": "csv",
    "upcoming_movies": "csv",
    "metadata_files": "csv",
    "title_pages": "json",
    "like_widgets": "json",
    "crawl_records": "json",
    "crawl_feed": "json",
}

REQUIRED_COLUMNS = {
    "movies": ["movieid"],
    "links": ["movieid", "imdbid"],
    "ratings": ["movieid", "rating"],
    "movie_metadata": ["movie_title"],
    "manual_metadata": ["movie_title"],
    "upcoming_movies": ["movie_title"],
}


def resolve_input_path(spark: SparkSession, inputs: Inputs, name: str) -> str:
    """Return an input's path. In an input directory, NAME.parquet takes precedence over NAME.csv or NAME.json."""
    if isinstance(inputs, Mapping):
        return inputs[name].rstrip("/")
    candidates = [
        f"{inputs}/{name}.{suffix}" for suffix in ("parquet", TEXT_FORMATS[name])
    ]
    for path in candidates:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"Found neither {' nor '.join(candidates)}")


def read_inputs(
    spark: SparkSession, inputs: Inputs, *names: str, quarantine: Quarantine = None
) -> list[DataFrame]:
    return [read_input(spark, inputs, name, quarantine) for name in names]


def read_flat_files(spark: SparkSession, inputs: Inputs) -> dict[str, DataFrame]:
    """Read the raw string metadata for released and upcoming movies, keyed by input name."""
    return {
        name: read_input(spark, inputs, name)
        for name in ("movie_metadata", "upcoming_movies")
    }


def read_input(
    spark: SparkSession, inputs: Inputs, name: str, quarantine: Quarantine = None
) -> DataFrame:
    """Read one input: as Parquet if its path ends in .parquet, otherwise in its text format."""
    path = resolve_input_path(spark, inputs, name)
    schema = INPUTS[name]
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    match name:
        case "ratings":
            return conform_csv_input(read_csv(spark, path, line_breaks=False), name)
        case "movies" | "links":
            # Deduplicate: downstream jobs expect one row per movie, and hand-edited files may contain duplicates.
            return latest_per_key(
                conform_csv_input(read_csv(spark, path), name), ["movieid"], []
            )
        case "movie_metadata" | "manual_metadata" | "upcoming_movies":
            raw_df = read_csv(spark, path).withColumnRenamed("record_id", "line_no")
            conformed_df = conform_csv_input(raw_df, name)
            return (
                conformed_df
                if "line_no" in raw_df.columns
                else with_row_numbers(conformed_df.drop("line_no"), "line_no")
            )
        case "currency_rates":
            return read_currency_rates(spark, path)
        case "metadata_files":
            return with_file_metadata(spark.read.text(path, wholetext=True))
        case "crawl_feed":
            return with_row_numbers(spark.read.text(path), "line_no").toDF(
                *schema.names
            )
        case "crawl_records":
            parsed_df, metrics = materialize_with_metrics(
                read_json(spark, path, schema),
                last_id=F.max("record.record_id"),
                without_id=count("record") - count("record.record_id"),
            )
            records = _filter_valid_records(parsed_df, isnotnull("record"), quarantine)
            if metrics["without_id"]:
                records = _with_record_ids(records, metrics["last_id"] or 0)
            return records.drop("place")
        case _:
            has_id = isnotnull(col("record")[schema.names[0]])
            return _filter_valid_records(
                read_json(spark, path, schema), has_id, quarantine
            ).drop("place")


def _filter_valid_records(
    parsed_df: DataFrame, is_valid: Column, quarantine: Quarantine
) -> DataFrame:
    if quarantine:
        content = coalesce("unreadable", to_json("record")).alias("content")
        quarantine(parsed_df.filter(~is_valid).select("place.file_path", content))
    return parsed_df.filter(is_valid).select("place", "record.*")


def _with_record_ids(records: DataFrame, max_id: int) -> DataFrame:
    """Fill in missing record IDs sequentially in file order, starting at `max_id` + 1. Existing IDs are preserved."""
    numbered = sum_before(
        records.filter(isnull("record_id")), [], ["place"], earlier=lit(1)
    )
    numbered = numbered.withColumn("record_id", col("earlier") + max_id + 1).drop(
        "earlier"
    )
    return records.filter(isnotnull("record_id")).unionByName(numbered)


def conform_csv_input(
    raw_df: DataFrame, name: str, *extra_required_columns: str
) -> DataFrame:
    """Cast a raw CSV input to its declared schema. Ratings may have a `timestamp` in Unix seconds."""
    header = {column.lower() for column in raw_df.columns}
    if name == "ratings" and "timestamp" in header and "rated_at" not in header:
        epoch_seconds = regexp_extract_or_null("timestamp", r"\A([0-9]{1,11})\z").cast(
            "bigint"
        )
        raw_df = raw_df.withColumn("rated_at", timestamp_seconds(epoch_seconds))
    return conform_to_schema(
        raw_df, INPUTS[name], [*REQUIRED_COLUMNS[name], *extra_required_columns]
    )
