"""Jobs that load, update and export the flat metadata."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, to_json, when

from reelyard.metadata import profiling
from reelyard.metadata.cleaning import UPCOMING_DEFAULTS, clean, has_title
from reelyard.operators.frames import materialize, alias_columns, union_all
from reelyard.schemas import METADATA
from reelyard.session import run_concurrently
from reelyard.sources.deliveries import split_deliveries
from reelyard.sources.inputs import Inputs, read_input
from reelyard.sources.versions import Version
from reelyard.sources.warehouse import Warehouse, as_rejects, with_lineage


def load_metadata(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Clean and store the flat metadata, deduplicated by title. Lines without a title are quarantined."""
    warehouse = Warehouse(spark, target)
    store_metadata(warehouse, read_input(spark, inputs, "movie_metadata"))
    return warehouse.metadata.read()


def load_upcoming(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Clean and store the upcoming movies, deduplicated by title. Lines without a title are quarantined."""
    warehouse = Warehouse(spark, target)
    lines = read_input(spark, inputs, "upcoming_movies")
    warehouse.rejected_upcoming.overwrite(untitled_line_rejects(lines))
    warehouse.upcoming.overwrite(clean(lines, UPCOMING_DEFAULTS))
    return warehouse.upcoming.read()


def parse_metadata_files(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Parse each delivered CSV using its own header, and quarantine malformed records with their file and position."""
    records = parse_deliveries(read_input(spark, inputs, "metadata_files"))
    Warehouse(spark, target).rejected_deliveries.merge(
        _build_delivery_rejects(records.filter(~col("well_formed")))
    )
    return records.select("file_id", "record_no", "well_formed", *METADATA.names)


def upsert_metadata(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Upsert delivered CSV files into the metadata table by title and return each row with its merge action.

    A missing table is first initialized from the flat file. Merges are idempotent and order-independent.
    Titles absent from these deliveries are marked 'kept'; all others have the `file_id` of the retained record.
    """
    warehouse = Warehouse(spark, target)
    _, records = run_concurrently(
        spark,
        [
            partial(ensure_metadata, warehouse, inputs),
            lambda: parse_deliveries(read_input(spark, inputs, "metadata_files")),
        ],
    )
    merge_version = merge_deliveries(warehouse, records)

    existing = warehouse.metadata.read(before=merge_version).select(
        "movie_title", lit(True).alias("stored")
    )
    incoming = (
        clean(records.select("movie_title"))
        .distinct()
        .withColumn("delivered", lit(True))
    )
    action = (
        when(isnull("delivered"), "kept")
        .when(isnull("stored"), "inserted")
        .otherwise("updated")
    )
    joined = (
        warehouse.traced_metadata()
        .join(existing, "movie_title", "left")
        .join(incoming, "movie_title", "left")
    )
    return joined.select(
        *METADATA.names,
        *alias_columns(action=action, file_id=when(col("delivered"), col("file_id")))
    )


def ascii_fold_metadata(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Export the flat metadata as ASCII-only CSV and return the cells changed by transliteration."""
    lines = read_input(spark, inputs, "movie_metadata")
    Warehouse(spark, target).ascii_metadata.overwrite(
        profiling.transliterate_cells(lines)
    )
    return profiling.find_non_ascii_cells(lines)


def store_metadata(
    warehouse: Warehouse, lines: DataFrame, *flat_records: DataFrame
) -> None:
    """Overwrite the metadata table with the flat file's lines and any flattened records, which must have lineage."""
    record_rejects = [
        _untitled_rejects(records, source="movie_imdb_link", source_id="source_id")
        for records in flat_records
    ]
    warehouse.rejected_metadata.overwrite(
        union_all(untitled_line_rejects(lines), *record_rejects)
    )
    warehouse.metadata.overwrite(
        union_all(*map(clean, [with_lineage(lines, position="line_no"), *flat_records]))
    )


def ensure_metadata(warehouse: Warehouse, inputs: Inputs) -> None:
    if not warehouse.metadata.exists():
        store_metadata(warehouse, read_input(warehouse.spark, inputs, "movie_metadata"))


def untitled_line_rejects(lines: DataFrame) -> DataFrame:
    return _untitled_rejects(lines, position="line_no")


def _untitled_rejects(rows: DataFrame, **place: str) -> DataFrame:
    return as_rejects(
        rows.filter(~has_title()),
        reason=lit("no_title"),
        content=to_json(struct("*")),
        **place
    )


def parse_deliveries(files: DataFrame) -> DataFrame:
    return materialize(split_deliveries(files, METADATA.names))


def merge_deliveries(warehouse: Warehouse, records: DataFrame) -> Version:
    """Upsert valid records and quarantine those without a title, which includes all malformed records."""
    warehouse.rejected_deliveries.merge(
        _build_delivery_rejects(records.filter(~has_title()))
    )
    records_with_lineage = with_lineage(
        records, as_of="exported_at", source_id="file_id", position="record_no"
    )
    return warehouse.metadata.merge(clean(records_with_lineage))


def _build_delivery_rejects(records: DataFrame) -> DataFrame:
    reason = when(col("well_formed"), "no_title").otherwise("malformed")
    source = "file_path" if "file_path" in records.columns else lit(None)
    return as_rejects(
        records,
        reason=reason,
        source=source,
        source_id="file_id",
        position="record_no",
        content="record",
    )
