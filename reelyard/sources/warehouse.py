"""Catalog of the datasets that the jobs write under a target folder, with their schemas and keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, DateType, StructType

from reelyard.operators.frames import alias_columns, all_not_null
from reelyard.schemas import (
    BIGINT,
    CRAWL_RECORD,
    DOUBLE,
    INPUTS,
    INT,
    METADATA,
    TEXT,
    TIMESTAMP,
    UPCOMING,
    struct,
)
from reelyard.sources.paths import new_scratch_path
from reelyard.sources.tables import Table
from reelyard.sources.versions import VersionedFolder

RATED_MOVIE_SCHEMA = struct(
    movieid=BIGINT, title=TEXT, rating=INT, genres=TEXT, imdbid=BIGINT
)
RATING_TOTALS_SCHEMA = struct(rating_count=BIGINT, rating_sum=DOUBLE)

# The crawler expects a seed list with a single field named imdbid, even though it holds a full URL.
URL_LIST_SCHEMA = struct(imdbid=TEXT)
PLANNED_REQUEST_SCHEMA = struct(
    entity_id=TEXT, url=TEXT, demand=BIGINT, position=BIGINT
)

# Like counts use BIGINT because they are summed before being range-checked for the metadata table's int columns.
FLAT_RECORD_SCHEMA = struct(
    **{f.name: BIGINT if f.name.endswith("_likes") else f.dataType for f in METADATA}
)

# Lineage determines precedence among metadata rows with the same title. Nulls sort lowest, so the order is:
# flat file line (position only) < crawl record (has an ID) < page or delivery (has a timestamp).
LINEAGE_SCHEMA = struct(as_of=TIMESTAMP, source_id=BIGINT, position=BIGINT)

LABELLED_MOVIE_SCHEMA = struct(
    movieid=BIGINT,
    movie_title=TEXT,
    imdbid=BIGINT,
    director_name=TEXT,
    actor_1_name=TEXT,
    country=TEXT,
    content_rating=TEXT,
    duration=INT,
    budget=BIGINT,
    cast_total_facebook_likes=INT,
    genres=TEXT,
    language=TEXT,
    rating=INT,
    complete=BooleanType(),
)

MODEL_ACCURACY_SCHEMA = struct(
    model=TEXT,
    training_rows=BIGINT,
    holdout_rows=BIGINT,
    correct=BIGINT,
    accuracy=DOUBLE,
    baseline=DOUBLE,
)
ENTITY_LIKES_SCHEMA = struct(
    entity_id=TEXT,
    readings=BIGINT,
    first_likes=BIGINT,
    likes=BIGINT,
    peak_likes=BIGINT,
    fetched_at=TIMESTAMP,
)
PAGE_WIDGET_PAIR_SCHEMA = struct(
    page_id=BIGINT, widget_id=BIGINT, title_id=TEXT, likes=BIGINT, delay_seconds=INT
)

# A quarantined input row: rejection reason, source location (page or file, and line or record), and raw content.
REJECT_SCHEMA = struct(
    reason=TEXT, source=TEXT, source_id=BIGINT, position=BIGINT, content=TEXT
)


class Warehouse:
    """The tables, exports and saved model under `location`, which defaults to a new scratch folder for trial runs."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_scratch_path(spark)).rstrip("/")
        self.tables: list[Table] = []
        table = self._declare

        self.rating_totals = table(
            "rating_totals",
            struct(struct(movieid=BIGINT), RATING_TOTALS_SCHEMA),
            key=["movieid"],
            additive=True,
        )
        self.rated_movies = table(
            "rated_movies",
            RATED_MOVIE_SCHEMA,
            key=["movieid"],
            bookkeeping=struct(rating_count=BIGINT, mean_rating=DOUBLE),
        )
        self.daily_genre_totals = table(
            "daily_genre_totals",
            struct(struct(genre=TEXT, rating_date=DateType()), RATING_TOTALS_SCHEMA),
            key=["genre", "rating_date"],
            additive=True,
        )

        self.crawl_urls = table("crawl_urls", URL_LIST_SCHEMA, file_format="json")
        self.remaining_urls = table(
            "remaining_urls", URL_LIST_SCHEMA, file_format="json"
        )
        self.planned_pages = table(
            "planned_pages", PLANNED_REQUEST_SCHEMA, file_format="json"
        )
        self.planned_widgets = table(
            "planned_widgets", PLANNED_REQUEST_SCHEMA, file_format="json"
        )
        self.page_records = table(
            "page_records",
            CRAWL_RECORD,
            bookkeeping=struct(record_id=BIGINT, fetched_at=TIMESTAMP),
            file_format="json",
        )
        id_schema = struct(record_id=BIGINT)
        self.feed_records = table(
            "feed_records", CRAWL_RECORD, bookkeeping=id_schema, file_format="json"
        )
        self.refreshed_records = table(
            "refreshed_records", CRAWL_RECORD, bookkeeping=id_schema, file_format="json"
        )
        self.flat_export = table(
            "flat_export", FLAT_RECORD_SCHEMA, bookkeeping=id_schema, file_format="csv"
        )
        self.flat_records = table(
            "flat_records", FLAT_RECORD_SCHEMA, bookkeeping=LINEAGE_SCHEMA
        )
        self.entity_likes = table(
            "entity_likes", ENTITY_LIKES_SCHEMA, key=["entity_id"]
        )
        self.page_widget_pairs = table(
            "page_widget_pairs", PAGE_WIDGET_PAIR_SCHEMA, key=["page_id", "widget_id"]
        )

        self.metadata = table(
            "metadata",
            METADATA,
            key=["movie_title"],
            order=LINEAGE_SCHEMA.names,
            bookkeeping=LINEAGE_SCHEMA,
        )
        self.ascii_metadata = table(
            "ascii_metadata", INPUTS["movie_metadata"], file_format="csv"
        )
        dedup_options = {
            "key": ["movie_title"],
            "order": ["line_no"],
            "bookkeeping": struct(line_no=BIGINT),
        }
        self.upcoming = table("upcoming", UPCOMING, **dedup_options)

        self.labelled = table(
            "labelled", LABELLED_MOVIE_SCHEMA, key=["movieid", "movie_title"]
        )
        self.model_accuracy = table(
            "model_accuracy", MODEL_ACCURACY_SCHEMA, key=["model"]
        )
        prediction_schema = struct(movie_title=TEXT, rating=INT)
        self.predictions = table(
            "predictions", prediction_schema, deleted_without="rating", **dedup_options
        )
        self.forest = VersionedFolder(spark, f"{self.location}/forest")

        self.rejected_metadata = table("rejected_metadata", REJECT_SCHEMA)
        self.rejected_upcoming = table(
            "rejected_upcoming", REJECT_SCHEMA, key=["position"]
        )
        self.rejected_pages = table("rejected_pages", REJECT_SCHEMA, key=["source_id"])
        self.rejected_deliveries = table(
            "rejected_deliveries", REJECT_SCHEMA, key=["source_id", "position"]
        )
        self.rejected_feed_lines = table("rejected_feed_lines", REJECT_SCHEMA)
        self.rejected_json = table(
            "rejected_json", REJECT_SCHEMA, key=["source", "content"]
        )

    def quarantine_json(self, df: DataFrame) -> None:
        """Quarantine (file_path, content) rows of JSON that yielded no record. Reprocessing a file is idempotent."""
        self.rejected_json.merge(
            as_rejects(
                df, reason=lit("unreadable"), source="file_path", content="content"
            )
        )

    def register_views(self) -> None:
        """Register the current state of each existing table as a temporary view with the same name."""
        for table in self.tables:
            if table.exists():
                table.read().createOrReplaceTempView(table.name)

    def traced_metadata(self) -> DataFrame:
        """Return the metadata with lineage: `origin`, plus `file_id` (delivered rows) or `page_id` (extracted rows)."""
        source_id = when(all_not_null("as_of"), col("source_id"))
        has_position = all_not_null("position")
        id_columns = alias_columns(
            file_id=when(has_position, source_id),
            page_id=when(~has_position, source_id),
        )
        metadata_df = self.metadata.read(bookkeeping=True)
        return metadata_df.select(
            *METADATA.names,
            F.struct(*LINEAGE_SCHEMA.names).alias("origin"),
            *id_columns,
        )

    def _declare(self, name: str, schema: StructType, **options) -> Table:
        self.tables.append(
            Table(self.spark, f"{self.location}/{name}", schema, **options)
        )
        return self.tables[-1]


def with_lineage(rows: DataFrame, **column_map: str) -> DataFrame:
    """Add the LINEAGE_SCHEMA columns from the source columns given by keyword. Unmapped columns are null."""
    return rows.withColumns(_build_schema_columns(LINEAGE_SCHEMA, column_map))


def as_rejects(rows: DataFrame, **column_map: Column | str) -> DataFrame:
    """Project the rows onto REJECT_SCHEMA using the columns given by keyword. Unmapped columns are null."""
    return rows.select(
        *alias_columns(**_build_schema_columns(REJECT_SCHEMA, column_map))
    )


def _build_schema_columns(
    schema: StructType, column_map: Mapping[str, Column | str]
) -> dict[str, Column]:
    columns = {
        name: col(column) if isinstance(column, str) else column
        for name, column in column_map.items()
    }
    return {
        field.name: columns.get(field.name, lit(None)).cast(field.dataType)
        for field in schema
    }
