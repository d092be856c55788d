"""Jobs that parse raw crawler output into records and metadata, and generate pending URL lists for the crawler."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from reelyard.crawl import likes, monitoring
from reelyard.crawl.normalize import ExchangeRates, flatten_records
from reelyard.crawl.pages import (
    NO_REPAIRS,
    RECORD_REPAIRS,
    Selectors,
    extract_records,
    record_versions,
)
from reelyard.functions.links import SITE_ROOT, title_url
from reelyard.metadata.cleaning import clean, has_title
from reelyard.metadata.profiling import compare_tables
from reelyard.operators.frames import (
    ensure_min_partitions,
    materialize,
    alias_columns,
    union_all,
)
from reelyard.ratings.queries import rated_movies
from reelyard.ratings.stars import build_seed_urls
from reelyard.schemas import METADATA
from reelyard.session import run_concurrently
from reelyard.sources.inputs import Inputs, read_input, read_inputs
from reelyard.sources.json_files import classify_feed
from reelyard.sources.warehouse import Warehouse, as_rejects, with_lineage


def extract_title_records(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    selectors: Selectors = NO_REPAIRS,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Write one nested JSON record per crawled page, with widget like counts, and return the records as text."""
    warehouse = Warehouse(spark, target)
    pages, widgets = read_crawl(warehouse, inputs, "title_pages", "like_widgets")
    records = extract_records(pages, selectors, site_root)
    warehouse.page_records.overwrite(
        likes.attach_likes(records, likes.current_likes(widgets))
    )
    return likes.records_as_text(warehouse.page_records.read(bookkeeping=True))


def flatten_crawl_records(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Flatten nested crawl records into the metadata CSV and return the exported rows.

    The last CSV column holds the record ID, which the metadata load uses to order the lines.
    """
    warehouse = Warehouse(spark, target)
    records, rates = read_crawl(warehouse, inputs, "crawl_records", "currency_rates")
    warehouse.flat_export.overwrite(flatten_records(records, ExchangeRates(rates)))
    return warehouse.flat_export.read(bookkeeping=True).select(
        "record_id", *METADATA.names
    )


def pages_to_metadata(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    selectors: Selectors = NO_REPAIRS,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Build the metadata table directly from crawled pages, keeping the latest valid fetch of each title."""
    warehouse = Warehouse(spark, target)
    pages, widgets, rates = read_crawl(
        warehouse, inputs, "title_pages", "like_widgets", "currency_rates"
    )
    records = extract_records(pages, selectors, site_root)
    metadata, rejects = metadata_from_records(
        records, likes.current_likes(widgets), ExchangeRates(rates)
    )
    return _store_page_metadata(warehouse, metadata, rejects)


def repair_page_metadata(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    selectors: Selectors = RECORD_REPAIRS,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Write page metadata using the default selectors, overwrite it using the repaired ones, and return the diff.

    Each page is parsed once. Only pages changed by the repair are enriched with likes and flattened twice.
    """
    warehouse = Warehouse(spark, target)
    pages, widgets, rates = read_crawl(
        warehouse, inputs, "title_pages", "like_widgets", "currency_rates"
    )
    # Extract the repaired records first so an invalid selector fails the job before anything is overwritten.
    records = record_versions(
        extract_records(pages, NO_REPAIRS, site_root, repairs=selectors)
    )
    like_counts = materialize(likes.current_likes(widgets))
    rates = ExchangeRates(rates)
    metadata = materialize(
        metadata_from_records(
            records, like_counts, rates, key=["record_id", "version"]
        )[0]
    )
    original, repaired = (
        _store_page_metadata(
            warehouse,
            metadata.filter(predicate),
            _untitled_page_rejects(records.filter(predicate)),
        )
        for predicate in (
            col("version").isin("both", version) for version in ("usual", "repaired")
        )
    )
    report_columns = [
        "page_id",
        "actor_1_name",
        "cast_total_facebook_likes",
        "num_user_for_reviews",
    ]
    return compare_tables(original, repaired, "movie_title").select(
        "movie_title", "action", "changed_columns", *report_columns
    )


def parse_crawl_feed(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write valid records from a feed corrupted by restarts, quarantine the rest, and return each line's status."""
    warehouse = Warehouse(spark, target)
    lines = materialize(
        classify_feed(ensure_min_partitions(read_input(spark, inputs, "crawl_feed")))
    )
    is_valid = col("status") == "ok"
    rejects = as_rejects(
        lines.filter(~is_valid), reason="status", position="line_no", content="line"
    )
    warehouse.rejected_feed_lines.overwrite(rejects)
    warehouse.feed_records.overwrite(
        lines.filter(is_valid).select("record.*", col("line_no").alias("record_id"))
    )
    return lines.select(
        "line_no",
        "status",
        "record.movie_imdb_link",
        "record.movie_title",
        "record.num_voted_users",
        "record.director_info.director_name",
        *alias_columns(
            genre_count=array_size("record.genres"),
            cast_size=array_size("record.cast_info"),
        ),
    )


def refresh_cast_likes(
    spark: SparkSession, inputs: Inputs, target: str | None = None
) -> DataFrame:
    """Write crawl records with refreshed cast like counts and return the changes to totals and lead actors."""
    warehouse = Warehouse(spark, target)
    records, widgets = read_crawl(warehouse, inputs, "crawl_records", "like_widgets")
    refreshed = materialize(likes.refresh_casts(records, likes.current_likes(widgets)))
    warehouse.refreshed_records.overwrite(refreshed)
    return likes.summarize_refresh_changes(refreshed)


def resume_crawl(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Overwrite the pending URL list so an interrupted crawl can resume without refetching completed pages."""
    warehouse = Warehouse(spark, target)
    crawl_dfs = read_crawl(
        warehouse, inputs, "title_pages", "movie_metadata", "crawl_records"
    )
    remaining = materialize(
        monitoring.remaining_titles(rated_movies(spark, inputs), *crawl_dfs)
    )
    warehouse.remaining_urls.overwrite(build_seed_urls(remaining, site_root))
    return remaining.select(
        "imdbid",
        title_url(col("imdbid"), site_root).alias("url"),
        "attempts",
        "last_attempt_at",
    )


def plan_site_crawl(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    site_root: str = "https://cinema.example/db",
    widget_address: str = "https://fans.example/like?href={}&layout=plain",
) -> DataFrame:
    """Overwrite a site's lists of pending page and like widget requests, in priority order.

    Previously crawled items are matched by ID, regardless of their source site.
    """
    warehouse = Warehouse(spark, target)
    input_names = ["title_pages", "movie_metadata", "crawl_records", "like_widgets"]
    pages, metadata_lines, records, widgets = read_crawl(
        warehouse, inputs, *input_names
    )

    def plan_pages() -> None:
        rating_counts = materialize(
            rated_movies(spark, inputs).select("imdbid", "rating_count")
        )
        remaining = monitoring.remaining_titles(
            rating_counts, pages, metadata_lines, records
        )
        warehouse.planned_pages.overwrite(
            monitoring.page_requests(rating_counts, remaining, site_root)
        )

    def plan_widgets() -> None:
        warehouse.planned_widgets.overwrite(
            monitoring.unanswered_widgets(records, widgets, site_root, widget_address)
        )

    run_concurrently(spark, [plan_pages, plan_widgets])
    plan_tables = {"page": warehouse.planned_pages, "widget": warehouse.planned_widgets}
    return union_all(
        *(
            table.read().select(lit(kind).alias("kind"), "*")
            for kind, table in plan_tables.items()
        )
    )


def read_crawl(
    warehouse: Warehouse, inputs: Inputs, *input_names: str
) -> list[DataFrame]:
    """Read the named inputs, quarantining malformed JSON in the warehouse."""
    return read_inputs(
        warehouse.spark, inputs, *input_names, quarantine=warehouse.quarantine_json
    )


def _store_page_metadata(
    warehouse: Warehouse, metadata: DataFrame, rejects: DataFrame
) -> DataFrame:
    warehouse.rejected_pages.overwrite(rejects)
    warehouse.metadata.overwrite(metadata)
    return warehouse.traced_metadata().select(*METADATA.names, "page_id")


def metadata_from_records(
    records: DataFrame,
    like_counts: DataFrame,
    rates: ExchangeRates,
    key: Sequence[str] = likes.RECORD_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Convert page records into cleaned metadata with lineage, plus rejects for pages without a title."""
    flat_records = flatten_records(likes.attach_likes(records, like_counts, key), rates)
    return clean(
        with_lineage(flat_records, as_of="fetched_at", source_id="record_id")
    ), _untitled_page_rejects(records)


def _untitled_page_rejects(records: DataFrame) -> DataFrame:
    untitled = records.filter(~has_title())
    return as_rejects(
        untitled,
        reason=lit("no_title"),
        source="movie_imdb_link",
        source_id="record_id",
    )
