"""Streaming jobs. Each resumes from its checkpoint and returns its target table when the query terminates.

Results do not depend on file arrival order, micro-batch size or restarts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, floor, unix_micros

from reelyard.crawl.likes import current_likes, like_history, valid_like_readings
from reelyard.crawl.normalize import ExchangeRates
from reelyard.crawl.pages import (
    NO_REPAIRS,
    Selectors,
    extract_records,
    filter_fetched_pages,
)
from reelyard.functions.links import SITE_ROOT, entity_id, title_id
from reelyard.metadata.cleaning import UPCOMING_DEFAULTS, clean
from reelyard.models.features import complete_rows
from reelyard.models.trees import load_forest
from reelyard.operators.frames import materialize, alias_columns, union_all
from reelyard.plans.crawl import metadata_from_records
from reelyard.plans.metadata import (
    parse_deliveries,
    ensure_metadata,
    merge_deliveries,
    untitled_line_rejects,
)
from reelyard.plans.scoring import ensure_forest
from reelyard.ratings.reports import daily_genre_totals
from reelyard.ratings.stars import mean_rating, rate_movies, rating_totals
from reelyard.schemas import METADATA
from reelyard.sources.inputs import Inputs, read_input, read_inputs
from reelyard.sources.warehouse import Warehouse
from reelyard.streaming.runner import AVAILABLE_NOW, Pace, read_input_stream, run_stream

PAIRING_WINDOW = timedelta(minutes=10)


def stream_rated_movies(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert rated movies as ratings arrive. The aggregation state is one count and one sum per movie."""
    table = Warehouse(spark, target).rated_movies
    movies_df, links_df = read_inputs(spark, inputs, "movies", "links")

    def upsert_batch(updated_totals_df: DataFrame, _: int) -> None:
        table.merge(rate_movies(updated_totals_df, movies_df, links_df))

    run_stream(
        rating_totals(read_input_stream(spark, inputs, "ratings", pace)),
        "ratings",
        table,
        upsert_batch,
        pace,
        "update",
    )
    return table.read(bookkeeping=True)


def stream_daily_genre_ratings(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate ratings by genre and day. Batch totals are additive, so late ratings update their event date."""
    table = Warehouse(spark, target).daily_genre_totals
    movies_df = read_input(spark, inputs, "movies")

    def merge_batch_totals(ratings_df: DataFrame, batch_id: int) -> None:
        table.merge(daily_genre_totals(ratings_df, movies_df), tag=f"batch-{batch_id}")

    run_stream(
        read_input_stream(spark, inputs, "ratings", pace),
        "ratings",
        table,
        merge_batch_totals,
        pace,
    )
    return table.read().select("genre", "rating_date", "rating_count", mean_rating())


def stream_pages_to_metadata(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    selectors: Selectors = NO_REPAIRS,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Extract, normalise and upsert metadata from crawled pages as they arrive."""
    warehouse = Warehouse(spark, target)
    likes_df = materialize(current_likes(read_input(spark, inputs, "like_widgets")))
    rates = ExchangeRates(read_input(spark, inputs, "currency_rates"))

    def upsert_batch(pages_df: DataFrame, _: int) -> None:
        metadata_df, rejects_df = metadata_from_records(
            extract_records(pages_df, selectors, site_root), likes_df, rates
        )
        warehouse.rejected_pages.merge(rejects_df)
        warehouse.metadata.merge(metadata_df)

    run_stream(
        read_input_stream(spark, inputs, "title_pages", pace),
        "pages",
        warehouse.metadata,
        upsert_batch,
        pace,
    )
    return warehouse.traced_metadata().select(*METADATA.names, "page_id")


def stream_metadata_upserts(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming CSV deliveries into the metadata table, bootstrapping it from the flat file if it is missing."""
    warehouse = Warehouse(spark, target)
    ensure_metadata(warehouse, inputs)

    def upsert_batch(files_df: DataFrame, _: int) -> None:
        merge_deliveries(warehouse, parse_deliveries(files_df))

    run_stream(
        read_input_stream(spark, inputs, "metadata_files", pace),
        "deliveries",
        warehouse.metadata,
        upsert_batch,
        pace,
    )
    return warehouse.traced_metadata().select(*METADATA.names, "file_id")


def stream_entity_likes(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update the first, current and peak like counts for each movie and person as widget responses arrive."""
    table = Warehouse(spark, target).entity_likes
    history_df = like_history(read_input_stream(spark, inputs, "like_widgets", pace))
    run_stream(
        history_df,
        "widgets",
        table,
        lambda batch_df, _: table.merge(batch_df, unique=True),
        pace,
        "update",
    )
    return table.read()


def stream_page_widget_pairs(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each fetched page to its movie's widget responses from the next ten minutes, regardless of arrival order.

    The stream-stream join key is the title ID and a time bucket. This reduces skew by spreading a frequently
    fetched movie across many tasks, and each page is compared only with the widgets in two buckets.
    """
    table = Warehouse(spark, target).page_widget_pairs
    window_micros = PAIRING_WINDOW // timedelta(microseconds=1)
    event_micros = unix_micros("fetched_at")
    bucket = floor(event_micros / window_micros)

    pages_df = filter_fetched_pages(
        read_input_stream(spark, inputs, "title_pages", pace)
    ).select(
        "page_id",
        *alias_columns(
            title_id=title_id("url"),
            page_time=event_micros,
            slot=explode(array(bucket, bucket + 1)),
        ),
    )
    movie_widgets_df = read_input_stream(spark, inputs, "like_widgets", pace).filter(
        entity_id("url").startswith("tt")
    )
    valid_widgets_df = valid_like_readings(movie_widgets_df).select(
        "widget_id",
        "likes",
        *alias_columns(title_id=col("entity_id"), time=event_micros, slot=bucket),
    )

    delay_micros = col("time") - col("page_time")
    joined_df = pages_df.join(valid_widgets_df, ["title_id", "slot"]).filter(
        delay_micros.between(0, window_micros)
    )
    pairs_df = joined_df.withColumn("delay_seconds", floor(delay_micros / 1_000_000))
    run_stream(
        pairs_df, "pairs", table, lambda batch_df, _: table.merge(batch_df), pace
    )
    return table.read()


def stream_score_upcoming(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score newly announced movies with the saved forest model, training it first if the target has none.

    The highest line number takes precedence for each title. A row that cannot be scored is stored with a null
    rating, which acts as a tombstone for its title.
    """
    warehouse = Warehouse(spark, target)
    ensure_forest(warehouse, inputs)
    model = load_forest(warehouse.forest)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        movies_df = clean(batch_df, UPCOMING_DEFAULTS)
        scored_df = model.predict(complete_rows(movies_df)).withColumnRenamed(
            "prediction", "rating"
        )
        unscorable_df = movies_df.filter(col("cast_total_facebook_likes").isNull())
        warehouse.rejected_upcoming.merge(untitled_line_rejects(batch_df))
        warehouse.predictions.merge(union_all(scored_df, unscorable_df))

    run_stream(
        read_input_stream(spark, inputs, "upcoming_movies", pace),
        "upcoming",
        warehouse.predictions,
        score_batch,
        pace,
    )
    return warehouse.predictions.read(bookkeeping=True).select(
        "movie_title", "line_no", "rating"
    )
