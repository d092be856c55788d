"""Reports on the stored pages, widgets and crawl records in an input folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.crawl import cast, likes, monitoring, normalize, pages
from reelyard.functions.links import SITE_ROOT, WIDGET_ADDRESS
from reelyard.sources.inputs import Inputs, read_input, read_inputs


def page_scalar_fields(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the title, year, vote and review counts and aspect ratio from each stored page."""
    fetched_pages = pages.filter_fetched_pages(
        read_input(spark, inputs, "title_pages")
    ).select("page_id", "html")
    return pages.extract_fields(fetched_pages, pages.SCALAR_FIELDS)


def page_list_fields(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract genres, keywords, amounts, runtimes and other list fields from each stored page, one value per row."""
    return pages.list_values(read_input(spark, inputs, "title_pages"))


def page_cast(
    spark: SparkSession, inputs: Inputs, site_root: str = SITE_ROOT
) -> DataFrame:
    """Extract the cast from each stored page, with absolute links and person ids."""
    return pages.cast_members(read_input(spark, inputs, "title_pages"), site_root).drop(
        "fetched_at"
    )


def page_director(
    spark: SparkSession, inputs: Inputs, site_root: str = SITE_ROOT
) -> DataFrame:
    """Extract the first director from each stored page."""
    return pages.first_directors(read_input(spark, inputs, "title_pages"), site_root)


def reextract_with_selectors(
    spark: SparkSession,
    inputs: Inputs,
    selectors: Mapping[str, str] = pages.REPAIR_SELECTORS,
) -> DataFrame:
    """Re-extract fields from stored pages using the given CSS selectors."""
    return pages.extract_with_selectors(
        read_input(spark, inputs, "title_pages"), selectors
    )


def widget_likes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the like count from each stored widget response."""
    return (
        likes.parse_widgets(read_input(spark, inputs, "like_widgets"))
        .drop("fetched_at")
        .distinct()
    )


def latest_entity_likes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the latest like count for each film and person."""
    history = likes.like_history(read_input(spark, inputs, "like_widgets"))
    return history.select(
        "entity_id", "widget_id", "fetched_at", "likes_text", "likes", "readings"
    )


def cast_likes_as_of_fetch(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each cast member's likes as of the page's crawl time, to avoid leaking future data into features."""
    return likes.cast_likes_at_fetch(
        *read_inputs(spark, inputs, "title_pages", "like_widgets")
    )


def widget_requests(
    spark: SparkSession,
    inputs: Inputs,
    site_root: str = SITE_ROOT,
    widget_address: str = WIDGET_ADDRESS,
) -> DataFrame:
    """List one like-widget URL per film and person, deduplicated across appearances."""
    records, widgets = read_inputs(spark, inputs, "crawl_records", "like_widgets")
    return likes.widget_request_list(records, widgets, site_root, widget_address)


def money_in_usd(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each budget and gross with its currency code, amount and USD value."""
    records, rates = read_inputs(spark, inputs, "crawl_records", "currency_rates")
    return (
        normalize.ExchangeRates(rates)
        .convert(normalize.money_texts(records), col("text"))
        .drop("text")
    )


def runtime_and_ratio(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each record's runtime in minutes and numeric aspect ratio."""
    return read_input(spark, inputs, "crawl_records").select(
        "record_id", *normalize.runtime_and_ratio_columns()
    )


def top_cast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each record's total cast likes and its three most liked actors."""
    return cast.with_top_cast(
        read_input(spark, inputs, "crawl_records").select("record_id", "cast_info")
    )


def unparsed_value_shapes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the patterns of like, money and duration strings that normalisation cannot parse."""
    records, rates = read_inputs(spark, inputs, "crawl_records", "currency_rates")
    return monitoring.unparsed_shapes(records, normalize.ExchangeRates(rates))


def extraction_health(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report fetch failures and coverage of the main fields per crawl day."""
    return monitoring.daily_health(read_input(spark, inputs, "title_pages"))


def page_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report field changes between consecutive fetches of each film's page."""
    return monitoring.changes_between_fetches(read_input(spark, inputs, "title_pages"))
