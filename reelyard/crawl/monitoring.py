"""Crawl monitoring: failed fetches, field changes, unparsed values and pending requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
)

from reelyard.crawl.cast import cast_or_empty
from reelyard.crawl.likes import count_appearances, current_likes
from reelyard.crawl.normalize import ExchangeRates, duration_text, money_texts
from reelyard.crawl.pages import SCALAR_FIELDS, extract_fields, filter_fetched_pages
from reelyard.functions.dates import utc_date
from reelyard.functions.links import (
    id_number,
    padded_title_id,
    title_id,
    title_url,
    widget_url,
)
from reelyard.functions.measures import duration_minutes, is_like_count
from reelyard.functions.text import digit_shape, strip
from reelyard.operators.frames import (
    materialize,
    alias_columns,
    all_not_null,
    union_all,
)
from reelyard.operators.ordered import last_before, sum_before


def daily_health(pages: DataFrame) -> DataFrame:
    """Count fetches, failures and pages containing each main field, per UTC day."""
    fields = [
        "movie_title",
        "title_year",
        "num_voted_users",
        "genres",
        "budget",
        "cast_info",
        "director_info",
    ]
    fetches = pages.select(
        "html",
        *alias_columns(fetch_date=utc_date("fetched_at"), failed=col("html").isNull()),
    )
    aggregations = alias_columns(
        fetches=count("*"),
        failed=count_if("failed"),
        with_title=count("movie_title"),
        with_year=count("title_year"),
        with_votes=count("num_voted_users"),
        with_genres=count_if(size("genres") > 0),
        with_budget=count_if(size("budget") > 0),
        with_cast=count_if(size("cast_info") > 0),
        with_director=count("director_info"),
    )
    return extract_fields(fetches, fields).groupBy("fetch_date").agg(*aggregations)


def changes_between_fetches(pages: DataFrame) -> DataFrame:
    """Return one row per scalar field changed since the film's previous valid fetch, with both values as strings."""
    film_pages = (
        filter_fetched_pages(pages)
        .withColumn("title_id", title_id("url"))
        .filter(all_not_null("title_id"))
    )
    valid_pages = extract_fields(film_pages, SCALAR_FIELDS).filter(
        all_not_null("movie_title")
    )
    values = array(*(col(field).cast("string") for field in SCALAR_FIELDS)).alias(
        "values"
    )
    fetches = materialize(
        valid_pages.select("title_id", "fetched_at", "page_id", values)
    )

    with_previous = last_before(
        fetches,
        ["title_id"],
        ["fetched_at", "page_id"],
        previous=struct("page_id", "values"),
    )
    diff_arrays = alias_columns(
        field=lit(SCALAR_FIELDS),
        old_value=col("previous.values"),
        new_value=col("values"),
    )
    comparisons = with_previous.filter(all_not_null("previous")).select(
        "page_id",
        "title_id",
        col("previous.page_id").alias("previous_page_id"),
        inline(arrays_zip(*diff_arrays)),
    )
    changes = comparisons.filter(~col("old_value").eqNullSafe(col("new_value")))
    return changes.select(
        "page_id", "field", "title_id", "previous_page_id", "old_value", "new_value"
    )


def unparsed_shapes(records: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Count like, money and duration strings that normalisation zeroes, drops or leaves unconverted, by pattern."""
    text = col("text")

    def select_unparsed(kind: str, df: DataFrame, condition: Column) -> DataFrame:
        return df.filter(condition).select("record_id", lit(kind).alias("kind"), text)

    film_and_director_likes = array(
        "num_facebook_like", "director_info.director_facebook_likes"
    )
    likes = records.withColumn(
        "text",
        explode(
            concat(film_and_director_likes, cast_or_empty()["actor_facebook_likes"])
        ),
    )
    money = rates.convert(money_texts(records).withColumn("text", strip(text)), text)
    is_unconverted = col("amount").isNull() | (
        col("code").isNull() & ~text.startswith("$")
    )
    durations = records.withColumn("text", duration_text())
    unparsed_values = union_all(
        select_unparsed("likes", likes, ~is_like_count(text)),
        select_unparsed("money", money, (text != "") & is_unconverted),
        select_unparsed(
            "duration", durations, (text != "") & duration_minutes(text).isNull()
        ),
    )
    aggregations = alias_columns(
        occurrences=count("*"), records=count_distinct("record_id"), example=F.min(text)
    )
    return unparsed_values.groupBy("kind", digit_shape(text).alias("shape")).agg(
        *aggregations
    )


def remaining_titles(
    rated_movies: DataFrame, pages: DataFrame, *completed_tables: DataFrame
) -> DataFrame:
    """Return the IMDb ids of rated movies still to be crawled, with their failed attempt count and last attempt time.

    An id is complete once one of its pages yields a title, or it appears in `movie_imdb_link` in `completed_tables`.
    """
    attempts = extract_fields(
        pages.select("url", "fetched_at", "html"), ["movie_title"]
    ).select(
        "fetched_at",
        *alias_columns(
            imdbid=id_number(title_id("url")), done=col("movie_title").isNotNull()
        ),
    )
    completed = [
        df.select(
            *alias_columns(
                imdbid=id_number(title_id("movie_imdb_link")), done=lit(True)
            )
        )
        for df in completed_tables
    ]
    status_rows = union_all(
        rated_movies.select("imdbid", lit(True).alias("wanted")), attempts, *completed
    ).filter(all_not_null("imdbid"))
    status_by_id = status_rows.groupBy("imdbid").agg(
        *alias_columns(
            attempts=count("fetched_at"), last_attempt_at=F.max("fetched_at")
        ),
        ((count("wanted") > 0) & (count_if("done") == 0)).alias("missing"),
    )
    return status_by_id.filter("missing").drop("missing")


def page_requests(
    rated_movies: DataFrame, pending_titles: DataFrame, site_root: str
) -> DataFrame:
    """Return (entity_id, url, demand, position) for the output of `remaining_titles`, most rated first."""
    rating_counts = rated_movies.groupBy("imdbid").agg(
        F.sum("rating_count").alias("demand")
    )
    request_columns = alias_columns(
        entity_id=padded_title_id(col("imdbid")),
        url=title_url(col("imdbid"), site_root),
    )
    return _with_queue_position(
        rating_counts.join(pending_titles, "imdbid").select(*request_columns, "demand")
    )


def unanswered_widgets(
    records: DataFrame, widgets: DataFrame, site_root: str, widget_address: str
) -> DataFrame:
    """Return (entity_id, url, demand, position) for films and people with no like count, most referenced first."""
    pending_entities = count_appearances(records).join(
        current_likes(widgets), "entity_id", "left_anti"
    )
    url = widget_url(col("entity_id"), site_root, widget_address)
    return _with_queue_position(
        pending_entities.select(
            "entity_id", *alias_columns(url=url, demand=col("appearances"))
        )
    )


def _with_queue_position(requests: DataFrame) -> DataFrame:
    with_priority = materialize(requests.withColumn("urgency", -col("demand")))
    ranked = sum_before(with_priority, [], ["urgency", "entity_id"], ahead=lit(1))
    return ranked.select(*requests.columns, (col("ahead") + 1).alias("position"))
