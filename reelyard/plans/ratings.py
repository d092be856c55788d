"""Jobs that store aggregated star ratings per movie and export the crawler's seed URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reelyard.functions.links import SITE_ROOT
from reelyard.ratings import stars
from reelyard.ratings.queries import rated_movies
from reelyard.sources.inputs import Inputs, read_inputs
from reelyard.sources.warehouse import Warehouse


def load_rated_movies(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Store whole-star ratings per movie from the movies, ratings and links inputs, and export the seed URLs."""
    warehouse = Warehouse(spark, target)
    ratings, movies, links = read_inputs(spark, inputs, "ratings", "movies", "links")
    _apply_initial_load(warehouse, None, ratings, movies, links)
    warehouse.crawl_urls.overwrite(
        stars.build_seed_urls(warehouse.rated_movies.read(), site_root)
    )
    return warehouse.rated_movies.read()


def export_crawl_urls(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    single_file: bool = False,
    site_root: str = SITE_ROOT,
) -> DataFrame:
    """Overwrite the crawler's seed list with the page URL of every rated movie and return the exported URLs.

    Set `single_file` for a crawler that accepts only one file; a single task then writes the whole list.
    """
    seed_table = Warehouse(spark, target).crawl_urls
    urls = stars.build_seed_urls(rated_movies(spark, inputs), site_root)
    seed_table.overwrite(urls.repartition(1) if single_file else urls)
    return seed_table.read().toDF("url")


def apply_ratings_load(
    spark: SparkSession, inputs: Inputs, target: str, load_id: str
) -> DataFrame:
    """Merge an incremental ratings load into the rated movies table and return each movie's rating change.

    Earlier ratings are not reread. Reapplying a `load_id` is a no-op.
    """
    return _apply_load(
        Warehouse(spark, target),
        load_id,
        *read_inputs(spark, inputs, "ratings", "movies", "links"),
    )


def refresh_rated_movies(
    spark: SparkSession,
    inputs: Inputs,
    target: str | None = None,
    since: str = "2016-01-01",
) -> DataFrame:
    """Load the ratings before the UTC date `since`, merge the rest incrementally, and return the rating changes.

    Together the two loads cover all ratings, so the initial load overwrites the target's existing ratings.
    """
    warehouse = Warehouse(spark, target)
    ratings, movies, links = read_inputs(spark, inputs, "ratings", "movies", "links")
    is_before_cutoff = coalesce(
        col("rated_at") < lit(f"{since}T00:00:00Z").cast("timestamp"), lit(False)
    )
    _apply_initial_load(
        warehouse, f"before-{since}", ratings.filter(is_before_cutoff), movies, links
    )
    return _apply_load(
        warehouse, f"since-{since}", ratings.filter(~is_before_cutoff), movies, links
    )


def _apply_initial_load(
    warehouse: Warehouse,
    load_id: str | None,
    ratings: DataFrame,
    movies: DataFrame,
    links: DataFrame,
) -> None:
    totals_table = warehouse.rating_totals
    totals = totals_table.read_version(
        totals_table.overwrite(stars.rating_totals(ratings), load_id, unique=True)
    )
    warehouse.rated_movies.overwrite(
        stars.rate_movies(totals, movies, links), load_id, unique=True
    )


def _apply_load(
    warehouse: Warehouse,
    load_id: str,
    ratings: DataFrame,
    movies: DataFrame,
    links: DataFrame,
) -> DataFrame:
    totals_table = warehouse.rating_totals
    version = totals_table.merge(stars.rating_totals(ratings), load_id, unique=True)
    affected_totals = totals_table.read().join(
        totals_table.read_version(version), "movieid", "left_semi"
    )
    warehouse.rated_movies.merge(
        stars.rate_movies(affected_totals, movies, links), load_id, unique=True
    )
    return stars.rating_changes(
        stars.merge_load_totals(
            totals_table.read(before=version), totals_table.read_version(version)
        ),
        movies,
        links,
    )
