"""Reports on cleaned and labelled metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reelyard.functions.lists import split_tags
from reelyard.operators.frames import (
    materialize,
    materialize_with_metrics,
    alias_columns,
    all_not_null,
    union_all,
)
from reelyard.operators.ordered import exact_median, sum_before

HIGH_RATING = 4


def returns_by_year(metadata: DataFrame) -> DataFrame:
    """Summarize budget, gross and return by release year, for films with a positive budget and gross."""
    budget, gross = col("budget"), col("gross")
    valid_df = metadata.filter((budget > 0) & (gross > 0))
    films = materialize(
        valid_df.select(
            "title_year", "movie_title", budget, gross, (gross / budget).alias("value")
        )
    )
    yearly_stats = films.groupBy("title_year").agg(
        *alias_columns(films=count("*"), profitable=count_if(gross > budget)),
        *alias_columns(mean_budget=avg(budget), mean_gross=avg(gross)),
        F.min(struct(-col("value"), "movie_title"))["movie_title"].alias("best_title"),
    )
    medians = exact_median(films.groupBy("title_year", "value").count(), ["title_year"])
    median_return = col("median").alias("median_return")
    return yearly_stats.join(medians, "title_year").select(
        *yearly_stats.columns[:-1], median_return, "best_title"
    )


def score_agreement_by_decade(labelled: DataFrame) -> DataFrame:
    """Compare the IMDb score with the mean audience rating, doubled to the same ten-point scale, by decade."""
    imdb_score = col("imdb_score")
    audience_score = 2 * col("mean_rating")
    decade = (floor(col("title_year") / 10) * 10).try_cast("int").alias("decade")

    def stddev(score: Column) -> Column:
        return when(F.min(score) < F.max(score), stddev_pop(score))

    metrics = alias_columns(
        row_count=count("*"),
        mean_site_score=avg(imdb_score),
        mean_audience_score=avg(audience_score),
        mean_gap=avg(F.abs(imdb_score - audience_score)),
        correlation=try_divide(
            covar_pop(imdb_score, audience_score),
            stddev(imdb_score) * stddev(audience_score),
        ),
    )
    return labelled.filter(imdb_score.isNotNull()).groupBy(decade).agg(*metrics)


def ratings_by_keyword(labelled: DataFrame, min_rows: int = 5) -> DataFrame:
    """Aggregate ratings by plot keyword, including each keyword's `lift` over the global mean rating."""
    df, global_stats = materialize_with_metrics(
        labelled.select("plot_keywords", "rating"), mean=avg("rating")
    )
    keywords = df.withColumn(
        "keyword", explode(split_tags("plot_keywords", stripped=True))
    )
    metrics = alias_columns(
        row_count=count("*"),
        mean_rating=avg("rating"),
        high_share=avg((col("rating") >= HIGH_RATING).cast("int")),
        lift=try_divide(avg("rating"), lit(global_stats["mean"])),
    )
    return (
        keywords.groupBy("keyword").agg(*metrics).filter(col("row_count") >= min_rows)
    )


def compute_track_records(upcoming: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return the count and mean rating of earlier movies by each upcoming movie's director and lead actor.

    Past and upcoming movies are unioned into one timeline per person, so running totals can replace a range join.
    """

    def unpivot_roles(movies: DataFrame, extra_column: str) -> DataFrame:
        roles = alias_columns(director=col("director_name"), actor=col("actor_1_name"))
        return movies.unpivot(["title_year", extra_column], roles, "role", "name")

    yearly_totals = (
        unpivot_roles(labelled, "rating")
        .filter(col("name") != "")
        .groupBy("role", "name", "title_year")
        .agg(*alias_columns(movies=count("*"), stars=F.sum("rating")))
    )
    # Upcoming movies have a null count, so they sort before the totals for their own year.
    timeline = sum_before(
        union_all(yearly_totals, unpivot_roles(upcoming, "movie_title")),
        ["role", "name"],
        ["title_year", "movies", "movie_title"],
        earlier_movies=col("movies"),
        earlier_stars=col("stars"),
    )
    metrics = {
        "movies": col("earlier_movies"),
        "rating": try_divide("earlier_stars", "earlier_movies"),
    }
    columns = [
        F.max(when(col("role") == role, value)).alias(f"{role}_{metric}")
        for role in ("director", "actor")
        for metric, value in metrics.items()
    ]
    return (
        timeline.filter(all_not_null("movie_title"))
        .groupBy("movie_title")
        .agg(*columns)
    )
