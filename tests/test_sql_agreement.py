"""Test that every query with a SQL equivalent matches the DuckDB result on the same input tables."""

import pytest

from reelyard.crawl import queries as crawl
from reelyard.crawl import sql as crawl_sql
from reelyard.metadata import queries as metadata
from reelyard.metadata import sql as metadata_sql
from reelyard.models import queries as models
from reelyard.models import sql as models_sql
from reelyard.people import queries as people
from reelyard.people import sql as people_sql
from reelyard.plans import crawl as crawl_jobs
from reelyard.plans import metadata as metadata_jobs
from reelyard.plans import ratings as rating_jobs
from reelyard.plans import scoring
from reelyard.plans import sql as plans_sql
from reelyard.ratings import queries as ratings
from reelyard.ratings import sql as ratings_sql
from reelyard.streaming import jobs as streams
from reelyard.streaming import sql as streaming_sql
from tests.helpers import assert_same_rows, run_sql

STATEMENTS = {
    rating_jobs.load_rated_movies: plans_sql.STORED_RATED_MOVIES,
    rating_jobs.export_crawl_urls: plans_sql.CRAWL_URLS,
    crawl_jobs.flatten_crawl_records: plans_sql.FLAT_RECORDS,
    rating_jobs.refresh_rated_movies: plans_sql.RATING_CHANGES,
    scoring.labelled_movies: plans_sql.LABELLED_MOVIES,
    crawl.widget_requests: crawl_sql.WIDGET_REQUESTS,
    crawl.money_in_usd: crawl_sql.MONEY_IN_USD,
    crawl.runtime_and_ratio: crawl_sql.RUNTIME_AND_RATIO,
    crawl.top_cast: crawl_sql.TOP_CAST,
    crawl.unparsed_value_shapes: crawl_sql.UNPARSED_VALUE_SHAPES,
    metadata_jobs.load_metadata: metadata_sql.CLEAN_METADATA,
    metadata_jobs.load_upcoming: metadata_sql.CLEAN_UPCOMING,
    metadata.profile_metadata_columns: metadata_sql.COLUMN_PROFILES,
    metadata.metadata_violations: metadata_sql.METADATA_VIOLATIONS,
    metadata.catalog_coverage: metadata_sql.CATALOG_COVERAGE,
    metadata.title_collisions: metadata_sql.TITLE_COLLISIONS,
    metadata.repeated_labels: metadata_sql.REPEATED_LABELS,
    metadata.match_unlinked_movies: metadata_sql.PROPOSED_LINKS,
    metadata.fill_default_estimates: metadata_sql.FILL_DEFAULT_ESTIMATES,
    metadata.score_agreement: metadata_sql.SCORE_AGREEMENT,
    metadata.budget_returns: metadata_sql.BUDGET_RETURNS,
    metadata.upcoming_track_records: metadata_sql.UPCOMING_TRACK_RECORDS,
    metadata.keyword_ratings: metadata_sql.KEYWORD_RATINGS,
    models.holdout_split: models_sql.HOLDOUT_SPLIT,
    models.category_vocabulary: models_sql.CATEGORY_VOCABULARY,
    models.tree_features: models_sql.TREE_FEATURES,
    models.bayes_features: models_sql.BAYES_FEATURES,
    models.scoring_features: models_sql.SCORING_FEATURES,
    models.feature_relevance: models_sql.FEATURE_RELEVANCE,
    models.naive_bayes_parameters: models_sql.NAIVE_BAYES_PARAMETERS,
    models.naive_bayes_predictions: models_sql.NAIVE_BAYES_PREDICTIONS,
    models.categorical_bayes_predictions: models_sql.CATEGORICAL_BAYES_PREDICTIONS,
    models.upcoming_category_drift: models_sql.UPCOMING_CATEGORY_DRIFT,
    ratings.latest_vote_ratings: ratings_sql.LATEST_VOTE_RATINGS,
    ratings.movie_rating_statistics: ratings_sql.MOVIE_RATING_STATISTICS,
    ratings.genre_decade_ratings: ratings_sql.GENRE_DECADE_RATINGS,
    ratings.top_movies_per_genre: ratings_sql.TOP_MOVIES_PER_GENRE,
    ratings.rating_class_history: ratings_sql.RATING_CLASS_HISTORY,
    ratings.similar_movies: ratings_sql.SIMILAR_MOVIES,
    streams.stream_rated_movies: ratings_sql.RATED_MOVIES,
    people.actor_ratings: people_sql.ACTOR_RATINGS,
    people.director_actor_pairs: people_sql.DIRECTOR_ACTOR_PAIRS,
    streams.stream_daily_genre_ratings: streaming_sql.DAILY_GENRE_RATINGS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, inputs, query):
    expected = run_sql(STATEMENTS[query], inputs)
    result = query(spark, inputs)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
