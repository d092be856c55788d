"""Test the rating models and sketches against dense linear algebra solutions and exact counts."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import islice
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import array_append, col, explode, floor, lit, when

from reelyard.functions.sql import tags
from reelyard.operators import overlap
from reelyard.ratings import queries, similarity, sketches
from reelyard.ratings.offsets import (
    adjust_for_rater_bias,
    fit_to_training_votes,
    predict_held_out_votes,
)
from reelyard.ratings.recommendations import recommend
from reelyard.ratings.similarity import find_similar_movies
from reelyard.ratings.sql import SIMILAR_MOVIES
from reelyard.sources.inputs import read_input
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    select_columns,
    collect_rows,
    run_sql,
    measure_shuffle_bytes,
    read_input_rows,
)


def read_non_null_ratings(inputs):
    return [
        row for row in read_input_rows(inputs, "ratings") if row["rating"] is not None
    ]


def test_adjusted_ratings_match_exact_ridge_solution(spark, as_if_large, odd_inputs):
    votes = read_non_null_ratings(odd_inputs)
    terms = sorted(
        {(key, vote[key]) for vote in votes for key in ("userid", "movieid")}
    )
    design = np.array(
        [[vote[key] == value for key, value in terms] for vote in votes], dtype=float
    )
    ratings = np.array([vote["rating"] for vote in votes])
    offsets = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(terms)),
        design.T @ (ratings - ratings.mean()),
    )
    expected = [
        {
            "movieid": value,
            "rating_count": int(indicator.sum()),
            "mean_rating": float(ratings @ indicator / indicator.sum()),
            "adjusted_rating": float(ratings.mean() + offset),
        }
        for (key, value), indicator, offset in zip(terms, design.T, offsets)
        if key == "movieid"
    ]
    assert_same_rows(
        queries.bias_adjusted_ratings(spark, odd_inputs), expected, tolerance=1e-8
    )


def test_personal_model_outperforms_mean_baseline_on_held_out_votes(
    spark, sample_inputs
):
    ratings_by_pair = defaultdict(list)
    for vote in read_non_null_ratings(sample_inputs):
        ratings_by_pair[vote["userid"], vote["movieid"]].append(vote["rating"])
    holdout_pairs = {
        (user, movie)
        for user, movie in ratings_by_pair
        if int(hashlib.md5(f"17:{user}:{movie}".encode()).hexdigest()[:8], 16) % 10 == 9
    }
    train_users, train_movies = map(set, zip(*(ratings_by_pair.keys() - holdout_pairs)))
    expected = [
        {
            "userid": user,
            "movieid": movie,
            "rating": fmean(ratings_by_pair[user, movie]),
            "cold": user not in train_users or movie not in train_movies,
        }
        for user, movie in holdout_pairs
    ]

    predictions = collect_rows(queries.personal_rating_model(spark, sample_inputs))
    assert_same_rows(
        select_columns(predictions, "userid", "movieid", "rating", "cold"), expected
    )
    assert all(0.5 <= row["prediction"] <= 5 for row in predictions)
    train_mean = fmean(
        fmean(ratings_by_pair[pair]) for pair in ratings_by_pair.keys() - holdout_pairs
    )
    mse = fmean((row["prediction"] - row["rating"]) ** 2 for row in predictions)
    assert mse < 0.7**2 * fmean(
        (train_mean - row["rating"]) ** 2 for row in predictions
    )


def test_recommendations_are_top_unrated_movies(spark, inputs):
    ratings = read_input(spark, inputs, "ratings")
    _, model = fit_to_training_votes(ratings)
    movie_offsets = Counter(
        dict(model.movies.select("movieid", "movie_offset").collect())
    )
    user_offsets = Counter(dict(model.users.collect()))
    rated_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    for vote in read_non_null_ratings(inputs):
        rated_by_user[vote["userid"]].add(vote["movieid"])
    ranked_movies = sorted(
        set().union(*rated_by_user.values()), key=lambda movie: -movie_offsets[movie]
    )
    for row in sorted(queries.recommend_movies(spark, inputs).collect()):
        recs_by_user[row.userid].append(row)

    def predict(user, movies):
        return [
            min(max(model.overall_mean + user_offsets[user] + movie_offsets[n], 0.5), 5)
            for n in movies
        ]

    assert recs_by_user.keys() <= rated_by_user.keys()
    for user, rated_movies in rated_by_user.items():
        top_scores = predict(
            user,
            islice((movie for movie in ranked_movies if movie not in rated_movies), 10),
        )
        movies = [row.movieid for row in recs_by_user[user]]
        assert [row.rank for row in recs_by_user[user]] == list(
            range(1, len(set(movies) - rated_movies) + 1)
        )
        assert (
            [row.prediction for row in recs_by_user[user]]
            == pytest.approx(top_scores)
            == predict(user, movies)
        )


@pytest.mark.parametrize("block, subset_hubs", [(3, 0), (12, 3), (25, 7)])
def test_similar_movies_are_exact_across_hub_thresholds(
    spark, odd_inputs, monkeypatch, block, subset_hubs
):
    monkeypatch.setattr(overlap, "SETS_PER_BLOCK", block)
    monkeypatch.setattr(overlap, "MAX_SUBSET_HUBS", subset_hubs)
    rng = random.Random(block)
    votes = [
        (user, movie, 3.0)
        for user in range(60)
        for movie in rng.sample(range(80), 3 + user**3 // 5_000)
    ]
    actual = find_similar_movies(
        spark.createDataFrame(make_arrow_table("ratings", votes))
    )
    assert_same_rows(actual, run_sql(SIMILAR_MOVIES, odd_inputs, ratings=votes))


@pytest.mark.parametrize("block, first_movie", [(1_000, -20), (12, 2**31 - 20)])
def test_similar_movies_with_nulls_duplicates_and_extreme_ids(
    spark, odd_inputs, monkeypatch, block, first_movie
):
    """A null user ID counts toward a movie's audience size, but not toward its overlap with other movies."""
    monkeypatch.setattr(overlap, "SETS_PER_BLOCK", block)
    monkeypatch.setattr(overlap, "MAX_LISTED_HUBS", 2)
    monkeypatch.setattr("reelyard.operators.skew.ROWS_PER_TASK", 8)
    rng = random.Random(block)
    movies = range(first_movie, first_movie + 40)
    votes = [
        (user, movie, 3.0)
        for user in range(40)
        for movie in rng.sample(movies, 1 + user**2 // 90)
    ]
    votes += (
        votes[::3]
        + [(None, movie, 4.0) for movie in movies[::2]]
        + [(0, movie, None) for movie in movies]
    )
    votes += [(user, None, 2.0) for user in range(40)]
    actual = find_similar_movies(
        spark.createDataFrame(make_arrow_table("ratings", votes))
    )
    assert_same_rows(actual, run_sql(SIMILAR_MOVIES, odd_inputs, ratings=votes))


@pytest.mark.parametrize(
    "circle, hubs_per_movie, fans_per_series", [(8, 5, 0), (70, 12, 20)]
)
def test_candidate_pairs_do_not_grow_quadratically(
    spark, monkeypatch, circle, hubs_per_movie, fans_per_series
):
    """Each movie samples raters from a circular window over 70 hub users. Each fan rates one 12-movie series."""
    monkeypatch.setattr(overlap, "SETS_PER_BLOCK", 20)
    original_materialize = similarity.materialize
    candidate_counts = []

    def materialize_and_count(df):
        df = original_materialize(df)
        candidate_counts[-1] += df.count() if "right" in df.columns else 0
        return df

    monkeypatch.setattr(similarity, "materialize", materialize_and_count)
    for num_movies in (1_500, 3_000):
        rng = random.Random(num_movies)
        sampled_hubs = [
            rng.sample(range(n, n + circle), hubs_per_movie) for n in range(num_movies)
        ]
        votes = [
            (-1 - user % 70, n, 3.0)
            for n, users in enumerate(sampled_hubs)
            for user in users
        ]
        votes += [
            (n // 12 * 100 + fan, n, 3.0)
            for n in range(num_movies)
            for fan in range(fans_per_series)
        ]
        candidate_counts.append(0)
        find_similar_movies(spark.createDataFrame(make_arrow_table("ratings", votes)))
    assert candidate_counts[1] < 3 * candidate_counts[0]


def test_users_who_rated_all_movies_are_not_expanded_into_pairs(spark):
    """Four users rated all 50,000 movies, so over a billion pairs qualify. Movies 2n and 2n + 1 share a fifth user."""
    users = explode(
        array_append(lit([-1, -2, -3, -4]).cast("array<bigint>"), floor(col("id") / 2))
    )
    ratings = spark.range(50_000).select(
        col("id").alias("movieid"), users.alias("userid"), lit(3.0).alias("rating")
    )
    similar = (
        find_similar_movies(ratings).filter("movieid = 777").orderBy("rank").collect()
    )
    assert [(row.similar_movieid, row.shared_users) for row in similar] == [
        (776, 5),
        *((n, 4) for n in range(9)),
    ]


def test_approx_rater_counts_are_within_tolerance(spark, inputs):
    exact_sql = f"""
        SELECT genre, coalesce(year, 'all') AS period, count(*) AS rating_count, count(DISTINCT userid) AS raters
        FROM (SELECT userid, year(rated_at AT TIME ZONE 'UTC')::text AS year, unnest({tags("genres")}) AS genre
              FROM ratings JOIN movies USING (movieid) WHERE rating IS NOT NULL AND rated_at IS NOT NULL)
        GROUP BY GROUPING SETS ((genre, year), (genre))"""
    expected = {
        tuple(row.values())[:3]: pytest.approx(row["raters"], rel=0.05, abs=2)
        for row in run_sql(exact_sql, inputs)
    }
    assert {
        row[:3]: row.raters
        for row in queries.approx_raters_by_genre(spark, inputs).collect()
    } == expected


def assert_finds_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {
        movie for movie in exact_counts if exact_counts[movie] >= 0.002 * total
    } <= {row.movieid for row in actual}
    for row in actual:
        assert exact_counts[row.movieid] >= 0.001 * total
        assert abs(row.rating_count - exact_counts[row.movieid]) <= 0.001 * total
        assert row.total_ratings == total


def test_most_rated_finds_heavy_hitters(spark, inputs):
    exact_counts = Counter(vote["movieid"] for vote in read_non_null_ratings(inputs))
    assert_finds_heavy_hitters(
        queries.approx_most_rated(spark, inputs).collect(), exact_counts
    )


def test_most_rated_when_cardinality_exceeds_sketch_capacity(spark):
    """Movie -1 has exactly 0.2% of the rows and movie -2 just under 0.1%; all others have one row."""
    movie_id = (
        when(col("id") % 500 == 0, -1)
        .when(col("id") % 1002 == 1, -2)
        .otherwise(col("id"))
    )
    ratings = spark.range(0, 500_000, numPartitions=7).select(
        movie_id.alias("movieid"), lit(3.0).alias("rating")
    )
    exact_counts = Counter(ratings.toArrow()["movieid"].to_pylist())
    assert_finds_heavy_hitters(sketches.most_rated(ratings).collect(), exact_counts)


LARGE_VOTE_COUNT = 40_000


@pytest.fixture
def many_votes(spark, monkeypatch):
    """Return a factory for random votes by `num_users` users on 4,000 movies, too many movies to broadcast."""
    monkeypatch.setattr("reelyard.operators.skew.MAX_BROADCAST_BYTES", 50_000)
    return lambda num_users: spark.range(LARGE_VOTE_COUNT).selectExpr(
        f"id % {num_users} AS userid",
        "pmod(xxhash64(id), 4000) AS movieid",
        "double(1 + pmod(hash(id), 5)) AS rating",
    )


def test_recommend_shuffle_size_per_vote_is_bounded(spark, many_votes):
    assert (
        measure_shuffle_bytes(spark, lambda: recommend(many_votes(6_000)))
        / LARGE_VOTE_COUNT
        < 90
    )


def test_bias_adjustment_does_not_shuffle_rows_every_iteration(spark, many_votes):
    assert (
        measure_shuffle_bytes(spark, lambda: adjust_for_rater_bias(many_votes(6_000)))
        / LARGE_VOTE_COUNT
        < 80
    )


def test_pairs_below_min_overlap_are_not_shuffled_as_rows(spark, many_votes):
    """Each vote contributes to about 50 movie pairs, almost none of which have three shared users."""
    assert (
        measure_shuffle_bytes(spark, lambda: find_similar_movies(many_votes(400)))
        / LARGE_VOTE_COUNT
        < 140
    )


def test_qualifying_pairs_are_not_reshuffled_to_join_audience_sizes(spark, monkeypatch):
    """All 319,600 pairs of 800 movies qualify through three shared users. A fourth user is a hub."""
    monkeypatch.setattr(overlap, "SETS_PER_BLOCK", 800)
    votes = [
        (user, movie, 3.0) for user in range(4) for movie in range(800 + (user == 0))
    ]
    ratings = spark.createDataFrame(make_arrow_table("ratings", votes))
    assert (
        measure_shuffle_bytes(spark, lambda: find_similar_movies(ratings)) / 319_600
        < 25
    )


def test_vote_prediction_does_not_shuffle_rows_every_iteration(spark, many_votes):
    assert (
        measure_shuffle_bytes(spark, lambda: predict_held_out_votes(many_votes(6_000)))
        / LARGE_VOTE_COUNT
        < 70
    )


def test_bias_adjustment_shuffle_size_is_stable_across_block_counts(
    spark, many_votes, monkeypatch
):
    """Larger tables have more blocks, so per-block messages would increase the shuffle bytes per vote."""
    results, shuffle_bytes = [], []
    for rows_per_block in (LARGE_VOTE_COUNT, LARGE_VOTE_COUNT // 12):
        monkeypatch.setattr(
            "reelyard.operators.linear.MAX_ROWS_PER_BLOCK", rows_per_block
        )
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark,
                lambda: results.append(adjust_for_rater_bias(many_votes(6_000)))
                or results[-1],
            )
        )
    assert shuffle_bytes[1] < 1.2 * shuffle_bytes[0]
    assert_same_rows(*results)


def test_vote_prediction_checkpoints_votes_only_once(spark, many_votes, monkeypatch):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpoints = []
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpoints.append(original_checkpoint(df)) or checkpoints[-1],
    )
    predict_held_out_votes(many_votes(6_000))
    assert sum(df.count() > LARGE_VOTE_COUNT / 2 for df in checkpoints) == 1
