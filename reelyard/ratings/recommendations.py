"""Top-N movie recommendations without a user-movie cross join.

A user's offset shifts all of their predictions equally, so one global movie ranking applies to every user. Each user
gets the top of that ranking excluding the movies they have rated, at a cost proportional to their own vote count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from reelyard.operators.frames import (
    materialize,
    materialize_with_metrics,
    alias_columns,
    union_all,
)
from reelyard.operators.keyed import top_per_key
from reelyard.operators.ordered import sum_before
from reelyard.operators.skew import lookup_join, row_bytes
from reelyard.ratings.offsets import fit_to_training_votes, predicted_vote


def recommend(ratings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return (userid, rank, movieid, prediction) for each user's `top_n` highest-ranked unrated movies."""
    votes, offsets = fit_to_training_votes(ratings)
    votes = votes.filter(lit(offsets.overall_mean is not None))

    movies = (
        votes.select("movieid")
        .distinct()
        .join(offsets.movies, "movieid", "left")
        .fillna(0.0, "movie_offset")
    )
    movies = materialize(
        movies.select(
            "movieid", "movie_offset", (-col("movie_offset")).alias("handicap")
        )
    )
    ranking = sum_before(movies, [], ["handicap", "movieid"], place=lit(1)).drop(
        "handicap"
    )
    # Truncate the ranking: even the most active user has enough unrated movies above the cutoff, so the rest is unused.
    users, user_metrics = materialize_with_metrics(
        votes.groupBy("userid").count(), most=F.max("count")
    )
    ranking = ranking.filter(col("place") < (user_metrics["most"] or 0) + top_n)
    ranking, ranking_metrics = materialize_with_metrics(
        ranking, bytes=F.sum(row_bytes(*ranking.columns))
    )
    ranking_bytes = ranking_metrics["bytes"] or 0

    ranked_votes = lookup_join(
        votes.select("userid", "movieid"), ranking, ["movieid"], ranking_bytes
    )
    rated_positions = materialize(
        ranked_votes.filter(isnotnull("place")).select("userid", "place")
    )
    unrated_positions = _first_unrated_positions(users, rated_positions, top_n)
    recommended = lookup_join(
        unrated_positions, ranking, ["place"], ranking_bytes
    ).filter(isnotnull("movieid"))
    return recommended.join(offsets.users, "userid", "left").select(
        "userid", "rank", "movieid", predicted_vote(offsets)
    )


def _first_unrated_positions(
    users: DataFrame, rated_positions: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's first `top_n` unrated positions as (userid, place, rank), using the gaps around rated ones."""
    gap_starts = rated_positions.select(
        "userid", *alias_columns(place=col("place") + 1, change=lit(1))
    )
    initial_starts = users.select("userid", *alias_columns(place=lit(0), change=lit(1)))
    deltas = union_all(
        initial_starts, gap_starts, rated_positions.withColumn("change", lit(-1))
    )
    boundaries = (
        deltas.groupBy("userid", "place")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )

    # Gap starts and ends alternate, and the first `top_n` gaps contain enough positions.
    first_boundaries = top_per_key(boundaries, ["userid"], [asc("place")], 2 * top_n)
    gaps = first_boundaries.groupBy("userid", ceil(col("rank") / 2)).agg(
        *alias_columns(
            start=F.min("place"), end=F.max(when(col("change") < 0, col("place")))
        )
    )
    positions = explode(
        sequence("start", least("end", col("start") + top_n) - 1)
    ).alias("place")
    return top_per_key(
        gaps.select("userid", positions), ["userid"], [asc("place")], top_n
    )
