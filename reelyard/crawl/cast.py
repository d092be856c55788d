"""Rank each record's cast by likes. The cast is an array column, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_add,
)

from reelyard.functions.measures import like_count
from reelyard.operators.frames import alias_columns

TOP_ACTORS = 3


def cast_or_empty(column: str = "cast_info") -> Column:
    """Return the cast array, or an empty array if it is null."""
    return coalesce(column, array())


def ranked_cast(column: str = "cast_info") -> Column:
    """Return (likes, earliness, name) structs sorted by likes descending. Ties keep their original order."""

    def to_sort_struct(actor: Column, index: Column) -> Column:
        likes = like_count(actor["actor_facebook_likes"])
        return struct(
            *alias_columns(likes=likes, earliness=-index, name=actor["actor_name"])
        )

    return sort_array(transform(cast_or_empty(column), to_sort_struct), asc=False)


def total_likes(ranked_actors: Column) -> Column:
    return aggregate(
        ranked_actors["likes"],
        lit(0).cast("bigint"),
        lambda total, likes: try_add(total, likes),
    )


def actor_at_rank(ranked_actors: Column, rank: int) -> Column:
    """Return the actor at the given 1-based rank, or null if the rank is out of range."""
    return get(ranked_actors, rank - 1)


def with_top_cast(records: DataFrame) -> DataFrame:
    """Replace `cast_info` with its total likes and the names and likes of its three most liked actors."""
    ranked_actors = col("cast_info")
    columns = {"cast_total_facebook_likes": total_likes(ranked_actors)}
    for rank in range(1, TOP_ACTORS + 1):
        columns[f"actor_{rank}_name"] = actor_at_rank(ranked_actors, rank)["name"]
        columns[f"actor_{rank}_facebook_likes"] = actor_at_rank(ranked_actors, rank)[
            "likes"
        ]
    return (
        records.withColumn("cast_info", ranked_cast())
        .withColumns(columns)
        .drop("cast_info")
    )
