"""Item-item movie similarity based on the users who rated each movie.

A user who rated n movies generates O(n^2) pairs, so the most active users (hubs) are excluded from the initial
candidate generation. Neighbours that share only hubs are searched in ascending order of audience size and pruned once
they cannot reach a movie's top k. The result is exact. The search remains quadratic only among movies that each have
many hubs, similar audience sizes, and no better neighbours through non-hub users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bitwise_not,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    size,
    struct,
    when,
)

from reelyard.operators import overlap
from reelyard.operators.frames import (
    symmetrize_pairs,
    materialize,
    materialize_as_table,
    alias_columns,
    union_all,
)
from reelyard.operators.keyed import top_per_key
from reelyard.operators.ordered import sum_before
from reelyard.operators.skew import HotKeys, salted_join
from reelyard.ratings.stars import drop_null_ratings

# Growth factor between successive page sizes when paginating a hub's movies.
PAGE_GROWTH = 32


def find_similar_movies(
    ratings: DataFrame, top_k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each movie's `top_k` nearest neighbours by Jaccard similarity of their audiences.

    Only pairs with at least `min_shared` common users qualify.
    """
    audiences = materialize(
        drop_null_ratings(ratings)
        .select("movieid", "userid")
        .distinct()
        .toDF("set", "member")
    )
    hubs = overlap.find_hub_memberships(audiences)
    sizes = materialize(overlap.compute_set_sizes(audiences))

    best = _rank_neighbours(
        _symmetrize_overlaps(
            overlap.find_overlapping_pairs(audiences, min_shared, hubs, sizes)
        ),
        top_k,
    )
    if hubs is not None:
        # Hub-only neighbours require at least `min_shared` hubs, so results for movies with fewer are already final.
        best = materialize(best)
        is_final = col("left_hubs") < min_shared
        hubs = materialize(
            salted_join(hubs.filter(col("hubs") >= min_shared), sizes, ["set"])
        )
        pairs = union_all(
            best.filter(~is_final),
            _find_neighbours_by_subsets(hubs, sizes, top_k, min_shared),
        )
        reranked = _add_hub_heavy_pairs(
            _deduplicate_and_rank(pairs, sizes, top_k), hubs, sizes, top_k, min_shared
        )
        best = union_all(best.filter(is_final), reranked)
    output_names = {
        "left": "movieid",
        "right": "similar_movieid",
        "shared": "shared_users",
    }
    return best.select(
        "left", "rank", "right", "shared", "merit.similarity"
    ).withColumnsRenamed(output_names)


def _symmetrize_overlaps(pairs: DataFrame) -> DataFrame:
    """Return each pair from `find_overlapping_pairs` in both directions."""
    side_structs = [
        f"struct({side} AS id, {side}_size AS size, {side}_hubs AS hubs) AS {side}"
        for side in ("left", "right")
    ]
    return symmetrize_pairs(
        pairs.selectExpr(*side_structs, "shared"), "left", "right"
    ).selectExpr(
        "left.id AS left",
        "right.id AS right",
        "shared",
        "left.size AS left_size",
        "right.size AS right_size",
        "left.hubs AS left_hubs",
    )


def _similarity_sort_key(shared: Column, right_size: Column, right: Column) -> Column:
    """Build the sort key for ranking a movie's neighbours. Higher values rank first."""
    similarity = shared / (col("left_size") + right_size - shared)
    return struct(
        *alias_columns(
            similarity=similarity,
            shared=shared.cast("bigint"),
            precedence=bitwise_not(right),
        )
    )


def _deduplicate_and_rank(pairs: DataFrame, sizes: DataFrame, top_k: int) -> DataFrame:
    """Deduplicate (left, right, shared) rows and rank neighbours. A pair's maximum `shared` is its true overlap."""
    pairs_with_sizes = pairs = materialize(
        pairs.groupBy("left", "right").agg(F.max("shared").alias("shared"))
    )
    hot_keys = HotKeys(
        pairs.select(explode(array("left", "right")).alias("set")), ["set"]
    )
    for side in ("left", "right"):
        pairs_with_sizes = hot_keys.on(side).join(
            pairs_with_sizes, sizes.toDF(side, f"{side}_size")
        )
    return _rank_neighbours(pairs_with_sizes, top_k)


def _rank_neighbours(pairs_with_sizes: DataFrame, top_k: int) -> DataFrame:
    """Return each movie's top neighbours, given one (left, right, shared, left_size, right_size) row per pair."""
    scored = pairs_with_sizes.withColumn(
        "merit", _similarity_sort_key(col("shared"), col("right_size"), col("right"))
    )
    return top_per_key(scored, ["left"], [desc("merit")], top_k)


def _find_neighbours_by_subsets(
    hubs: DataFrame, sizes: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Generate candidate pairs by joining movies on their hub subsets.

    For the same shared hubs, smaller audiences rank higher, so only the `top_k` + 1 smallest per subset are needed.
    The extra candidate allows for a self-match.
    """
    subsets = materialize(
        overlap.enumerate_hub_subsets(hubs, min_shared).join(sizes, "set")
    )
    candidates = top_per_key(subsets, ["subset"], [asc("size"), asc("set")], top_k + 1)
    pairs = salted_join(
        subsets, candidates.select("subset", col("set").alias("right")), ["subset"]
    )
    return pairs.filter("set != right").select(
        "right", *alias_columns(left=col("set"), shared=size("subset"))
    )


def _add_hub_heavy_pairs(
    best: DataFrame, hubs: DataFrame, sizes: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Add pairs in which either movie has too many hubs for subset enumeration, paginating each hub's movies.

    A pair is found through its rarest shared hub, so the `remaining` count at that hub bounds its shared hubs.
    """
    if hubs.filter(overlap.is_hub_heavy()).isEmpty():
        return best
    postings = sum_before(
        hubs.withColumn("rarity", -col("sets")),
        ["set"],
        ["rarity", "member"],
        commoner=lit(1),
    )
    postings = postings.withColumns(
        {"remaining": col("commoner") + 1, "busy": overlap.is_hub_heavy()}
    )
    postings = postings.filter(col("remaining") >= min_shared)
    postings = sum_before(postings, ["member", "busy"], ["size", "set"], smaller=lit(1))
    postings = materialize(
        postings.withColumn("page", floor(log(float(PAGE_GROWTH), col("smaller") + 1)))
    )

    for page in range(postings.agg(F.max("page")).first()[0] + 1):
        best = materialize_as_table(best)
        candidates = materialize(
            _find_candidate_pairs(
                postings, postings.filter(col("page") == page), best, top_k
            )
        )
        if not candidates.isEmpty():
            overlaps = overlap.with_shared_hubs(candidates, hubs).withColumnRenamed(
                "shared_hubs", "shared"
            )
            best = _deduplicate_and_rank(
                union_all(best, overlaps.filter(col("shared") >= min_shared)),
                sizes,
                top_k,
            )
    return best


def _find_candidate_pairs(
    postings: DataFrame, page: DataFrame, best: DataFrame, top_k: int
) -> DataFrame:
    """Return pairs whose right movie is in `page` and could outrank the left movie's current k-th neighbour."""
    thresholds = best.filter(col("rank") == top_k).select(
        col("left").alias("set"), col("merit").alias("to_beat")
    )
    probes = salted_join(postings, thresholds, ["set"], "left").select(
        "member",
        "to_beat",
        explode(array_distinct(array(lit(True), ~col("busy")))).alias("busy"),
        *alias_columns(
            left=col("set"),
            left_size=col("size"),
            left_hubs=col("hubs"),
            left_remaining=col("remaining"),
        ),
    )

    # The page's minimum audience size and maximum remaining hub count give an upper bound on any of its scores.
    page_bounds = page.groupBy("member", "busy").agg(
        *alias_columns(first=F.min(struct("size", "set")), remaining=F.max("remaining"))
    )
    max_shared = least("left_remaining", "remaining")
    min_id = when(col("size") >= max_shared, col("set")).otherwise(-(2**63))
    can_reach_top_k = isnull("to_beat") | (
        _similarity_sort_key(max_shared, greatest("size", max_shared), min_id)
        > col("to_beat")
    )

    hot_keys = HotKeys(postings, ["member"], overlap.SETS_PER_BLOCK)
    join_key = [*hot_keys.join_key, "busy"]
    probes = hot_keys.split(probes)
    active_probes = probes.join(
        hot_keys.copy(page_bounds.select("member", "busy", "first.*", "remaining")),
        join_key,
    ).filter(can_reach_top_k)
    pairs = (
        active_probes.select(probes.columns)
        .join(hot_keys.copy(page), join_key)
        .filter(can_reach_top_k)
        .filter("left != set")
    )
    return pairs.select(
        "left", "left_hubs", *alias_columns(right=col("set"), right_hubs=col("hubs"))
    ).distinct()
