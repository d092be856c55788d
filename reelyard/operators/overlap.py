"""Exact set overlap join: find the pairs of sets that share at least a given number of members.

For each non-hub member, a set receives the list of sets that sort after it, and overlaps are counted within the
partition. Most pairs fall below the threshold and are filtered out without being shuffled as rows. Hubs (members of
very many sets) are excluded from these lists and only looked up for pairs that could reach the threshold with them.

All functions take distinct (set, member) rows, which should be materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    getbit,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from reelyard.operators import skew
from reelyard.operators.frames import (
    materialize,
    materialize_with_metrics,
    alias_columns,
    all_not_null,
    union_all,
)
from reelyard.operators.keyed import top_per_key
from reelyard.operators.skew import (
    HotKeys,
    lookup_join,
    estimate_total_bytes,
    row_bytes,
    salted_join,
)

# Block size for candidate generation. A member that belongs to more sets than this is a hub.
SETS_PER_BLOCK = 1_000

# Subset enumeration is exponential in a set's hub count. Sets above this limit use a slower, equally exact fallback.
MAX_SUBSET_HUBS = 7

# Maximum number of hubs stored inline with a set, as an array of a few kB. Longer lists are looked up hub by hub.
MAX_LISTED_HUBS = 256

# Small enough for a task to count its pairs in memory.
PAIRS_PER_TASK = 1_000_000


def compute_set_sizes(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("set").agg(count("*").alias("size"))


def find_hub_memberships(memberships: DataFrame) -> DataFrame | None:
    """Return hub memberships with counts of `sets` per member and `hubs` per set, or None if there are no hubs."""
    hubs = (
        memberships.groupBy("member")
        .agg(count("*").alias("sets"))
        .filter(col("sets") > SETS_PER_BLOCK)
    )
    hubs, metrics = materialize_with_metrics(
        hubs, bytes=F.sum(row_bytes("member", "sets"))
    )
    if not metrics["bytes"]:
        return None
    hub_rows = materialize(
        lookup_join(memberships, hubs, ["member"], metrics["bytes"]).filter(
            all_not_null("sets")
        )
    )
    return materialize(
        salted_join(
            hub_rows, hub_rows.groupBy("set").agg(count("*").alias("hubs")), ["set"]
        )
    )


def is_hub_heavy() -> Column:
    """Check whether a `find_hub_memberships` row belongs to a set with too many hubs for `enumerate_hub_subsets`."""
    return col("hubs") > MAX_SUBSET_HUBS


def enumerate_hub_subsets(hubs: DataFrame, min_size: int) -> DataFrame:
    """Return (set, subset) for every combination of at least `min_size` hubs of each set that is not hub-heavy.

    Sets that share a subset get the same key, so they can be counted or ranked without generating pairs.
    """
    hub_lists = (
        hubs.filter(~is_hub_heavy())
        .groupBy("set")
        .agg(sort_array(collect_list("member")).alias("members"))
    )
    bitmasks = sequence(lit(1), expr("shiftleft(1, size(members))") - 1)
    subsets = hub_lists.withColumn("bits", explode(bitmasks)).filter(
        bit_count("bits") >= min_size
    )
    return subsets.select(
        "set",
        F.filter("members", lambda _, index: getbit("bits", index) == 1).alias(
            "subset"
        ),
    )


def with_shared_hubs(pairs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add `shared_hubs` to materialized (left, right, left_hubs, right_hubs) rows, probing with the shorter list."""
    left_has_fewer = col("left_hubs") <= col("right_hubs")
    sides = when(left_has_fewer, array("left", "right")).otherwise(
        array("right", "left")
    )
    probes = salted_join(
        pairs.withColumns({"set": sides[0], "other": sides[1]}),
        hubs.select("set", "member"),
        ["set"],
    )
    other_hubs = hubs.select("member", *alias_columns(other=col("set"), held=lit(1)))
    hot_keys = HotKeys(pairs.withColumn("other", sides[1]), ["other"])
    joined = hot_keys.split(probes).join(
        hot_keys.copy(other_hubs), [*hot_keys.join_key, "member"], "left"
    )
    return joined.groupBy(*pairs.columns).agg(count("held").alias("shared_hubs"))


def find_overlapping_pairs(
    memberships: DataFrame,
    min_shared: int,
    hubs: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one (left, right, shared, shared_hubs) row per pair of sets with at least `min_shared` common members.

    Each row also has `left_size`, `right_size`, `left_hubs` and `right_hubs`. Pass the materialized result of
    `compute_set_sizes` as `sizes` to avoid recomputing it.

    If `hubs` (from `find_hub_memberships`) is given, hubs count towards the overlap but generate no candidates, so
    each membership yields at most one block of candidates. The caller must then handle pairs that share only hubs.
    """
    if min_shared < 2:
        raise ValueError("The prefix filter needs an overlap of at least 2")
    skip_hub_only_pairs = hubs is not None
    hubs = hubs if skip_hub_only_pairs else find_hub_memberships(memberships)
    sizes = compute_set_sizes(memberships) if sizes is None else sizes
    profiles = _build_set_profiles(sizes.filter(col("size") >= min_shared), hubs)
    hot_keys = HotKeys(profiles, ["set"], counted="size")

    non_hubs = memberships.filter(all_not_null("set", "member"))
    if hubs is not None:
        hub_counts = materialize(hubs.select("member", "sets").distinct())
        non_hubs = lookup_join(
            non_hubs,
            hub_counts,
            ["member"],
            estimate_total_bytes(hub_counts, *hub_counts.columns),
        )
        non_hubs = non_hubs.filter(isnull("sets")).drop("sets")
    pairs = _count_non_hub_overlaps(non_hubs, profiles, hot_keys, min_shared)
    if hubs is not None and not skip_hub_only_pairs:
        pairs = union_all(pairs, _find_hub_candidates(hubs, min_shared))
        pairs = pairs.groupBy("left", "right").agg(F.max("shared").alias("shared"))
        pairs = hot_keys.on("left").join(
            pairs, _alias_profile_columns(profiles, "left"), shuffle=True
        )

    pairs = _with_right_profile(pairs, profiles, hot_keys)
    pairs = pairs.filter(
        col("shared") + coalesce("shared_hubs", "left_hubs") >= min_shared
    )
    if hubs is not None:
        pairs = materialize(pairs)
        needs_lookup = isnull("shared_hubs")
        pairs = union_all(
            pairs.filter(~needs_lookup),
            with_shared_hubs(pairs.filter(needs_lookup).drop("shared_hubs"), hubs),
        )
    return pairs.withColumn("shared", col("shared") + col("shared_hubs")).filter(
        col("shared") >= min_shared
    )


def _build_set_profiles(sizes: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Return each set's `size`, number of `hubs`, and `hub_list`, which is empty above MAX_LISTED_HUBS."""
    if hubs is None:
        return materialize(sizes.withColumns({"hubs": lit(0), "hub_list": array()}))
    listed_hub = when(col("hubs") <= MAX_LISTED_HUBS, col("member"))
    hub_lists = hubs.groupBy("set").agg(
        *alias_columns(hubs=count("*"), hub_list=collect_list(listed_hub))
    )
    return materialize(
        sizes.join(hub_lists.hint("merge"), "set", "left").fillna(0, "hubs")
    )


def _alias_profile_columns(profiles: DataFrame, end: str) -> DataFrame:
    return profiles.toDF(end, f"{end}_size", f"{end}_hubs", f"{end}_hub_list")


def _count_non_hub_overlaps(
    non_hubs: DataFrame, profiles: DataFrame, hot_keys: HotKeys, min_shared: int
) -> DataFrame:
    """Return (left, right, shared) counts of non-hub members for pairs that could reach `min_shared` with hubs.

    The left set is the one with fewer hubs. Pairs are partitioned by it, so its profile is joined before reshuffling.
    """
    is_hot = col("size") > skew.ROWS_PER_TASK
    enriched = hot_keys.join(
        non_hubs, profiles.select("set", "hubs", is_hot.alias("hot")), shuffle=True
    )
    # Repartition first: a member's rows are few and scattered, so partial aggregation would only enlarge the shuffle.
    by_member = enriched.repartition("member").groupBy("member")
    posting_lists = by_member.agg(
        sort_array(collect_list(struct("hubs", "set", "hot"))).alias("sets")
    )
    posting_lists, metrics = materialize_with_metrics(
        posting_lists.filter("size(sets) > 1").selectExpr(
            "sets.set AS ids", "sets.hot AS hot"
        ),
        pairs=F.sum(size("ids") * (size("ids") - 1) / 2),
        lowest=F.min(array_min("ids")),
        highest=F.max(array_max("ids")),
    )

    suffixes = posting_lists.select(
        "*", posexplode("ids").alias("place", "left")
    ).filter("place < size(ids) - 1")
    suffixes = suffixes.selectExpr(
        "left", "hot[place] AS hot", "slice(ids, place + 2, size(ids)) AS ids"
    )
    # These ids dominate the shuffle size, so downcast them to int if they all fit.
    if all(
        isinstance(metrics[bound], int) and abs(metrics[bound]) < 2**31
        for bound in ("lowest", "highest")
    ):
        suffixes = suffixes.withColumn("ids", col("ids").cast("array<int>"))

    parallelism = non_hubs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(int((metrics["pairs"] or 0) / PAIRS_PER_TASK), parallelism)

    def explode_pairs(df: DataFrame) -> DataFrame:
        right = col("id").cast(non_hubs.schema["set"].dataType).alias("right")
        return df.withColumn("id", explode("ids")).select("left", right)

    # Most pairs occur once, so a sort-based count uses less memory than hash aggregation. The join needs the sort too.
    pair_window = Window.partitionBy("left", "right").orderBy("right")
    regular_pairs = explode_pairs(
        suffixes.filter("not hot").repartition(num_partitions, "left")
    )
    regular_pairs = regular_pairs.withColumns(
        {"shared": count("*").over(pair_window), "copy": row_number().over(pair_window)}
    )
    # A hot set's lists would overload one task, so its pairs are aggregated map-side and then shuffled by pair.
    hot_pairs = (
        explode_pairs(suffixes.filter("hot"))
        .groupBy("left", "right")
        .agg(count("*").alias("shared"))
    )
    pairs = union_all(
        regular_pairs.filter("copy = 1")
        .drop("copy")
        .join(_alias_profile_columns(profiles, "left").hint("merge"), "left"),
        hot_keys.on("left").join(
            hot_pairs,
            _alias_profile_columns(profiles.filter(is_hot), "left"),
            shuffle=True,
        ),
    )
    return pairs.filter(col("shared") + col("left_hubs") >= min_shared)


def _find_hub_candidates(hubs: DataFrame, min_shared: int) -> DataFrame:
    """Return (left, right, shared = 0) for sets that may share enough hubs, oriented as in `_count_non_hub_overlaps`.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): two sets with k common members share one outside
    the k - 1 most frequent of either. The most frequent member thus generates no candidates, however common it is.
    """
    most_frequent = top_per_key(
        hubs, ["set"], [desc("sets"), desc("member")], min_shared - 1
    )
    prefixes = hubs.join(most_frequent, ["set", "member"], "left_anti")
    prefixes = materialize(
        prefixes.select("member", struct("hubs", "set").alias("one"))
    )
    candidates = HotKeys(prefixes, ["member"], SETS_PER_BLOCK).join(
        prefixes, prefixes.toDF("member", "other")
    )
    return candidates.filter("one < other").selectExpr(
        "one.set AS left", "other.set AS right", "0L AS shared"
    )


def _with_right_profile(
    pairs: DataFrame, profiles: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add the right set's size and hub count, and `shared_hubs`, which is null if the hub lists cannot determine it."""
    pairs = hot_keys.on("right").join(
        pairs, _alias_profile_columns(profiles, "right"), shuffle=True
    )
    overlap_size = size(array_intersect("right_hub_list", "left_hub_list"))
    shared_hubs = when(col("left_hubs") == 0, 0).when(
        col("right_hubs") <= MAX_LISTED_HUBS, overlap_size
    )
    return pairs.withColumn("shared_hubs", shared_hubs).drop(
        "left_hub_list", "right_hub_list"
    )
