"""The collaboration graph of people who share films, represented as (person, film) rows, never as adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    md5,
    size,
    sort_array,
    when,
)

from reelyard.operators.components import connected_components
from reelyard.operators.frames import (
    symmetrize_pairs,
    materialize,
    materialize_with_metrics,
    alias_columns,
    union_all,
)
from reelyard.operators.linear import solve
from reelyard.operators.overlap import (
    SETS_PER_BLOCK,
    find_hub_memberships,
    enumerate_hub_subsets,
    is_hub_heavy,
    find_overlapping_pairs,
)
from reelyard.operators.skew import HotKeys, salted_join

DAMPING = 0.85


def _build_memberships(films: DataFrame) -> DataFrame:
    """Return distinct (film_id, person_id) rows with the film's number of `people` and lowest id, `first_person`."""
    person_ids = array_distinct(
        array_compact(array_append("actors.person_id", col("director_id")))
    )
    film_people = films.select("film_id", person_ids.alias("ids"))
    enriched = film_people.withColumns(
        {"people": size("ids"), "first_person": array_min("ids")}
    )
    return materialize(enriched.withColumn("person_id", explode("ids")).drop("ids"))


def compute_centrality(films: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each person's degree (`neighbours`) and PageRank `score`, scaled to a mean of 1.

    In an undirected graph, score / neighbours solves a symmetric linear system, which takes far fewer iterations
    than power iteration. Each film enters the system as a group that connects every pair of its people once.
    """
    memberships = _build_memberships(films)
    film_groups = memberships.select(
        *alias_columns(
            node=col("person_id"),
            group=col("film_id"),
            times=lit(1),
            size=col("people"),
        )
    )
    corrections, bridges = _build_overlap_corrections(
        memberships.select("person_id", "film_id").toDF("set", "member")
    )
    groups = union_all(film_groups, *corrections)
    links = materialize(
        groups.withColumns({"weight": lit(1), "strength": col("times")})
    )

    neighbours = col("neighbours")
    degrees = links.groupBy("node").agg(
        F.sum(col("times") * (col("size") - 1)).alias("neighbours")
    )
    equations = degrees.withColumns(
        {"diagonal": greatest(neighbours, lit(1)), "target": lit(1)}
    )
    people, metrics = materialize_with_metrics(
        equations, alone=avg((neighbours == 0).cast("int"))
    )

    # Dangling nodes redistribute their rank uniformly, which increases every node's restart term.
    restart = (1 - damping) / (1 - damping * (metrics["alone"] or 0))
    score = restart * col("diagonal") * col("x")
    solution = people.join(solve(people, links, bridges=bridges, scale=damping), "node")
    return solution.select(
        col("node").alias("person_id"), neighbours, score.alias("score")
    )


def _build_overlap_corrections(
    filmographies: DataFrame,
) -> tuple[list[DataFrame], DataFrame | None]:
    """Build (node, group, times, size) groups and bridges between them so that several shared films count as one edge.

    People who share a non-hub film are corrected pairwise. Hubs (very large films) are corrected by
    inclusion-exclusion: people who share two form a group with multiplicity -1, those who share three +1, and so on.
    """
    hubs = find_hub_memberships(filmographies)
    pair_corrections = find_overlapping_pairs(filmographies, 2, hubs).select(
        explode(array("left", "right")).alias("node"),
        (greatest("shared_hubs", lit(1)) - col("shared")).alias("times"),
        *alias_columns(group=concat("left", "right"), size=lit(2)),
    )
    if hubs is None:
        return [pair_corrections], None

    sign = 2 * (size("subset") % 2) - 1
    subsets = enumerate_hub_subsets(hubs, 2).select(
        *alias_columns(node=col("set"), group=array_join("subset", "+"), times=sign)
    )
    groups = [pair_corrections, _with_group_sizes(materialize(subsets))]
    if hubs.filter(is_hub_heavy()).isEmpty():
        return groups, None
    hub_heavy_corrections, bridges = _build_hub_heavy_corrections(
        hubs.filter(col("hubs") > 1)
    )
    return [*groups, hub_heavy_corrections], bridges


def _with_group_sizes(members: DataFrame) -> DataFrame:
    return salted_join(
        members, members.groupBy("group").agg(count("*").alias("size")), ["group"]
    )


def _build_hub_heavy_corrections(hubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build corrections for pairs in which either person has too many hub films for inclusion-exclusion.

    People with identical hub films form a cohort, and each hub-heavy cohort is bridged to every cohort with which
    it shares multiple films. Each person joins just two groups: the cohort with its bridges and the cohort without.
    """
    people = hubs.groupBy(col("set").alias("node")).agg(
        sort_array(collect_list("member")).alias("films")
    )
    people = materialize(
        people.withColumns(
            {"group": md5(array_join("films", "+")), "hubs": size("films")}
        )
    )
    cohorts = materialize(
        people.groupBy("group", "hubs", "films").agg(count("*").alias("size"))
    )

    cohort_films = cohorts.select("group", "hubs", explode("films").alias("film"))
    heavy_cohort_films = cohort_films.filter(is_hub_heavy()).select(
        "film", col("group").alias("other")
    )
    shared_films = HotKeys(cohort_films, ["film"], SETS_PER_BLOCK).join(
        cohort_films, heavy_cohort_films
    )
    by_pair = shared_films.filter(
        ~is_hub_heavy() | (col("group") < col("other"))
    ).groupBy("group", "other")
    overlapping_pairs = by_pair.agg((1 - count("*")).alias("factor")).filter(
        col("factor") < 0
    )
    bridges = materialize(symmetrize_pairs(overlapping_pairs, "group", "other"))

    neighbour_sizes = salted_join(
        bridges, cohorts.select(col("group").alias("other"), "size"), ["other"]
    )
    by_cohort = union_all(
        cohorts.withColumn("factor", lit(1)), neighbour_sizes
    ).groupBy("group")
    bridged = by_cohort.agg(
        *alias_columns(
            name=col("group"), times=lit(1), size=F.sum(col("factor") * col("size"))
        )
    )
    multiplicity = when(is_hub_heavy(), -col("hubs")).otherwise(-1)
    unbridged = cohorts.select(
        "group",
        "size",
        *alias_columns(name=concat("group", lit(" alone")), times=multiplicity),
    )
    joined = salted_join(
        people.select("node", "group"), union_all(bridged, unbridged), ["group"]
    )
    return joined.select("node", col("name").alias("group"), "times", "size"), bridges


def find_collaboration_groups(films: DataFrame) -> DataFrame:
    """Assign each person to a connected component of the collaboration graph, identified by its lowest person_id."""
    memberships = _build_memberships(films)
    components = connected_components(
        memberships.select("person_id", "first_person").toDF("node", "other")
    )

    # Attribute each film to its `first_person` so that it is counted only once in its component.
    film_count = count_if(col("person_id") == col("first_person"))
    people = memberships.groupBy("person_id").agg(film_count.alias("films"))
    assignments = people.join(
        components.toDF("person_id", "component"), "person_id", "left"
    )
    members = materialize(
        assignments.withColumn("component", coalesce("component", "person_id"))
    )
    groups = members.groupBy("component").agg(
        *alias_columns(
            group_id=F.min("person_id"),
            group_people=count("*"),
            group_films=F.sum("films"),
        )
    )
    return salted_join(members, groups, ["component"]).select(
        "person_id", "group_id", "group_people", "group_films"
    )
