"""Test the collaboration graph against reference implementations, and entity resolution against held-out IDs."""

import os
import random
from collections import Counter, defaultdict
from math import comb

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, sequence, struct, transform

from reelyard.operators.frames import literal_table
from reelyard.people import network, queries
from reelyard.people.identity import ROLES
from reelyard.people.network import compute_centrality
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    measure_shuffle_bytes,
    read_input_rows,
    write_inputs,
)
from tests.plain import find_id, parse_like_count


def get_latest_crews(inputs):
    latest = {}
    for record in sorted(
        read_input_rows(inputs, "crawl_records"), key=lambda record: record["record_id"]
    ):
        links = [actor["actor_link"] for actor in record["cast_info"] or [] if actor]
        links.append((record["director_info"] or {}).get("director_link"))
        latest[find_id(record["movie_imdb_link"], "tt")] = {
            find_id(link, "nm") for link in links
        } - {None}
    return [crew for film, crew in latest.items() if film and crew]


def dense_pagerank(films):
    index = {person: n for n, person in enumerate(set().union(*films))}
    adjacency = np.zeros((len(index), len(index)))
    for crew in films:
        adjacency[np.ix_(*[[index[person] for person in crew]] * 2)] = 1
    np.fill_diagonal(adjacency, 0)
    degrees = adjacency.sum(axis=0)
    transitions = np.where(
        degrees > 0, adjacency / np.maximum(degrees, 1), 1 / len(index)
    )
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions, np.full(len(index), 0.15)
    )

    return [
        {"person_id": person, "neighbours": int(degrees[n]), "score": float(scores[n])}
        for person, n in index.items()
    ]


def make_large_cast_films(num_people, stars):
    """Generate 70 casts. The first `stars` people appear in 30 films each, in pairs; everyone else appears in 4."""
    films = [set() for _ in range(70)]
    for n in range(num_people):
        for crew in random.Random(n // 2 if n < stars else n).sample(
            films, 30 if n < stars else 4
        ):
            crew.add(f"nm{n}")
    return films


def test_centrality_matches_dense_pagerank(spark, inputs):
    assert_same_rows(
        queries.cast_centrality(spark, inputs),
        dense_pagerank(get_latest_crews(inputs)),
        tolerance=1e-7,
    )


def test_centrality_is_exact_and_scales_linearly_with_large_distinct_casts(
    spark, monkeypatch
):
    monkeypatch.setattr("reelyard.operators.overlap.SETS_PER_BLOCK", 20)
    row_counts = []
    for num_people in (800, 1_600):
        credits = [
            (person, f"tt{n}")
            for n, crew in enumerate(make_large_cast_films(num_people, stars=5))
            for person in crew
        ]
        groups, bridges = network._build_overlap_corrections(
            literal_table(spark, credits, "set string, member string")
        )
        row_counts.append(sum(df.count() for df in [*groups, bridges]))
    assert row_counts[1] < 2.2 * row_counts[0]

    films = [*make_large_cast_films(800, stars=5), {"nm0", "nm1", "nm2", "nm9"}]
    rows = [
        (f"tt{n}", None, [{"person_id": person} for person in crew])
        for n, crew in enumerate(films)
    ]
    films_df = literal_table(
        spark,
        rows,
        "film_id string, director_id string, actors array<struct<person_id: string>>",
    )
    assert_same_rows(
        compute_centrality(films_df), dense_pagerank(films), tolerance=1e-7
    )


def test_large_identical_casts_are_not_expanded_into_pairs(spark):
    """A cast of 30,000 would expand to 450 million neighbour pairs, each sharing both films."""
    cast = transform(
        sequence(lit(1), lit(30_000)),
        lambda n: struct(concat(lit("nm"), n).alias("person_id")),
    )
    films_df = (
        spark.range(2)
        .select(concat(lit("tt"), "id"), lit("nm1"), cast)
        .toDF("film_id", "director_id", "actors")
    )
    scores = (
        compute_centrality(films_df).groupBy("neighbours", F.round("score", 7)).count()
    )
    assert scores.collect() == [(29_999, 1.0, 30_000)]


def test_collaboration_groups_match_connected_components(spark, inputs):
    groups = []
    for crew in get_latest_crews(inputs):
        overlapping = [group for group in groups if group[0] & crew]
        merged = crew.union(*(people for people, _ in overlapping)), 1 + sum(
            num_films for _, num_films in overlapping
        )
        groups = [group for group in groups if group not in overlapping] + [merged]
    expected = [
        {
            "person_id": person,
            "group_id": min(people),
            "group_people": len(people),
            "group_films": num_films,
        }
        for people, num_films in groups
        for person in people
    ]
    assert_same_rows(queries.collaboration_groups(spark, inputs), expected)


def test_resolve_people_merges_spelling_variants_and_separates_namesakes(
    spark, as_if_large, tmp_path
):
    # All people and films in this test are fictional.
    directors = [
        ("Søren Vé", "500", 1),
        ("soren  VE\xa0", "520", 2),
        ("Søren Vé", None, 3),
        ("Søren Vé", "40000", 4),
        ("Søren Vé", "41000", 5),
        ("Søren Vé", "7", 9),
        ("Ыва Ян", "10", 6),
        ("Ола Юк", "10", 7),
        ("None", "1", 8),
    ]
    metadata_rows = [
        {
            "line_no": n,
            "director_name": name,
            "director_facebook_likes": likes,
            "movie_imdb_link": f"/tt000000{film}/?x",
        }
        for n, (name, likes, film) in enumerate(directors)
    ]
    director_info = {
        "director_name": "Søren Vé",
        "director_link": "/nm0000001/",
        "director_facebook_likes": "480",
    }
    records = [
        {
            "record_id": 1,
            "movie_imdb_link": "/tt0000009/",
            "director_info": director_info,
        }
    ]
    inputs = write_inputs(
        tmp_path,
        movie_metadata=metadata_rows,
        upcoming_movies=[],
        crawl_records=records,
    )

    resolved = queries.resolve_people(spark, inputs).orderBy("line_no").collect()
    ids = [row.person_id for row in resolved]
    assert [ids.index(person_id) for person_id in ids] == [0, 0, 0, 3, 3, 0, 6, 7]
    assert (ids[0], resolved[1].person_name) == ("nm0000001", "Søren Vé")
    assert [resolved[n].evidence for n in (0, 2, 5)] == ["likes", "name", "film"]


def test_manual_names_are_corrected_to_canonical_spelling(spark, as_if_large, tmp_path):
    # All people in this test are fictional.
    known_people = [("Søren Vékul", "500")] * 2 + [
        ("Sima Vekul", "9000"),
        ("Sima Vekal", "40"),
        ("x" * 9_000, None),
    ]
    cases = {
        ("soren \xa0VE\u0301KUL", "520"): ("Søren Vékul", ""),
        ("Vékul, Søren", None): ("Søren Vékul", "order"),
        ("Vekull Soren", "500"): ("Søren Vékul", "order,letter"),
        ("Sroen Vekul", "7"): ("Søren Vékul", "letter,likes"),
        ("S. Vekul", "9100"): ("Sima Vekul", "initial"),
        ("S. Vekul", "0"): ("Søren Vékul", "initial"),
        ("Sima Vekl", "41"): ("Sima Vekal", "letter"),
        ("Somebody New", "500"): (None, None),
        ("X" * 9_000, None): ("x" * 9_000, ""),
    }

    def make_rows(people):
        return [
            dict(zip(["actor_2_name", "actor_2_facebook_likes"], person), line_no=n)
            for n, person in enumerate(people)
        ]

    inputs = write_inputs(
        tmp_path,
        manual_metadata=make_rows([*cases, ("None", "1")]),
        movie_metadata=make_rows(known_people),
        crawl_records=[],
    )
    corrected = sorted(queries.correct_manual_names(spark, inputs).collect())
    assert [(row.known_name, row.differences) for row in corrected] == list(
        cases.values()
    )


def test_resolve_people_outperforms_name_matching_on_held_out_ids(spark, tmp_path):
    """Flatten half of the crawl records into metadata rows without IDs and use the rest as reference data."""
    records = read_input_rows(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "crawl_records"
    )
    fields_by_line, true_ids = defaultdict(dict), {}
    for record in records[::2]:
        for role, actor in zip(ROLES, filter(None, record["cast_info"] or [])):
            likes = str(parse_like_count(actor["actor_facebook_likes"]))
            fields_by_line[record["record_id"]] |= {
                f"{role}_name": actor["actor_name"],
                f"{role}_facebook_likes": likes,
            }
            true_ids[record["record_id"], role] = find_id(actor["actor_link"], "nm")
    metadata_rows = [
        {"line_no": line_no, **fields} for line_no, fields in fields_by_line.items()
    ]
    inputs = write_inputs(
        tmp_path,
        movie_metadata=metadata_rows,
        upcoming_movies=[],
        crawl_records=records[1::2],
    )

    resolved = (
        queries.resolve_people(spark, inputs)
        .withColumn("name", lower("name"))
        .collect()
    )
    credits = [
        (true_ids[row.line_no, row.role], row)
        for row in resolved
        if true_ids[row.line_no, row.role]
    ]

    def count_pairs(key_fn):
        return sum(
            comb(size, 2)
            for size in Counter(
                key_fn(true_id, row) for true_id, row in credits
            ).values()
        )

    true_positives = count_pairs(lambda true_id, row: (true_id, row.person_id))
    false_positives = count_pairs(lambda _, row: row.person_id) - true_positives
    name_false_positives = count_pairs(lambda _, row: row.name) - count_pairs(
        lambda true_id, row: (true_id, row.name)
    )
    assert true_positives >= 0.98 * count_pairs(lambda true_id, _: true_id)
    assert false_positives < name_false_positives / 2


def test_name_variants_are_not_broadcast_despite_small_source_file(spark, tmp_path):
    # The person in this test is fictional.
    manual_rows, known_rows = (
        [{"line_no": 1, "actor_1_name": name}] for name in ("Sima Vekl", "Sima Vekul")
    )
    inputs = write_inputs(
        tmp_path,
        manual_metadata=manual_rows,
        movie_metadata=known_rows,
        crawl_records=[],
    )
    corrected = queries.correct_manual_names(spark, inputs)
    assert [row.known_name for row in corrected.collect()] == ["Sima Vekul"]
    assert "Broadcast" not in get_executed_plan(corrected)


def test_centrality_does_not_shuffle_ids_every_iteration(spark, monkeypatch):
    monkeypatch.setattr("reelyard.operators.skew.MAX_BROADCAST_BYTES", 50_000)
    actor_expr = (
        "named_struct('person_id', concat('nm', 1000000 + pmod(xxhash64(id, n), 3000)))"
    )
    films_df = spark.range(2_000).selectExpr(
        "concat('tt', 1000000 + id) AS film_id",
        "string(null) AS director_id",
        f"transform(sequence(1, 6), n -> {actor_expr}) AS actors",
    )
    assert (
        measure_shuffle_bytes(spark, lambda: compute_centrality(films_df)) / 12_000
        < 220
    )


def test_centrality_shuffle_size_is_stable_across_block_counts(spark, monkeypatch):
    """Larger tables have more blocks, so per-block messages would increase the shuffle bytes per credit."""
    actor_expr = (
        "named_struct('person_id', concat('nm', 1000000 + pmod(xxhash64(id, n), 6000)))"
    )
    films_df = spark.range(6_000).selectExpr(
        "concat('tt', 1000000 + id) AS film_id",
        "string(null) AS director_id",
        f"transform(sequence(1, 6), n -> {actor_expr}) AS actors",
    )
    results, shuffle_bytes = [], []
    for rows_per_block in (48_000, 6_000):
        monkeypatch.setattr(
            "reelyard.operators.linear.MAX_ROWS_PER_BLOCK", rows_per_block
        )
        shuffle_bytes.append(
            measure_shuffle_bytes(
                spark,
                lambda: results.append(compute_centrality(films_df)) or results[-1],
            )
        )
    assert shuffle_bytes[1] < 1.2 * shuffle_bytes[0]
    assert_same_rows(*results)


def test_centrality_converges_with_reduced_precision_messages(spark, monkeypatch):
    """Mimic a large table: with low-degree nodes across partitions, most credits need one message per iteration."""
    monkeypatch.setattr("reelyard.operators.linear.MAX_NODES_PER_PARTITION", 5_000)
    rng = random.Random(9)
    films = [rng.sample(range(20_000), 6) for _ in range(10_000)]
    rows = [
        (f"tt{n}", None, [{"person_id": f"nm{person}"} for person in crew])
        for n, crew in enumerate(films)
    ]
    films_df = literal_table(
        spark,
        rows,
        "film_id string, director_id string, actors array<struct<person_id: string>>",
    )
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.append(compute_centrality(films_df)) or results[0]
        )
        / 60_000
        < 230
    )

    edges = {(src, dst) for crew in films for src in crew for dst in crew if src != dst}
    people, endpoints = np.unique(list(edges), return_inverse=True)
    sources, targets = endpoints.reshape(-1, 2).T
    degrees, scores = np.bincount(sources), np.ones(len(people))
    for _ in range(200):
        scores = 0.15 + 0.85 * np.bincount(targets, (scores / degrees)[sources])
    expected = [
        {"person_id": f"nm{person}", "neighbours": int(degree), "score": float(score)}
        for person, degree, score in zip(people, degrees, scores)
    ]
    assert_same_rows(results[0], expected, tolerance=1e-8)
