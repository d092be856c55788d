"""Test reports against hand-calculated expected values on a small synthetic movie dataset."""

from datetime import UTC, date, datetime
from math import log, sqrt

import pytest

from reelyard.cli import discover_commands
from reelyard.plans import crawl
from reelyard.sources.warehouse import Warehouse
from tests.helpers import write_inputs

JANUARY = datetime(2016, 1, 31, 23, 59, 59, tzinfo=UTC)
FEBRUARY = datetime(2016, 2, 1, tzinfo=UTC)
CSV_COLUMNS = [
    "movie_title",
    "movie_imdb_link",
    "director_name",
    "actor_1_name",
    "title_year",
    "budget",
    "gross",
]


def make_csv_rows(*rows):
    common_fields = {
        "cast_total_facebook_likes": "1",
        "plot_keywords": "sea| sea|",
        "imdb_score": "6",
    }
    return [
        dict(zip(CSV_COLUMNS, row), line_no=line_no, **common_fields)
        for line_no, row in enumerate(rows, start=1)
    ]


def make_record(record_id, imdb_id, director_id, *actor_ids):
    cast = [
        {"actor_name": f" Actor {n}", "actor_link": f"/name/nm000000{n}/"}
        for n in actor_ids
    ]
    return {
        "record_id": record_id,
        "movie_imdb_link": f"/title/tt000000{imdb_id}/",
        "cast_info": cast,
    } | {"director_info": {"director_link": f"/name/nm000000{director_id}/"}}


def make_page(page_id, title, wrapper="title_wrapper", rest=""):
    return (
        page_id,
        "/title/",
        JANUARY,
        f'<div class="{wrapper}"><h1 itemprop=name>{title}</h1></div>{rest}',
    )


@pytest.fixture(scope="module")
def films(tmp_path_factory):
    """Write the test input tables.

    Movies 1 to 3 are trainable, with rating classes 3, 3 and 5. Movies 4 and 9, with rating classes 1 and 4,
    link to the same IMDb title, which has incomplete metadata.
    """
    cast_html = "<table class=cast_list><tbody><tr class='odd x'><td class=itemprop><a href=/n><span class=itemprop>Ida"
    return write_inputs(
        tmp_path_factory.mktemp("films"),
        movies=[
            *(
                (n, f"Film (199{n})", "A|B|A" if n == 1 else None)
                for n in (1, 2, 3, 4, 5, 9)
            ),
            (6, "One, The (2001) ", "A"),
            (7, "the two (2003)", ""),
            (8, "Unrated", "A"),
        ],
        links=[
            (1, "1"),
            (2, " 002"),
            (3, "3"),
            (4, "4"),
            (5, "5"),
            (6, "tt6"),
            (8, "8"),
            (9, "4"),
        ],
        ratings=[
            (1, 1, 1.0, JANUARY),
            (1, 1, 4.0, FEBRUARY),
            *[(1, 2, 3.0)] * 20,
            *[
                (1, 3, 4.5),
                (1, 4, 1.0),
                (1, 5, 2.0),
                (1, 7, 2.0),
                (1, 8, None),
                (1, 9, 4.0),
            ],
            *[(1, 6, 2.0)] * 20,
        ],
        movie_metadata=make_csv_rows(
            ("The One", "/tt77/?x", "Old", "Old", "1950", "N/A", "1"),
            ("The One\xa0", "/tt1/?x", "Ann", "Cy", "2000", "10", "30"),
            ("The Two", "/tt2/?x", "Ann", "Di", "2000", "10", "10"),
            ("THE ONE", "/tt3/?x", "Bo", "Di", "2002", "40", None),
            ("Four", "/tt4/?x", "Ann", "", "2001", None, "5"),
        ),
        upcoming_movies=make_csv_rows(
            ("Soon", None, "Ann", "Di", "2002"), ("Nameless", None, "New", "", "2020")
        ),
        crawl_records=[
            make_record(1, 1, 9, 5),
            make_record(2, 1, 7, 4, 4),
            make_record(3, 3, 7, 4),
            make_record(4, 2, 7, 5),
        ],
        title_pages=[
            make_page(1, "Same"),
            make_page(2, "Wide", wrapper="title_wrapper wide"),
            make_page(
                3,
                "Cast",
                rest="<span><a href=externalreviews>4 critic</a></span>" + cast_html,
            ),
            (4, "/title/", JANUARY, "<div class=title_wrapper><h1>Unmarked</h1></div>"),
        ],
        like_widgets=[
            (1, "?href=nm0000005", JANUARY, "<p id=u_0_2><span>3 fans"),
            (2, "nm0000004", JANUARY, ""),
        ],
        currency_rates=[],
    )


EXPECTED = {
    "catalog_coverage": [
        ("bad_id", 1, 20, 1 / 9),
        ("incomplete", 2, 2, 2 / 9),
        ("no_metadata", 1, 1, 1 / 9),
        ("trainable", 3, 23, 3 / 9),
        ("unlinked", 1, 1, 1 / 9),
        ("unrated", 1, 0, 1 / 9),
    ],
    "feature_relevance": [
        ("actor_1_name", 2, 2, 0.75, 0.5),
        ("content_rating", 1, 2, None, None),
        ("country", 1, 2, None, None),
        ("director_name", 2, 2, 3.0, 1.0),
        ("genres", 1, 2, None, None),
        ("language", 1, 2, None, None),
    ],
    # Movie 2 is held out. That leaves four classes of one row each, and a matching director or actor doubles a score.
    "categorical_bayes_predictions": [
        (1, "The One", False, 3, 3, 4 / 9),
        (2, "The Two", True, 3, 1, 2 / 8),
        (3, "THE ONE", False, 5, 5, 4 / 7),
        (4, "Four", False, 1, 1, 4 / 11),
        (9, "Four", False, 4, 1, 4 / 11),
    ],
    "naive_bayes_parameters": [
        (
            rating,
            f"{feature}_code",
            1,
            code_sum,
            log(2 / 8),
            log((code_sum + 1) / (sum(code_sums) + 5)),
        )
        for rating, code_sums in [
            (1, [2, 0, 0, 0, 0]),
            (3, [0, 0, 0, 0, 0]),
            (4, [2, 0, 0, 0, 0]),
            (5, [1, 0, 1, 0, 0]),
        ]
        for feature, code_sum in zip(
            ["actor", "content_rating", "director", "genres", "language"], code_sums
        )
    ],
    "upcoming_category_drift": [
        ("actor_1_name", 2, 1, 1, 0.5),
        ("content_rating", 2, 0, 0, 0.0),
        ("director_name", 2, 1, 1, 0.5),
        ("genres", 2, 0, 0, 0.0),
        ("language", 2, 0, 0, 0.0),
    ],
    "match_unlinked_movies": [(6, 1, "The One", 1, 2)],
    "upcoming_track_records": [
        ("Nameless", 0, None, 0, None),
        ("Soon", 4, 2.75, 1, 3.0),
    ],
    "title_collisions": [("The One", 2, 2, 2, 1, 1)],
    "repeated_labels": [(4, 2, 2, 1, 1, 4, True)],
    "budget_returns": [(2000, 2, 1, 10.0, 20.0, 2.0, "The One")],
    "keyword_ratings": [("sea", 5, 3.2, 0.4, 1.0)],
    "score_agreement": [(2000, 5, 6.0, 6.0, 2.0, None)],
    "fill_default_estimates": [
        ("aspect_ratio", 2.35, 0, 5, None, None),
        ("budget", 4_500_000, 3, 2, 10, 10),
        ("duration", 98, 0, 5, None, None),
        ("title_year", 2001, 5, 0, 2000, 2000),
    ],
    "rating_class_history": [
        (1, date(2016, 1, 1), 1, 1, 1.0, 1, False),
        (1, date(2016, 2, 1), 1, 2, 2.5, 3, True),
    ],
    "top_movies_per_genre": [("A", 1, 6, "One, The (2001) ", 20, 2.0)],
    "genre_decade_ratings": [
        ("", "", 8, 47, 118.5 / 47),
        ("", "1990", 6, 26, 76.5 / 26),
        ("", "2000", 2, 21, 2.0),
        ("A", "", 2, 22, 45 / 22),
        ("A", "1990", 1, 2, 2.5),
        ("A", "2000", 1, 20, 2.0),
        ("B", "", 1, 2, 2.5),
        ("B", "1990", 1, 2, 2.5),
    ],
    "actor_ratings": [
        ("nm0000004", "Actor 4", 2, 2, 4.0, 5),
        ("nm0000005", "Actor 5", 1, 1, 3.0, 3),
    ],
    "director_actor_pairs": [("nm0000007", "nm0000004", 2, 2 / 3, 4.0)],
    "repair_page_metadata": [
        ("Cast", "updated", "actor_1_name,num_user_for_reviews", 3, "Ida", 0, 0),
        ("Same", "unchanged", "", 1, "", 0, 0),
        ("Unmarked", "deleted", "", None, None, None, None),
        ("Wide", "inserted", "", 2, "", 0, 0),
    ],
}

FIRST_MOVIE = {
    "latest_vote_ratings": (1, 1, 1, 4.0, 4, 3, True),
    "movie_rating_statistics": (1, 2, 1, 2.5, 2.5, sqrt(4.5), 3),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, films, name):
    rows = sorted(map(tuple, discover_commands()[name](spark, films).collect()))
    assert rows == [pytest.approx(row) for row in EXPECTED[name]]


@pytest.mark.parametrize("name", FIRST_MOVIE)
def test_report_handles_movie_rated_twice_by_same_user(spark, films, name):
    assert tuple(
        min(discover_commands()[name](spark, films).collect())
    ) == pytest.approx(FIRST_MOVIE[name])


def test_repair_is_noop_without_overrides_and_rejects_unknown_selector(spark, films):
    assert {
        row.action
        for row in crawl.repair_page_metadata(spark, films, selectors={}).collect()
    } == {"unchanged"}
    with pytest.raises(ValueError, match="no selector 'titel'"):
        crawl.repair_page_metadata(spark, films, selectors={"titel": "h1"})


def test_plan_site_crawl_overwrites_previous_plan(spark, films, tmp_path):
    crawl.plan_site_crawl(spark, films, str(tmp_path))
    plan = (
        crawl.plan_site_crawl(spark, films, str(tmp_path), "x://s", "w?{}&")
        .orderBy("kind", "position")
        .collect()
    )
    assert [(row.entity_id, row.demand, row.position) for row in plan] == [
        *[("tt0000004", 2, 1), ("tt0000005", 1, 2)],
        *[("nm0000004", 3, 1), ("nm0000007", 3, 2), ("tt0000001", 2, 3)],
        *[("nm0000009", 1, 4), ("tt0000002", 1, 5), ("tt0000003", 1, 6)],
    ]
    assert plan[0].url == "x://s/title/tt0000004/?ref_=fn_tt_tt_1"
    assert plan[2].url == "w?x%3A%2F%2Fs%2Fname%2Fnm0000004%2F&"
    assert sorted(Warehouse(spark, str(tmp_path)).planned_pages.read().collect()) == [
        row[1:] for row in plan[:2]
    ]
