"""Test that streaming output matches batch output despite out-of-order rows, multiple micro-batches and a crash."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelyard.plans.crawl import pages_to_metadata
from reelyard.plans.metadata import upsert_metadata
from reelyard.plans.scoring import train_and_score
from reelyard.ratings.sql import RATED_MOVIES
from reelyard.schemas import INPUTS
from reelyard.sources.tables import Table
from reelyard.streaming import jobs
from reelyard.streaming.runner import Pace
from reelyard.streaming.sql import DAILY_GENRE_RATINGS
from tests import plain
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    select_columns,
    run_sql,
    read_input_rows,
    write_csv,
    write_inputs,
)


@pytest.fixture
def troubled_run(spark, odd_inputs, tmp_path, monkeypatch):
    """Stream three files per source, crashing and restarting between the first write and its checkpoint commit."""

    def run(stream_job, *streaming_inputs):
        inputs = {
            name: f"{tmp_path if name in streaming_inputs else odd_inputs}/{name}.parquet"
            for name in INPUTS
        }
        job_args = spark, inputs, str(tmp_path / "target"), Pace(files_per_batch=1)
        original_merge = Table.merge

        def write_input_batch(batch):
            for name in streaming_inputs:
                rows = read_input_rows(odd_inputs, name)
                random.Random(5).shuffle(rows)
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(name, rows[batch::3]),
                    f"{inputs[name]}/{batch}.parquet",
                )

        def merge_and_crash(table, *args, **kwargs):
            original_merge(table, *args, **kwargs)
            if not table.name.startswith("rejected"):
                raise InterruptedError("made-up crash")

        write_input_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Table, "merge", merge_and_crash)
            stream_job(*job_args)
        write_input_batch(1)
        write_input_batch(2)
        return stream_job(*job_args)

    return run


def test_rated_movies(troubled_run, odd_inputs):
    assert_same_rows(
        troubled_run(jobs.stream_rated_movies, "ratings"),
        run_sql(RATED_MOVIES, odd_inputs),
    )


def test_daily_genre_ratings(troubled_run, odd_inputs):
    assert_same_rows(
        troubled_run(jobs.stream_daily_genre_ratings, "ratings"),
        run_sql(DAILY_GENRE_RATINGS, odd_inputs),
    )


def test_pages_to_metadata(spark, troubled_run, odd_inputs):
    assert_same_rows(
        troubled_run(jobs.stream_pages_to_metadata, "title_pages"),
        pages_to_metadata(spark, odd_inputs),
    )


def test_metadata_upserts(spark, troubled_run, odd_inputs):
    expected = upsert_metadata(spark, odd_inputs).drop("action")
    assert_same_rows(
        troubled_run(jobs.stream_metadata_upserts, "metadata_files"), expected
    )


def test_entity_likes(troubled_run, odd_inputs):
    expected = [
        select_columns(history, "entity_id", "likes", "fetched_at")[-1]
        | {
            "readings": len(history),
            "first_likes": history[0]["likes"],
            "peak_likes": max(row["likes"] for row in history),
        }
        for history in plain.get_readings_by_entity(odd_inputs).values()
    ]
    assert_same_rows(troubled_run(jobs.stream_entity_likes, "like_widgets"), expected)


def test_page_widget_pairs(troubled_run, odd_inputs):
    readings = plain.get_readings_by_entity(odd_inputs)
    expected = []
    for page in plain.page_records(odd_inputs):
        title_id = plain.find_id(page["movie_imdb_link"], "tt")
        for widget in readings[title_id]:
            delay = widget["fetched_at"] - page["fetched_at"]
            if timedelta(0) <= delay <= timedelta(minutes=10):
                expected.append(
                    page
                    | widget
                    | {"title_id": title_id, "delay_seconds": delay.seconds}
                )
    pairs = troubled_run(jobs.stream_page_widget_pairs, "title_pages", "like_widgets")
    assert {0, 599, 600} <= {pair["delay_seconds"] for pair in expected}
    assert_same_rows(pairs, select_columns(expected, *pairs.columns))


def test_scoring(spark, troubled_run, odd_inputs):
    last_line_by_title = {
        (row["movie_title"] or "").strip(): row["line_no"]
        for row in read_input_rows(odd_inputs, "upcoming_movies")
    }
    expected = [
        row.asDict() | {"line_no": last_line_by_title[row.movie_title]}
        for row in train_and_score(spark, odd_inputs).collect()
    ]
    assert len(expected) < len(last_line_by_title) - 1
    assert_same_rows(
        troubled_run(jobs.stream_score_upcoming, "upcoming_movies"), expected
    )


@pytest.mark.parametrize("catalogued", [[], [7]])
def test_votes_for_late_arriving_movies_are_retained(
    spark, as_if_large, tmp_path, catalogued
):
    """Most partitions in the first micro-batch have no join matches, but their state must still be committed."""
    all_movies = range(20)
    target = str(tmp_path / "target")
    (tmp_path / "ratings.parquet").mkdir()
    for batch, known_movies in enumerate([catalogued, all_movies]):
        inputs = write_inputs(
            tmp_path,
            movies=[(n,) for n in known_movies],
            links=[(n, "1") for n in known_movies],
        )
        votes = make_arrow_table(
            "ratings", [(batch, movie, 2.0 + batch) for movie in all_movies]
        )
        pq.write_table(votes, tmp_path / f"ratings.parquet/{batch}.parquet")
        result = jobs.stream_rated_movies(spark, inputs, target)
    assert dict(result.select("movieid", "mean_rating").collect()) == dict.fromkeys(
        all_movies, 2.5
    )


def test_ratings_stream_accepts_csv_with_reordered_columns(spark, odd_inputs, tmp_path):
    (tmp_path / "landing").mkdir()
    write_csv(
        tmp_path / "landing/monday.csv",
        ["rating", "source", "movieId"],
        read_input_rows(odd_inputs, "ratings"),
    )
    inputs = {name: f"{odd_inputs}/{name}.parquet" for name in INPUTS} | {
        "ratings": str(tmp_path / "landing")
    }
    assert_same_rows(
        jobs.stream_rated_movies(spark, inputs), run_sql(RATED_MOVIES, odd_inputs)
    )


def test_late_arriving_file_only_inserts_new_titles(spark, empty_inputs, tmp_path):
    landing = tmp_path / "landing"
    target = str(tmp_path / "target")
    inputs = {
        "metadata_files": str(landing),
        "movie_metadata": f"{empty_inputs}/movie_metadata.parquet",
    }
    landing.mkdir()
    (landing / "new.csv").write_text("movie_title,color\nA,new\n")
    jobs.stream_metadata_upserts(spark, inputs, target)
    (landing / "old.csv").write_text("COLOR,MOVIE_TITLE\nold,A\nold,B\n")
    os.utime(landing / "old.csv", (1_000_000, 1_000_000))
    result = jobs.stream_metadata_upserts(spark, inputs, target)
    assert dict(result.select("movie_title", "color").collect()) == {
        "A": "new",
        "B": "old",
    }
