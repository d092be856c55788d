"""End-to-end batch job tests covering text file ingestion, failure recovery, reruns and the CLI."""

import json
from collections import defaultdict
from pathlib import Path
from statistics import fmean

import pytest

from reelyard import cli
from reelyard.metadata.sql import CLEAN_METADATA, CLEAN_UPCOMING
from reelyard.models.sql import SCORING_FEATURES
from reelyard.plans import all_stages, crawl, metadata, ratings, sql, statements
from reelyard.schemas import CRAWL_RECORD, METADATA, UPCOMING
from reelyard.sources.warehouse import Warehouse
from tests import plain
from tests.helpers import (
    assert_same_rows,
    select_columns,
    run_sql,
    read_input_rows,
    write_csv,
    write_inputs,
)
from tests.odd_rows import START


@pytest.fixture(scope="module")
def text_inputs(odd_inputs, tmp_path_factory):
    """Write the edge-case rows as the raw CSV and JSON files a user would supply, and return their directory."""
    input_dir = tmp_path_factory.mktemp("text")
    headers = {
        "movies": ["movieId", "title", "genres"],
        "ratings": ["userId", "movieId", "rating", "timestamp"],
        "links": ["otherId", "imdbId", "movieId"],
        "movie_metadata": sorted(METADATA.names),
        "upcoming_movies": sorted(UPCOMING.names),
    }
    for name, header in headers.items():
        write_csv(input_dir / f"{name}.csv", header, read_input_rows(odd_inputs, name))
    for name in ("title_pages", "like_widgets"):
        lines = [
            json.dumps(row, default=lambda ts: ts.isoformat())
            for row in read_input_rows(odd_inputs, name)
        ]
        (input_dir / f"{name}.json").write_text("\n".join(lines))
    (input_dir / "crawl_records.json").write_text(
        json.dumps(
            select_columns(
                read_input_rows(odd_inputs, "crawl_records"), *CRAWL_RECORD.names
            )
        )
    )
    (input_dir / "currency_rates.csv").write_text(
        "".join(
            f"{row['code']},{row['rate']}\n"
            for row in read_input_rows(odd_inputs, "currency_rates")
        )
    )
    return str(input_dir)


def flatten_records_with_sql(inputs, records):
    records_with_ids = [record | {"record_id": n} for n, record in enumerate(records)]
    return sorted(
        run_sql(sql.FLAT_RECORDS, inputs, crawl_records=records_with_ids),
        key=lambda row: row["record_id"],
    )


def test_pipeline_from_text_files_resumes_after_interruption(
    spark, odd_inputs, text_inputs, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(all_stages, "store_metadata", interrupt)
        all_stages.run_all_stages(spark, text_inputs, str(tmp_path))
    (tmp_path / "metadata/00000001-snapshot").mkdir()
    (tmp_path / "metadata/00000001-snapshot/part-0.parquet").write_text("half written")

    counts = dict(
        all_stages.run_all_stages(spark, text_inputs, str(tmp_path)).collect()
    )
    assert all(
        len(list(tmp_path.glob(f"{stage}/*/_SUCCESS"))) == 1
        for stage in all_stages.STAGES
    )
    assert json.loads((tmp_path / "metadata/_table.json").read_text())["key"] == [
        "movie_title"
    ]
    accuracies, preview, _ = capsys.readouterr().out.split("+\n\n")
    assert (accuracies.count("\n|"), preview.count("\n|")) == (
        1 + 3,
        1 + 20,
    ) and "accuracy" in accuracies

    pages = plain.page_records(odd_inputs)
    flat_records = flatten_records_with_sql(
        odd_inputs, read_input_rows(odd_inputs, "crawl_records") + pages
    )
    lines = plain.to_flat_file_rows(
        read_input_rows(odd_inputs, "movie_metadata") + flat_records
    )
    expected = {
        "rated_movies": run_sql(sql.STORED_RATED_MOVIES, odd_inputs),
        "crawl_urls": run_sql(sql.CRAWL_URLS, odd_inputs),
        "page_records": pages,
        "flat_records": flat_records,
        "metadata": run_sql(CLEAN_METADATA, odd_inputs, movie_metadata=lines),
        "upcoming": run_sql(CLEAN_UPCOMING, odd_inputs),
        "labelled": run_sql(sql.LABELLED_MOVIES, odd_inputs, movie_metadata=lines),
        "predictions": run_sql(SCORING_FEATURES, odd_inputs),
    }
    assert counts == {stage: len(rows) for stage, rows in expected.items()}
    for stage in ("metadata", "upcoming", "labelled"):
        assert_same_rows(
            getattr(Warehouse(spark, str(tmp_path)), stage).read(), expected[stage]
        )


def test_crawl_can_be_skipped_and_backfilled(spark, odd_inputs, text_inputs, tmp_path):
    csv_inputs = {
        name: f"{text_inputs}/{name}.csv"
        for name in ("movies", "ratings", "links", "movie_metadata", "upcoming_movies")
    }
    counts = dict(
        all_stages.run_all_stages(
            spark, csv_inputs, str(tmp_path), skip_crawl=True
        ).collect()
    )
    assert (counts["page_records"], counts["flat_records"]) == (0, 0)
    assert counts["labelled"] == len(run_sql(sql.LABELLED_MOVIES, odd_inputs))

    resumed = Warehouse(spark, str(tmp_path))
    baseline = Warehouse(spark)
    for warehouse in (resumed, baseline):
        all_stages.run_all_stages(spark, odd_inputs, warehouse.location)
    for stage in ("metadata", "labelled", "predictions"):
        assert_same_rows(
            getattr(resumed, stage).read(), getattr(baseline, stage).read()
        )

    untitled_ids = [
        row.source_id
        for row in resumed.flat_records.read(True).collect()
        if not (row[0] or "").strip()
    ]
    rejected_rows = (
        resumed.rejected_metadata.read().filter("position IS NULL").collect()
    )
    assert untitled_ids and sorted(row.source_id for row in rejected_rows) == sorted(
        untitled_ids
    )


def test_flat_export_can_be_loaded_as_metadata(
    spark, odd_inputs, text_inputs, tmp_path
):
    crawl.flatten_crawl_records(spark, text_inputs, str(tmp_path))
    export_path = Warehouse(spark, str(tmp_path)).flat_export.current()[-1].path
    lines = plain.to_flat_file_rows(
        flatten_records_with_sql(
            odd_inputs, read_input_rows(odd_inputs, "crawl_records")
        )
    )
    assert_same_rows(
        metadata.load_metadata(spark, {"movie_metadata": export_path}),
        run_sql(CLEAN_METADATA, odd_inputs, movie_metadata=lines),
    )


def test_untitled_rows_are_quarantined_with_raw_values(spark, odd_inputs, tmp_path):
    metadata.load_metadata(spark, odd_inputs, str(tmp_path))
    rejected_by_line_no = {
        row.position: json.loads(row.content)
        for row in Warehouse(spark, str(tmp_path)).rejected_metadata.read().collect()
    }
    untitled_rows = [
        row
        for row in read_input_rows(odd_inputs, "movie_metadata")
        if not (row["movie_title"] or "").strip()
    ]
    assert rejected_by_line_no == {
        row["line_no"]: {
            name: value for name, value in row.items() if value is not None
        }
        for row in untitled_rows
    }


def test_crawl_url_export_overwrites_previous_export(
    spark, sample_inputs, odd_inputs, tmp_path
):
    ratings.export_crawl_urls(spark, sample_inputs, str(tmp_path))
    expected = run_sql(sql.CRAWL_URLS, odd_inputs)
    assert_same_rows(
        ratings.export_crawl_urls(spark, odd_inputs, str(tmp_path), single_file=True),
        expected,
    )
    (export_file,) = Path(
        Warehouse(spark, str(tmp_path)).crawl_urls.current()[-1].path
    ).glob("*.json")
    assert_same_rows(
        list(map(json.loads, export_file.read_text().splitlines())),
        [{"imdbid": row["url"]} for row in expected],
    )


def test_incremental_ratings_load_is_idempotent(spark, odd_inputs, tmp_path):
    target = str(tmp_path / "target")
    rating_rows = read_input_rows(odd_inputs, "ratings")
    catalog = {name: read_input_rows(odd_inputs, name) for name in ("movies", "links")}
    batches = [
        write_inputs(tmp_path / str(n), ratings=rating_rows[n::3], **catalog)
        for n in range(3)
    ]
    ratings.load_rated_movies(spark, batches[0], target)
    first_run_df = ratings.apply_ratings_load(spark, batches[1], target, "monday")
    ratings.apply_ratings_load(spark, batches[2], target, "tuesday")
    assert_same_rows(
        ratings.apply_ratings_load(spark, batches[1], target, "monday"), first_run_df
    )
    assert_same_rows(
        Warehouse(spark, target).rated_movies.read(),
        run_sql(sql.STORED_RATED_MOVIES, odd_inputs),
    )


def test_refresh_after_full_load_does_not_double_count_ratings(
    spark, odd_inputs, tmp_path
):
    ratings.load_rated_movies(spark, odd_inputs, str(tmp_path))
    for _ in range(2):
        refreshed_df = ratings.refresh_rated_movies(spark, odd_inputs, str(tmp_path))
        assert_same_rows(refreshed_df, run_sql(sql.RATING_CHANGES, odd_inputs))


def test_malformed_json_is_quarantined_once_across_reruns(spark, odd_inputs, tmp_path):
    (tmp_path / "records.json").write_text(
        '{"movie_title": "Cu\n{"record_id": 7, "movie_title": "Whole"}'
    )
    inputs = {
        "crawl_records": f"{tmp_path}/records.json",
        "currency_rates": f"{odd_inputs}/currency_rates.parquet",
    }
    for _ in range(2):
        flat_df = crawl.flatten_crawl_records(spark, inputs, str(tmp_path))
    assert flat_df.select("record_id", "movie_title").collect() == [(7, "Whole")]
    (rejected_row,) = Warehouse(spark, str(tmp_path)).rejected_json.read().collect()
    assert (Path(rejected_row.source).name, rejected_row.content) == (
        "records.json",
        '{"movie_title": "Cu',
    )


def test_sql_rating_outlook_joins_warehouse_tables(spark, odd_inputs, tmp_path, capsys):
    outlook_df = statements.sql_rating_outlook(spark, odd_inputs, str(tmp_path))
    assert "mean_prediction" in capsys.readouterr().out
    predictions = dict(Warehouse(spark, str(tmp_path)).predictions.read().collect())
    upcoming = [
        row | {"rating": predictions.get(row["movie_title"])}
        for row in run_sql(CLEAN_UPCOMING, odd_inputs)
    ]
    stars_by_genre = defaultdict(lambda: ([], []))
    for source_index, rows in enumerate(
        [run_sql(sql.LABELLED_MOVIES, odd_inputs), upcoming]
    ):
        for row in (row for row in rows if row["rating"] is not None):
            for genre in set(row["genres"].split("|")) - {""}:
                stars_by_genre[genre][source_index].append(row["rating"])
    assert {row.genre: [row[1:3], row[3:]] for row in outlook_df.collect()} == {
        genre: [(len(stars), fmean(stars) if stars else None) for stars in by_source]
        for genre, by_source in stars_by_genre.items()
    }


def test_cli_accepts_site_root_and_selectors(spark, odd_inputs, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "target"))
    html = "<h2>Moved title</h2><span itemprop=director><a href=/d>"
    pages = [(1, "/title/tt0000001/", START, html + "<span>Someone")]
    page_inputs = write_inputs(
        tmp_path / "moved", title_pages=pages, like_widgets=[], currency_rates=[]
    )
    options = ["--target", warehouse.location, "--site-root", "https://other.example"]
    cli.main(["export_crawl_urls", "--inputs", odd_inputs, *options])
    cli.main(["extract_title_records", "--inputs", page_inputs, *options])
    cli.main(
        [
            "pages_to_metadata",
            "--inputs",
            page_inputs,
            *options,
            "--selectors",
            "movie_title=h2",
        ]
    )
    assert {
        row.imdbid.split("/title/")[0] for row in warehouse.crawl_urls.read().collect()
    } == {"https://other.example"}
    assert (
        warehouse.page_records.read().first().director_info.director_link
        == "https://other.example/d"
    )
    assert [row.movie_title for row in warehouse.metadata.read().collect()] == [
        "Moved title"
    ]


def test_cli_loads_and_queries_tables_by_name(
    spark, odd_inputs, text_inputs, tmp_path, capsys
):
    target = str(tmp_path / "target")
    output = str(tmp_path / "output")
    cli.main(
        [
            "load_upcoming",
            "--input",
            f"upcoming_movies={text_inputs}/upcoming_movies.csv",
            "--target",
            target,
        ]
    )
    assert "movie_title" in capsys.readouterr().out
    cli.main(
        [
            "sql",
            "--target",
            target,
            "--statement",
            "SELECT * FROM upcoming",
            "--output",
            output,
        ]
    )
    assert_same_rows(spark.read.parquet(output), run_sql(CLEAN_UPCOMING, odd_inputs))
