"""Test metadata deliveries, feed parsing, ASCII folding and approximate statistics against pure-Python references."""

import csv
import glob
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, isnull, xxhash64

from reelyard.metadata import profiling, queries
from reelyard.metadata.sql import CLEAN_METADATA
from reelyard.plans import crawl as crawl_jobs
from reelyard.plans import metadata as jobs
from reelyard.schemas import CATEGORY_FEATURES, CRAWL_RECORD, METADATA, NUMBER_FEATURES
from reelyard.sources.deliveries import split_deliveries
from reelyard.sources.warehouse import Warehouse
from tests import plain
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    select_columns,
    collect_rows,
    run_sql,
    read_input_rows,
    write_inputs,
)
from tests.odd_rows import START


def read_delivery_records(inputs):
    return plain.parse_delivery_records(
        read_input_rows(inputs, "metadata_files"), METADATA.names
    )


def test_deliveries_are_parsed_with_per_file_headers(spark, inputs, tmp_path):
    expected = read_delivery_records(inputs)
    assert_same_rows(jobs.parse_metadata_files(spark, inputs, str(tmp_path)), expected)
    rejected_rows = Warehouse(spark, str(tmp_path)).rejected_deliveries.read().collect()
    malformed_keys = {
        (row["file_id"], row["record_no"]) for row in expected if not row["well_formed"]
    }
    assert {(row.source_id, row.position) for row in rejected_rows} == malformed_keys


def test_split_deliveries_matches_reference_on_random_input_and_large_fields(spark):
    rng = random.Random(4)
    bodies = [
        "".join(rng.choices('ab,,""\n\r\\ 😀', k=rng.randrange(25)))
        for _ in range(3000)
    ]
    bodies.append('"' + 'a""\n' * 200_000 + '",' + "b\r" * 200_000)
    files = [
        {"file_id": n, "exported_at": START, "content": "x,y\n" + body}
        for n, body in enumerate(bodies)
    ]
    records_df = split_deliveries(
        spark.createDataFrame(make_arrow_table("metadata_files", files)), ["x", "y"]
    )
    assert_same_rows(
        records_df.drop("exported_at", "record"),
        plain.parse_delivery_records(files, ["x", "y"]),
    )


def test_upsert_keeps_latest_delivery_per_title(spark, inputs):
    lines = sorted(
        read_input_rows(inputs, "movie_metadata"), key=lambda line: line["line_no"]
    )
    existing_titles = {row["movie_title"] for row in run_sql(CLEAN_METADATA, inputs)}
    expected = [
        row
        | {
            "action": (
                "kept"
                if row["file_id"] is None
                else "updated" if row["movie_title"] in existing_titles else "inserted"
            )
        }
        for row in plain.load_lines_with_sql(
            CLEAN_METADATA, inputs, lines + read_delivery_records(inputs), "file_id"
        )
    ]
    assert_same_rows(jobs.upsert_metadata(spark, inputs), expected)


def test_incremental_upsert_is_order_independent_and_idempotent(
    spark, odd_inputs, tmp_path
):
    target = str(tmp_path / "target")
    files = sorted(
        read_input_rows(odd_inputs, "metadata_files"),
        key=lambda file: file["exported_at"],
    )
    jobs.load_metadata(spark, odd_inputs, target)
    for batch_no, batch in enumerate([files[9:], files[:9], files[5:]]):
        merged_df = jobs.upsert_metadata(
            spark, write_inputs(tmp_path / str(batch_no), metadata_files=batch), target
        )
    assert merged_df.filter((col("action") == "kept") != isnull("file_id")).isEmpty()
    single_batch_df = jobs.upsert_metadata(spark, odd_inputs)
    assert_same_rows(
        Warehouse(spark, target).traced_metadata().drop("origin", "page_id"),
        single_batch_df.drop("action"),
    )
    assert_same_rows(
        jobs.upsert_metadata(spark, odd_inputs, target),
        single_batch_df.replace("inserted", "updated", "action"),
    )


def test_feed_lines_are_parsed_independently(spark, inputs, tmp_path):
    lines = [
        row
        for row in read_input_rows(inputs, "crawl_feed")
        if row["line"].strip("[], \t\r\n")
    ]
    expected = []
    valid_records = {}
    rejected_lines = []
    for line in lines:
        status, record = plain.parse_feed_line(line["line"])
        lists_to_count = {
            "genre_count": record.get("genres"),
            "cast_size": record.get("cast_info"),
        }
        expected.append(
            {"line_no": line["line_no"], "status": status}
            | {
                name: record.get(name)
                for name in ("movie_imdb_link", "movie_title", "num_voted_users")
            }
            | {
                "director_name": (record.get("director_info") or {}).get(
                    "director_name"
                )
            }
            | {
                name: None if items is None else len(items)
                for name, items in lists_to_count.items()
            }
        )
        if status != "ok":
            rejected_lines.append(
                {"reason": status, "position": line["line_no"], "content": line["line"]}
            )
        elif "movie_imdb_link" in record:
            valid_records[line["line_no"]] = {
                name: record.get(name) for name in CRAWL_RECORD.names
            }

    assert_same_rows(
        crawl_jobs.parse_crawl_feed(spark, inputs, str(tmp_path)), expected
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(
        warehouse.rejected_feed_lines.read().select("reason", "position", "content"),
        rejected_lines,
    )
    stored_records = {
        row.pop("record_id"): row
        for row in collect_rows(warehouse.feed_records.read(bookkeeping=True))
    }
    assert len(stored_records) == len(lines) - len(rejected_lines)
    assert {
        line_no: stored_records[line_no] for line_no in valid_records
    } == valid_records


def test_ascii_export_contains_all_rows_and_columns(spark, odd_inputs, tmp_path):
    changes = {
        (row.line_no, row.column_name): row
        for row in jobs.ascii_fold_metadata(spark, odd_inputs, str(tmp_path)).collect()
    }
    exported_rows = {}
    for path in glob.glob(f"{tmp_path}/ascii_metadata/*/*.csv"):
        with open(path, newline="", encoding="ascii") as file:
            exported_rows |= {int(row["line_no"]): row for row in csv.DictReader(file)}

    for line in read_input_rows(odd_inputs, "movie_metadata"):
        for name, value in select_columns([line], *METADATA.names)[0].items():
            change = changes.get((line["line_no"], name))
            assert (change is None) == (value or "").isascii()
            assert exported_rows[line["line_no"]][name] == (
                change.folded if change else value or ""
            )
            assert (
                change is None
                or change.dropped == value.encode("ascii", "ignore").decode()
            )


def test_vocabulary_size_estimates(spark, inputs):
    lines = read_input_rows(inputs, "movie_metadata")
    expected = []
    for feature in CATEGORY_FEATURES:
        values = list(filter(None, ((line[feature] or "").strip() for line in lines)))
        expected.append(
            (feature, len(values), pytest.approx(len(set(values)), rel=0.05, abs=1))
        )
    assert sorted(queries.approx_vocabulary_sizes(spark, inputs).collect()) == sorted(
        expected
    )


def assert_percentiles(estimates, values):
    values, rank_tolerance = sorted(values), 0.005 * len(values) + 1
    assert [row.percentile for row in estimates] == list(range(1, 100))
    assert [row.value for row in estimates] == sorted(row.value for row in estimates)
    for row in estimates:
        min_rank = bisect_left(values, row.value) + 1
        max_rank = bisect_right(values, row.value)
        assert min_rank <= max_rank and row.known_rows == len(values)
        assert (
            min_rank - rank_tolerance
            <= row.percentile * len(values) / 100
            <= max_rank + rank_tolerance
        )


def test_percentile_estimates(spark, inputs):
    estimates = sorted(queries.approx_feature_quantiles(spark, inputs).collect())
    metadata = run_sql(CLEAN_METADATA, inputs)
    for feature in NUMBER_FEATURES:
        values = [row[feature] for row in metadata if row[feature] is not None]
        assert_percentiles([row for row in estimates if row.feature == feature], values)


def test_percentile_estimates_for_many_values_exceeding_double_precision(spark):
    values_df = spark.range(0, 300_000, numPartitions=5).select(
        xxhash64("id").alias("budget")
    )
    assert_percentiles(
        sorted(profiling.estimate_percentiles(values_df, ["budget"]).collect()),
        values_df.toArrow()[0].to_pylist(),
    )
