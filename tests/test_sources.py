"""Test that CSV and JSON inputs match Parquet, and that tables tolerate failed and replayed writes."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, unix_seconds

from reelyard.operators.frames import literal_table
from reelyard.schemas import BIGINT, CRAWL_RECORD, METADATA, TEXT, struct
from reelyard.sources import paths, tables, versions
from reelyard.sources.csv_files import read_csv
from reelyard.sources.inputs import read_input
from reelyard.sources.tables import Table
from tests.helpers import assert_same_rows, select_columns, read_input_rows, write_csv

SAMPLE_SCHEMA = struct(key=TEXT, amount=BIGINT)


def make_sample_df(spark, *rows):
    return literal_table(spark, rows, SAMPLE_SCHEMA)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        '\ufeffGenres,extra,movieId,TITLE\r\nDrama,x,1,"A ""B"", C\\"\r\n,y,two,\xa0Ø\r\n'.encode()
    )
    movies = read_input(spark, str(tmp_path), "movies").orderBy("title")
    assert movies.collect() == [(1, 'A "B", C\\', "Drama"), (None, "\xa0Ø", None)]


def test_ratings_accept_unix_timestamps(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        f"userId,movieId,rating,Timestamp\n1,2,3.5,1451606400\n1,3,4,{'9' * 18}\n"
    )
    ratings = read_input(spark, str(tmp_path), "ratings").select(
        "rating", unix_seconds("rated_at")
    )
    assert ratings.collect() == [(3.5, 1451606400), (4.0, None)]


def test_csv_types_are_inferred_when_enabled(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b,c\n1,2.5,x\n")
    assert [
        dtype for _, dtype in read_csv(spark, str(tmp_path), infer_types=True).dtypes
    ] == ["int", "double", "string"]


def test_missing_input_or_key_column_raises(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,film,rating\n1,2,3\n")
    with pytest.raises(ValueError, match="movieid"):
        read_input(spark, str(tmp_path), "ratings")
    with pytest.raises(FileNotFoundError, match="links.csv"):
        read_input(spark, str(tmp_path), "links")


def test_metadata_line_numbers_are_consecutive_across_files(
    spark, as_if_large, odd_inputs, tmp_path
):
    rows = read_input_rows(odd_inputs, "movie_metadata")
    (tmp_path / "movie_metadata.csv").mkdir()
    for start, end in ((0, 20), (20, 150), (150, 200)):
        write_csv(
            tmp_path / f"movie_metadata.csv/part {start:03d}.csv",
            METADATA.names[::-1],
            rows[start:end],
        )
    expected = [
        {name: value or None for name, value in row.items()}
        | {"line_no": row["line_no"] + 1}
        for row in rows
    ]
    assert_same_rows(read_input(spark, str(tmp_path), "movie_metadata"), expected)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "crawl_feed.json").write_text("".join(f"{n}\n" for n in range(1, 2001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        feed = read_input(spark, str(tmp_path), "crawl_feed")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(feed.collect()) == [(n, str(n)) for n in range(1, 2001)]


def test_currency_rates_are_read_without_header(spark, tmp_path):
    (tmp_path / "currency_rates.csv").write_bytes(b"AAA,0.5\r\nBBB,n/a\r\nAAA,0.25\r\n")
    assert sorted(read_input(spark, str(tmp_path), "currency_rates").collect()) == [
        (1, "AAA", 0.5),
        (3, "AAA", 0.25),
    ]


JSON_LAYOUTS = {
    "lines": lambda records: "\n".join(map(json.dumps, records)),
    "array on one line": json.dumps,
    "array with a record per line": lambda records: "["
    + ",\n".join(map(json.dumps, records))
    + "\n]",
    "indented array": lambda records: json.dumps(records, indent=1),
}


@pytest.mark.parametrize("layout", JSON_LAYOUTS)
def test_records_are_read_from_json_lines_or_an_array(
    spark, odd_inputs, tmp_path, layout
):
    records = select_columns(
        read_input_rows(odd_inputs, "crawl_records"), *CRAWL_RECORD.names
    )
    raw_records = [
        records[0] | {"genres": "not a list", "num_voted_users": "many"},
        *records[1:],
    ]
    (tmp_path / "crawl_records.json").write_text(JSON_LAYOUTS[layout](raw_records))
    records[0] |= {"genres": None, "num_voted_users": None}
    expected = [record | {"record_id": n} for n, record in enumerate(records, start=1)]
    assert_same_rows(read_input(spark, str(tmp_path), "crawl_records"), expected)


def make_numbered_records(start_id, count):
    cast = [{"actor_name": '{An} "actor"'}]
    return [
        {"movie_title": f"Film {n}", "cast_info": cast, "record_id": n}
        for n in range(start_id, start_id + count)
    ]


def read_ids_and_rejects(spark, input_dir):
    rejects = []
    records = read_input(
        spark, str(input_dir), "crawl_records", lambda df: rejects.extend(df.collect())
    )
    return dict(records.select("movie_title", "record_id").collect()), " ".join(
        row.content for row in rejects
    )


@pytest.mark.parametrize("layout", JSON_LAYOUTS)
def test_truncated_first_record_is_rejected_without_losing_others(
    spark, tmp_path, layout
):
    text = JSON_LAYOUTS[layout](make_numbered_records(961, 40))
    cut_start = text.index("961")
    cut_end = text.index("}", text.index("record_id")) + 1
    (tmp_path / "crawl_records.json").write_text(text[:cut_start] + text[cut_end:])
    ids, rejected = read_ids_and_rejects(spark, tmp_path)
    assert ids == {f"Film {n}": n for n in range(962, 1001)}
    assert "".join(rejected.split()) == '{"movie_title":"Film'


def test_reads_mixed_json_layouts_and_assigns_missing_ids(spark, tmp_path):
    records_dir = tmp_path / "crawl_records.json"
    records_dir.mkdir()
    for n, serialize in enumerate(JSON_LAYOUTS.values()):
        (records_dir / f"part {n}.json").write_text(
            "not JSON\n" * (n == 0) + serialize(make_numbered_records(10 * n, 10))
        )
    (records_dir / "restarted.json").write_text(
        '\ufeff[{"movie_title": "Film 40"}][{"movie_title": "Film 41"}, 7]'
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        ids, rejected = read_ids_and_rejects(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert ids == {f"Film {n}": n for n in range(42)}
    assert sorted(rejected.split()) == ["7", "JSON", "not"]


@pytest.mark.parametrize(
    "cell, is_split", [('a "quoted", cell', True), ('two",\nlines', False)]
)
def test_csv_is_split_unless_it_has_multiline_fields(spark, tmp_path, cell, is_split):
    rows = [
        {"movie_title": str(n), "genres": cell if n == 900 else '",'}
        for n in range(1, 1001)
    ]
    write_csv(tmp_path / "movie_metadata.csv", ["movie_title", "genres"], rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert (read_csv(spark, str(tmp_path)).rdd.getNumPartitions() > 1) == is_split
        actual = read_input(spark, str(tmp_path), "movie_metadata").select(
            "line_no", "movie_title", "genres"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        actual, [row | {"line_no": int(row["movie_title"])} for row in rows]
    )


def test_metadata_files_use_modification_time_as_exported_at(spark, tmp_path):
    (tmp_path / "monday.csv").write_bytes(b"movie_title\r\nA\r\n")
    os.utime(tmp_path / "monday.csv", (1_000_000, 1_000_000))
    file = read_input(
        spark, {"metadata_files": str(tmp_path)}, "metadata_files"
    ).first()
    assert (file.content, file.exported_at.timestamp(), Path(file.file_path).name) == (
        "movie_title\r\nA\r\n",
        1_000_000,
        "monday.csv",
    )


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_special_characters_round_trip_in_every_format(spark, tmp_path, file_format):
    texts = [
        "",
        None,
        " a ",
        "a,b",
        '"',
        '""',
        "a\\",
        'a\\"',
        "a\r\nb",
        "\r",
        "\n\n",
        "\x00",
        "\ufeffx",
        "#x",
        "\xa0",
        "😀",
    ]
    df = make_sample_df(spark, *zip(texts, range(len(texts))))
    table = Table(spark, str(tmp_path), SAMPLE_SCHEMA, file_format=file_format)
    table.overwrite(df)
    assert_same_rows(table.read(), df)


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), SAMPLE_SCHEMA, key=["key"])
    assert not table.exists() and table.read().collect() == []
    table.overwrite(make_sample_df(spark, ("a", 1)))

    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(1).select(
                raise_error("stopped").cast("string").alias("key"),
                col("id").alias("amount"),
            )
        )
    uncommitted_version = table.overwrite(make_sample_df(spark, ("half", 0)))
    Path(uncommitted_version.path, versions.SUCCESS_MARKER).unlink()
    assert table.read().collect() == [("a", 1)]

    table.merge(make_sample_df(spark, ("a", 0), ("b", 2), (None, 3)))
    assert sorted(table.read().collect()) == [("a", 0), ("b", 2)]


def test_tagged_merges_are_idempotent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 2)
    table = Table(spark, str(tmp_path), SAMPLE_SCHEMA, key=["key"], additive=True)
    for tag in "ABACDEB":
        table.merge(make_sample_df(spark, ("total", 1), (tag, 1)), tag=tag)
    assert dict(table.read().collect()) == dict.fromkeys("ABCDE", 1) | {"total": 5}
    assert table.current()[0].kind == "snapshot"
    with pytest.raises(ValueError):
        table.merge(make_sample_df(spark), tag="../elsewhere")


def test_small_merges_do_not_rewrite_large_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CHANGES", 3)
    table = Table(spark, str(tmp_path), SAMPLE_SCHEMA, key=["key"], additive=True)
    snapshot = table.overwrite(
        spark.range(20_000).selectExpr("string(id) AS key", "xxhash64(id) AS amount")
    )
    for _ in range(12):
        table.merge(make_sample_df(spark, ("total", 1)), unique=True)
    assert table.current()[0] == snapshot and len(table.current()) <= 4
    assert (
        table.read().count(),
        table.read().filter("key = 'total'").first().amount,
    ) == (20_001, 12)


def test_latest_version_lookup_does_not_scan_history(spark, tmp_path, monkeypatch):
    folder = versions.VersionedFolder(spark, str(tmp_path))
    for _ in range(100):
        latest = folder.next_version()
    paths.write_text_file(spark, f"{latest.path}/{versions.SUCCESS_MARKER}")
    exists_calls, original_exists = [], paths.exists
    monkeypatch.setattr(
        paths,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(paths, "list_names")
    assert (
        folder.current() == [latest] and latest.number == 100 and len(exists_calls) < 20
    )


def test_tombstones_survive_compaction(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        SAMPLE_SCHEMA,
        ["key"],
        ["line"],
        struct(line=BIGINT),
        deleted_without="amount",
    )
    table.merge(make_sample_df(spark, ("a", None)).withColumn("line", lit(2)))
    table.compact()
    table.merge(make_sample_df(spark, ("a", 5), ("b", 6)).withColumn("line", lit(1)))
    assert table.read().collect() == [("b", 6)]
    assert [version.number for version in table.superseded()] == [1]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        paths.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
