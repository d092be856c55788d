import csv
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelyard.schemas import INPUTS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_input_rows(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named input's schema from dicts, or from tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(INPUTS[name].names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(INPUTS[name]))


def write_inputs(folder: Path, **tables: list) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_csv(path: Path, header: list[str], rows: list[dict]) -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [header, *([row.get(name.lower()) for name in header] for row in rows)]
        )


def run_sql(query: str, input_dir: str, **table_overrides: list) -> list[dict]:
    """Run a DuckDB query over the tables in `input_dir`, optionally overriding some with in-memory rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in INPUTS and path.stem not in table_overrides:
                connection.read_parquet(str(path)).create_view(path.stem)
        for name, rows in table_overrides.items():
            connection.register(name, make_arrow_table(name, rows))
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def select_columns(rows: list[dict], *column_names: str) -> list[dict]:
    return [{name: row[name] for name in column_names} for row in rows]


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within `tolerance`."""

    def sort_rows(rows):
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [
                repr(value)
                for _, value in sorted(row.items())
                if not isinstance(value, float)
            ],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        floats_within_tolerance = {
            name: value
            for name, value in actual_row.items()
            if isinstance(value, float)
            and expected_row.get(name) is not None
            and math.isclose(
                value, expected_row[name], rel_tol=tolerance, abs_tol=tolerance
            )
        }
        assert actual_row == expected_row | floats_within_tolerance
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Return the total size in bytes of the shuffle files that a job writes in a local session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    finished = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: job().write.format("noop").mode("overwrite").save()
        )
        # Poll, because Spark deletes the shuffle files of completed stages while the job is still running.
        while not finished:
            finished = wait([future], timeout=0.2).done
            for file in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
    future.result()
    return sum(file_sizes.values())
