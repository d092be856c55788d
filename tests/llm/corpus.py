"""Small synthetic text corpora for the tests."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelyard.operators.frames import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "size count cell copies document row_key digest node component keepers good log_weight spans findings actions"
    " shard slot ticket ids score host template vector_ block a.b".split()
)


def generate_text(
    seed: int, num_words: int = 60, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n", "en", "a", 4),
    (4, "one", None, "a", 3),
    (5, generate_text(5), "en", None, 1),
    (5, generate_text(5), "en", None, 1),
    (5, generate_text(6), "en", "b", 1),
    (None, generate_text(7), "en", "b", 1),
    (None, generate_text(5), "en", "b", 1),
    (-8, generate_text(8, 150_000), "en", "é", 1),
    (9, "x" * 300_000, "en", "b", 1),
    (2**62, "😀 12 \x00 ß İ", "de", "B", 1),
]


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from tuples (padded with nulls) or plain texts (assigned IDs starting at 0)."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return literal_table(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def assert_preserves_extra_columns(result_df: DataFrame, rows: list) -> None:
    assert result_df.columns[5:] == CONFLICTING_COLUMNS
    assert {row[5:] for row in rows} == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }


def run_duckdb_query(query: str, input_dir: str, table_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return sorted(connection.execute(query).fetchall())
