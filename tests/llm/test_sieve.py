from collections import Counter

import pytest

from reelyard.llm import sieve
from reelyard.llm.near_duplicates import drop_near_duplicates
from reelyard.llm.tables import attach, join_to_texts
from reelyard.operators import skew
from reelyard.operators.frames import literal_table, materialize_as_table
from tests.helpers import get_executed_plan
from tests.llm.corpus import assert_preserves_extra_columns, make_edge_case_documents


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("keys, max_blocks", [(0, 8), (200, 8), (200, 2), (200, 1)])
def test_bloom_join_matches_plain_join_with_empty_sparse_dense_or_skipped_filter(
    spark, monkeypatch, how, keys, max_blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    left_df = literal_table(
        spark,
        [(key, str(key)) for key in [None, 3, *range(1_000)]],
        "key long, text string",
    )
    lookup_keys = [None, 3, *range(0, 1_400, 7)][:keys]
    lookup_df = literal_table(
        spark,
        [(key, n) for n, key in enumerate(lookup_keys + lookup_keys[:5])],
        "key long, note int",
    )
    joined_df = sieve.bloom_filter_join(left_df, lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(lookup_df, "key", how).collect()
    )


def test_bloom_filter_excludes_most_unmatched_rows_from_shuffle(spark):
    left_df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 20)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        left_df, lookup_df, "id", blocks=5_000 // sieve.KEYS_PER_BLOCK
    )
    assert 5_000 <= candidates_df.count() < 5_300
    assert candidates_df.count() + unmatched_df.count() == 100_000


def test_deduplicates_when_duplicate_list_is_too_large_to_broadcast(spark, as_if_large):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 2, 3, 4, 5, 5, None, -8, 9, 2**62]
    )
    assert_preserves_extra_columns(deduplicated_df, rows)


@pytest.mark.parametrize("rows_per_task", [5, 1_000])
def test_large_lookup_is_not_broadcast_despite_small_file_size(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    left_df = spark.range(100).selectExpr("id % 10 AS row_key", "id")
    lookup_df = materialize_as_table(
        spark.range(50).selectExpr("id AS row_key", "1 AS note")
    )
    for joined_df in (
        attach(left_df, lookup_df, ["row_key"]),
        join_to_texts(left_df, lookup_df),
    ):
        assert "SortMergeJoin [row_key" in get_executed_plan(joined_df)
        assert joined_df.count() == 100
