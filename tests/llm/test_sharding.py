import random
import zlib
from collections import Counter, defaultdict

from reelyard.llm.queries import balanced_shards
from reelyard.llm.sharding import assign_shards, equal_text_links, write_shards
from reelyard.operators.frames import literal_table
from tests.helpers import get_executed_plan, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    mean_shard_size = sum(row.size for row in assignments) / num_shards
    max_doc_size = max(row.size for row in assignments)
    assert {row.shard for row in assignments} <= set(range(num_shards))
    for shard in range(num_shards):
        rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert sum(row.size for row in rows) <= 1.01 * mean_shard_size + max_doc_size


def test_duplicate_texts_are_colocated_and_shard_sizes_are_balanced(
    spark, sample_inputs
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(sample_inputs, "documents")
    }
    assignments_df = balanced_shards(spark, sample_inputs)
    assignments = assignments_df.collect()
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    assert sorted(row[:3] for row in assignments) == [
        (n, len(texts[n]) + 1, zlib.crc32(texts[n])) for n in sorted(texts)
    ]
    assert_shards_balanced_and_contiguous(assignments, 16)
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert max(map(len, shards_by_text.values())) == 1
    assert max(shard_sizes.values()) < 1.04 * min(shard_sizes.values())
    assert not any(
        keyword in get_executed_plan(assignments_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_label_propagation_keeps_edge_cut_low_when_all_shards_are_full(spark):
    """All documents are linked, in 100 clusters of 6, so they can only change shards by swapping with others."""
    edges = [
        (n, n - n % 6 + offset)
        for n in range(600)
        for offset in random.Random(n).sample(range(6), 4)
    ]
    edges_df = literal_table(
        spark, [*edges, (1, None), (2, 10_000)], "doc_id long, other long"
    )
    assignments = assign_shards(
        make_documents(spark, ["text"] * 600), edges_df, shards=4, max_rounds=4
    ).collect()
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert_shards_balanced_and_contiguous(assignments, 4)
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in edges
    ) < 0.15 * len(edges)


def test_oversized_group_fills_one_shard_and_overflows(spark, as_if_large):
    docs_df = make_documents(
        spark, [generate_text(n if n % 2 else 0, 10) for n in range(300)]
    )
    assignments = assign_shards(docs_df, equal_text_links(docs_df), shards=4).collect()
    assert_shards_balanced_and_contiguous(assignments, 4)
    assert (
        max(Counter(row.shard for row in assignments if row.doc_id % 2 == 0).values())
        > 65
    )


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    assignments_df = assign_shards(docs_df, equal_text_links(docs_df), shards=3)
    assignments = assignments_df.collect()
    assert_shards_balanced_and_contiguous(assignments, 3)
    assert [row[1:3] for row in assignments if row.doc_id in (1, 2)] == [(1, 0), (1, 0)]

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert {(row.doc_id, row.shard, row.slot) for row in written_rows} == {
        (r.doc_id, r.shard, r.slot) for r in assignments
    }


def test_handles_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert assign_shards(docs_df, equal_text_links(docs_df)).collect() == []
