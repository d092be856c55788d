import random
from collections import Counter

import pytest

from reelyard.llm.mixing import MixConfig, mix_sources, plan_mix
from reelyard.llm.queries import source_mix
from tests.helpers import get_executed_plan, read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents,
    make_edge_case_documents,
)


def count_words(text):
    return len((text or "").encode().split())


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, texts_and_sources):
    sizes = Counter()
    for text, source in texts_and_sources:
        sizes[source] += count_words(text)
    assert sorted(row.size for row in plan) == sorted(
        count_words(text) for text, _ in texts_and_sources
    )
    for source, target in compute_reference_targets(sizes).items():
        rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(abs(row.copies - target / (sizes[source] or 1)) < 1 for row in rows)
        assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_each_source_is_within_one_document_of_target(spark, sample_inputs):
    mix_df = source_mix(spark, sample_inputs)
    plan = mix_df.collect()
    assert_meets_targets(
        plan,
        [
            (row["text"], row["source"])
            for row in read_input_rows(sample_inputs, "documents")
        ],
    )
    assert all(row.taken == row.size * row.copies for row in plan)
    assert not any(
        keyword in get_executed_plan(mix_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_sampling_is_systematic_and_independent_of_row_order_and_partitioning(
    spark, as_if_large
):
    """The expected number of copies per document is 3/4 for source a and exactly 2 for b; c has no weight."""
    rows = [
        (n, "two words", None, source)
        for n, source in enumerate("a" * 200 + "b" * 25 + "c" * 175)
    ]
    config = MixConfig({"a": 1, "b": 9}, volume=0.5)
    copy_counts = Counter(
        mix_sources(make_documents(spark, rows), config)
        .select("doc_id", "source")
        .collect()
    )
    assert Counter((row.source, copies) for row, copies in copy_counts.items()) == {
        ("a", 1): 150,
        ("b", 2): 25,
    }

    random.Random(1).shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        plan = (
            plan_mix(make_documents(spark, rows).repartition(3), config)
            .where("copies > 0")
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert {(row.doc_id, row.source): row.copies for row in plan} == copy_counts


def test_handles_edge_case_rows(spark):
    plan = plan_mix(make_edge_case_documents(spark)).collect()
    assert_meets_targets(plan, [(row[1], row[3]) for row in EDGE_CASE_ROWS])
    mixed_df = mix_sources(make_edge_case_documents(spark))
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert_preserves_extra_columns(mixed_df, rows)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_yields_zero_copies(spark, texts):
    assert [
        (row.target, row.copies)
        for row in plan_mix(make_documents(spark, texts)).collect()
    ] == [(0, 0)] * len(texts)
