import random
from collections import Counter

import pytest

from reelyard.llm.fingerprints import (
    CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from reelyard.operators.frames import literal_table, alias_columns
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


def split_paragraphs(text):
    return [line.strip() for line in (text or "").split("\n") if line.strip()]


def generate_version_pairs():
    rng = random.Random(1)
    for size, num_changes in [
        (5, 0),
        (5, 1),
        (40, 3),
        (40, 30),
        (20_000, 2),
        (3_000, 1_000),
    ] + [(12, 8)] * 200:
        old = [f"paragraph {rng.randrange(2 * size)}" for _ in range(size)]
        yield "\n".join(old), "\r\n\n".join(
            old[num_changes:] + [f"new {i % 700}" for i in range(num_changes)]
        )
    yield from [(None, ""), (None, "a"), ("a\na\na", "a"), ("a\nb", " b\na ")]


@pytest.fixture(scope="module")
def compared(spark):
    pairs_df = literal_table(spark, generate_version_pairs(), "old string, new string")
    comparison_columns = alias_columns(
        difference=compare_versions("old", "new"),
        stored=compare_fingerprints(fingerprint("old"), fingerprint("new")),
        old_digests=paragraph_digests("old"),
        new_digests=paragraph_digests("new"),
    )
    return pairs_df.select("*", *comparison_columns).collect()


def test_diff_recovers_exact_added_and_removed_paragraphs(compared):
    for row in compared:
        old = Counter(split_paragraphs(row.old))
        new = Counter(split_paragraphs(row.new))
        paragraph_by_digest = dict(
            zip(
                row.old_digests + row.new_digests,
                split_paragraphs(row.old) + split_paragraphs(row.new),
                strict=True,
            )
        )
        assert (
            Counter(map(paragraph_by_digest.get, row.difference.removed)) == old - new
        )
        assert Counter(map(paragraph_by_digest.get, row.difference.added)) == new - old
        assert row.difference.likeness == (
            (old & new).total() / (old | new).total() if old | new else 1
        )


def test_cell_count_scales_with_diff_size_not_text_length(compared):
    assert compared[4].difference.cells == CELLS
    assert 2_000 < compared[5].difference.cells < 10_000
    for row in compared:
        assert row.stored == (row.difference if row.difference.cells == CELLS else None)


def test_handles_edge_case_rows(spark):
    rows = (
        make_edge_case_documents(spark)
        .select("text", fingerprint("text"), compare_versions("text", "text"))
        .collect()
    )
    fingerprints = {(tuple(split_paragraphs(text)), value) for text, value, _ in rows}
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len({value for _, value in fingerprints})
    )
    assert [(len(value), self_diff) for _, value, self_diff in rows] == [
        (768, ([], [], 1, CELLS))
    ] * len(EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    assert (
        make_documents(spark, [])
        .select(fingerprint("text"), compare_versions("text", "text"))
        .collect()
        == []
    )
