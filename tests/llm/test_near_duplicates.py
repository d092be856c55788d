import random
from collections import Counter

import numpy as np
import pytest

from reelyard.llm import hyperminhash, near_duplicates, set_links
from reelyard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from reelyard.llm.queries import near_duplicate_groups
from reelyard.llm.set_links import SimilarityRule
from reelyard.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    assert_preserves_extra_columns,
    make_documents,
    run_duckdb_query,
    make_edge_case_documents,
    generate_text,
)


def get_shingles(text, shingle_size):
    words = text.encode().lower().split()
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def brute_force_clusters(texts, shingle_size):
    sets, labels = [get_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [(n, len(sets[n]), label, label == n) for n, label in enumerate(labels)]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Build texts that exercise near-duplicate clustering.

    Includes edited copies above and below the similarity threshold, a long transitive chain,
    texts that share a passage, and a pair at exactly 80% Jaccard similarity.
    """
    chain_words = generate_text(99, 400).split()
    return [
        *(apply_random_edits(generate_text(n % 4, 100), n % 9, n) for n in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{generate_text(50, 80)} {generate_text(100 + n, 4 + n)}"
            for n in range(30)
        ),
        "a b c d e f",
        "A\tb  C\nd e",
        "É",
        "é",
        "é",
        "",
        "",
    ]


def test_sample_data_matches_reference_sql(spark, sample_inputs):
    expected = run_duckdb_query(NEAR_DUPLICATE_GROUPS, sample_inputs, "documents")
    assert sorted(near_duplicate_groups(spark, sample_inputs).collect()) == expected


def test_five_word_shingles_match_brute_force(spark):
    assert sorted(
        find_near_duplicates(
            make_documents(spark, make_near_duplicate_texts())
        ).collect()
    ) == brute_force_clusters(make_near_duplicate_texts(), 5)


def test_groups_exceeding_task_limits_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_TASK", 3)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", 500)
    monkeypatch.setattr(set_links, "SHINGLES_PER_BLOCK", 2_000)
    clusters_df = find_near_duplicates(
        make_documents(spark, make_near_duplicate_texts()), SimilarityRule(words=2)
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(
        make_near_duplicate_texts(), 2
    )


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = set_links._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other.node").distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(set_links, "_confirmed", confirmed_spy)
    monkeypatch.setattr(near_duplicates, "SKETCHES_PER_TASK", 50)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", 10_000)
    near_duplicate_texts = [
        apply_random_edits(generate_text(1), 1, n) for n in range(1_000)
    ]
    shared_passage_texts = [
        generate_text(2) + "".join(f" own{n}x{position}" for position in range(10))
        for n in range(1_000)
    ]
    rows = find_near_duplicates(
        make_documents(spark, near_duplicate_texts + shared_passage_texts),
        SimilarityRule(words=2),
    ).collect()
    assert sorted(row.doc_id for row in rows if row.kept) == [0, *range(1_000, 2_000)]
    assert 0 < sum(pair_counts) < 5 * len(rows)


@pytest.mark.parametrize("size", [30, 1_000, 50_000])
def test_jaccard_estimates_are_within_tolerance(size):
    texts = [
        b" ".join(b"%d" % n for n in range(start, start + size))
        for start in (0, 0, size // 3, size)
    ]
    sets = hyperminhash.shingle_sets(texts, 1)
    registers = hyperminhash.undensified_registers(hyperminhash.build_sketches(sets))
    estimates = hyperminhash.estimate_jaccard(
        registers[0], size, registers[1:], sets.sizes[1:]
    )
    assert estimates == pytest.approx([1, 0.5, 0], abs=0.1)
    assert 0.999 < estimates[0] < 1


def test_short_unrelated_texts_share_no_registers():
    sketches = hyperminhash.build_sketches(
        hyperminhash.shingle_sets([b"one", b"two"], 5)
    )
    registers = sketches[:, : 2 * hyperminhash.BUCKETS].view("<u2")
    assert registers.all() and not np.any(registers[0] == registers[1])


def test_handles_edge_case_rows(spark):
    row_counts = Counter(
        find_near_duplicates(make_edge_case_documents(spark)).collect()
    )
    assert row_counts == {
        **{(n, 0, n, True): 1 for n in (1, 2, 3)},
        **{(n, 1, n, True): 1 for n in (4, 9, 2**62)},
        (5, 56, 5, True): 3,
        (None, 56, None, True): 1,
        (None, 56, 5, False): 1,
        (-8, 149_996, -8, True): 1,
    }
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 2, 3, 4, 5, 5, None, -8, 9, 2**62]
    )
    assert_preserves_extra_columns(deduplicated_df, rows)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
