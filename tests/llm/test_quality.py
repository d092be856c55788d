import math
import re
from collections import Counter
from statistics import fmean

import pytest

from reelyard.llm.quality import (
    ResamplingConfig,
    filter_by_importance,
    select_by_importance,
)
from reelyard.llm.tables import read_table
from reelyard.operators.frames import literal_table
from tests.helpers import read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_documents,
    make_edge_case_documents,
)


def make_labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_predicts_held_out_labels(spark, sample_inputs):
    docs_df, labels_df = (
        read_table(spark, sample_inputs, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.filter("doc_id % 2 = 0")
    selected_ids = {
        row.doc_id
        for row in select_by_importance(docs_df, labels_df).filter("kept").collect()
    }
    held_out = [
        row for row in read_input_rows(sample_inputs, "labels") if row["doc_id"] % 2
    ]
    assert (
        fmean(row["doc_id"] in selected_ids for row in held_out if row["quality"])
        > 0.99
    )
    assert (
        fmean(row["doc_id"] in selected_ids for row in held_out if not row["quality"])
        < 0.1
    )
    assert {
        row.doc_id
        for row in filter_by_importance(docs_df.repartition(3), labels_df).collect()
    } == selected_ids


def test_weights_match_target_to_raw_likelihood_ratio(spark):
    texts = ["the cat sat, the end", "the dog sat", "BUY!! BUY!! now", "the cat!! sat"]
    tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    ngrams = [[*words, *zip(words, [*words[1:], None])] for words in tokens]
    raw_counts = Counter(sum(ngrams, []))
    target_counts = Counter(ngrams[0] + ngrams[1])
    ratios = {
        ngram: (target_counts[ngram] + 5)
        / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 5)
        for ngram in raw_counts
    }
    expected = [
        256 * fmean(math.log(ratios[ngram]) for ngram in doc_ngrams)
        for doc_ngrams in ngrams
    ]

    scored_rows = sorted(
        select_by_importance(
            make_documents(spark, texts), make_labels(spark, [(0, 1), (1, 1), (2, 0)])
        ).collect()
    )
    assert [row.log_weight for row in scored_rows] == pytest.approx(expected, abs=1e-3)
    assert [row.kept for row in scored_rows[:3]] == [True, True, False]


def test_top_k_sampling_is_proportional_to_weight(spark):
    docs_df = make_documents(spark, ["good", "bad"] * 5_000)
    labels_df = make_labels(spark, [(n, 1) for n in range(0, 10, 2)])
    scored_rows = (
        select_by_importance(
            docs_df, labels_df, ResamplingConfig(k=600, passage_tokens=1)
        )
        .orderBy("doc_id")
        .collect()
    )
    selected_rows = [row for row in scored_rows if row.kept]
    assert sorted(selected_rows) == sorted(
        sorted(scored_rows, key=lambda row: -row.sampling_key)[:600]
    )
    odds = math.exp(scored_rows[0].log_weight - scored_rows[1].log_weight)
    assert fmean(row.doc_id % 2 == 0 for row in selected_rows) == pytest.approx(
        odds / (1 + odds), abs=0.05
    )


def test_handles_edge_case_rows(spark):
    labels_df = make_labels(
        spark, [(5, 1), (5, 1), (4, None), (None, 0), (77, 0), (1, 0)]
    )
    scored_rows = select_by_importance(
        make_edge_case_documents(spark), labels_df
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert sorted(row for row in scored_rows if not row.kept) == [
        (n, None, None, False) for n in (1, 2, 3)
    ]
    filtered_df = filter_by_importance(make_edge_case_documents(spark), labels_df)
    rows = filtered_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(EDGE_CASE_ROWS[3:])
    assert_preserves_extra_columns(filtered_df, rows)


@pytest.mark.parametrize("texts", [[], ["unlabelled"]])
def test_keeps_all_documents_when_labels_are_empty(spark, texts):
    assert filter_by_importance(
        make_documents(spark, texts), make_labels(spark, [])
    ).count() == len(texts)
