import zlib
from statistics import fmean

import numpy as np
import pytest

from reelyard.llm import byte_network
from reelyard.llm.language import identify_languages, train_language_model
from reelyard.llm.queries import document_languages
from tests.helpers import read_input_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "el": "αβγδεζ"}


def test_identifies_language_of_held_out_documents(spark, sample_inputs):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_input_rows(sample_inputs, "documents")
    }
    predictions = document_languages(spark, sample_inputs).collect()
    assert sorted(row[:2] for row in predictions) == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        > 0.98
    )
    assert all(0.25 <= row.score <= 1 for row in predictions)


def test_learns_rare_language_and_scores_full_text(spark):
    languages = ["aa"] * 600 + ["bb"] * 60 + ["el"] * 5
    train_df = make_documents(
        spark,
        [
            (i, generate_text(i, 40, ALPHABETS[lang]), lang)
            for i, lang in enumerate(languages)
        ],
    )
    model, repartitioned_model = (
        train_language_model(df, 45, steps=80)
        for df in (train_df, train_df.repartition(5))
    )
    assert all(map(np.array_equal, model.network, repartitioned_model.network))

    mixed_text = (
        generate_text(1, 2_000, ALPHABETS["aa"])
        + " "
        + generate_text(2, 3_000, ALPHABETS["bb"])
    )
    predictions = sorted(
        identify_languages(
            make_documents(spark, [mixed_text, generate_text(3, 20, ALPHABETS["el"])]),
            model,
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == ["bb", "el"]
    assert predictions[0].score == pytest.approx(0.6, abs=0.05)


def test_duplicates_do_not_affect_training_sample(spark):
    rows = [
        (i, generate_text(i, 9, alphabet), lang)
        for i in range(4)
        for lang, alphabet in ALPHABETS.items()
    ]
    model, model_with_duplicates = (
        train_language_model(make_documents(spark, rows * repeats), 40, steps=5)
        for repeats in (1, 10)
    )
    assert all(map(np.array_equal, model.network, model_with_duplicates.network))


def test_gradients_match_finite_differences():
    trained_network = byte_network.train_network(
        [b"ab", b"cd", b"ef"], np.arange(3), steps=1, seed=1
    )
    network = byte_network.ByteNetwork(
        *(weights.astype(float) for weights in trained_network)
    )
    windows = np.random.default_rng(1).integers(
        256, size=(byte_network.WINDOW_BYTES, 3)
    )
    labels = np.arange(3)

    def compute_loss():
        return -np.log(
            network._decide(network._convolve(windows)[1].max(axis=0))[1].diagonal()
        ).mean()

    for weights, gradients in zip(network, network.gradients(windows, labels)):
        max_index = np.unravel_index(np.abs(gradients).argmax(), gradients.shape)
        initial_loss = compute_loss()
        weights[max_index] += 1e-7
        assert (compute_loss() - initial_loss) / 1e-7 == pytest.approx(
            gradients[max_index], rel=1e-3
        )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    predictions = identify_languages(
        docs_df, train_language_model(docs_df, steps=10)
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert sorted(row for row in predictions if row.lang_pred not in ("en", "de")) == [
        (doc_id, "und", 0) for doc_id in (1, 2, 3)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "no label"), (2, "123", "en")]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    docs_df = make_documents(spark, rows)
    assert identify_languages(docs_df, train_language_model(docs_df)).collect() == [
        (row[0], "und", 0) for row in rows
    ]
