"""Language identification with a byte-level CNN, trained on a bounded sample and applied to full texts.

Edge cases:
- A text that is null or has no letters is labelled `und` with score 0, as is every text if there was no training data.
- Rows with a null lang are excluded from training.
- Every row gets its own prediction, regardless of doc_id.
- Ties between languages are broken by code point order.
- Empty input produces empty output, and extra columns are ignored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, length, lit, substring, when

from reelyard.llm.batches import split_batches, to_utf8_bytes
from reelyard.llm.byte_network import ByteNetwork, train_network
from reelyard.llm.tables import attach, deterministic_uniform
from reelyard.operators.frames import (
    prepare_for_python_tasks,
    materialize,
    materialize_as_table,
    alias_columns,
)

UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    network: ByteNetwork | None


def train_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    example_chars: int = 600,
    steps: int = 400,
    seed: int = 17,
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns.

    Samples up to `max_examples` distinct texts and takes one passage of `example_chars` characters from each, at a
    random offset. The sample is balanced across languages as far as the data allows, so rare languages are represented.
    """
    labelled = docs.filter(isnotnull("lang")).select("text", "lang")
    with_counts = attach(
        labelled.filter(_has_letter()),
        materialize(labelled.groupBy("lang").count()),
        ["lang"],
    )
    start = (
        deterministic_uniform(seed + 1, "text")
        * greatest(length("text") - example_chars, lit(0))
    ).cast("int") + 1
    examples = with_counts.select(
        "lang",
        *alias_columns(
            ticket=deterministic_uniform(seed, "text") * col("count"),
            passage=substring("text", start, example_chars),
        ),
    )
    # Sampling keys (`ticket`) are about 1 apart within a language, so few rows are shuffled at any corpus size.
    candidates = materialize_as_table(
        examples.filter(col("ticket") < max_examples).distinct()
    )
    # Compute the cutoff from the keys alone; otherwise a single task would receive a full sample of every language.
    cutoff = (
        candidates.select("ticket")
        .orderBy("ticket")
        .limit(max_examples)
        .agg(F.max("ticket"))
        .first()[0]
    )
    if cutoff is None:
        return LanguageModel([], None)
    sample = (
        candidates.filter(col("ticket") <= cutoff)
        .orderBy("ticket", "lang")
        .limit(max_examples)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    return LanguageModel(
        list(languages),
        train_network(
            to_utf8_bytes(sample["passage"].combine_chunks()), labels, steps, seed
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) per document, where score is that language's probability over the full text."""
    doc_id = col("doc_id").cast("long")
    if model.network is None:
        return docs.select(
            doc_id, *alias_columns(lang_pred=lit(UNDETERMINED), score=lit(0.0))
        )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang_codes = pa.array([*model.languages, UNDETERMINED])
        for batch in split_batches(batches):
            probabilities = model.network.classify(to_utf8_bytes(batch["text"]))
            has_text = batch["text"].is_valid().to_numpy(zero_copy_only=False)
            pred_idx = np.where(
                has_text, probabilities.argmax(axis=1), len(model.languages)
            )
            score = probabilities.max(axis=1) * has_text
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": lang_codes.take(pred_idx),
                    "score": score,
                }
            )

    texts = prepare_for_python_tasks(
        docs.select(doc_id, when(_has_letter(), col("text")).alias("text"))
    )
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
