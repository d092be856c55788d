"""Select high-quality documents by importance resampling (Xie, Santurkar, Ma and Liang, NeurIPS 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the documents labelled good, one on the
whole raw corpus. A document's importance weight is the ratio of its likelihoods under the two. Taking the top k log
weights after adding Gumbel noise samples k documents in proportion to those weights.

Edge cases: a null or blank text has no weight and is never selected; null labels are ignored, and conflicting labels
resolve to the lowest; unless both label classes are present, k defaults to all texts; rows with a null doc_id are
unlabelled; duplicate rows get the same noise, so they are kept or dropped together, as are ties at rank k; empty
input gives empty output. Extra columns pass through `filter_by_importance` unchanged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    log,
)

from reelyard.llm.batches import (
    combine_hashes,
    lengths_to_offsets,
    slice_by_bytes,
    split_batches,
    token_hashes,
    to_utf8_bytes,
)
from reelyard.llm.tables import attach, deterministic_uniform
from reelyard.operators.frames import (
    prepare_for_python_tasks,
    materialize,
    materialize_as_table,
    alias_columns,
)
from reelyard.operators.ordered import sum_before

# Byte classes: whitespace (0), word (1) and punctuation (2). Case is preserved to distinguish all-caps text from prose.
_TOKEN_BYTES = bytes(
    0 if bytes([n]).isspace() else 1 if bytes([n]).isalnum() or n > 127 else 2
    for n in range(256)
)
# Log ratios are summed as fixed-point integers in this unit, so weights don't depend on batch boundaries.
_LOG_UNIT = 2.0**-20
# Thresholds within this tolerance of the lowest error rate are tied. Taking their median leaves a margin on both sides.
_ERROR_TOLERANCE = 0.005


@dataclass(frozen=True)
class ResamplingConfig:
    """Scoring and sample size settings for importance resampling.

    `k` defaults to the number of documents above the weight threshold that best separates good and bad labels.
    At most `max_labels` labelled documents are used; the raw model is always fitted on every document.
    Log weights are normalised to a length of `passage_tokens` tokens to avoid length bias.
    `smoothing` is added to a bucket's observed and expected target counts, which keeps rare n-grams neutral.
    """

    k: int | None = None
    max_labels: int = 200_000
    bucket_bits: int = 17
    passage_tokens: int = 128
    smoothing: float = 5.0
    seed: int = 17


def select_by_importance(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return doc_id, log_weight, sampling_key and kept for each document. `labels` has doc_id and quality (0 or 1)."""
    _, scored, cutoff = _fit(docs, labels, config)
    return scored.drop("good").withColumn(
        "kept", coalesce(col("sampling_key") >= cutoff, lit(False))
    )


def filter_by_importance(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows that `select_by_importance` keeps. Recomputing weights is cheaper than shuffling the texts."""
    log_weight, _, cutoff = _fit(docs, labels, config)
    return prepare_for_python_tasks(docs).filter(
        log_weight + _gumbel_noise(config.seed) >= cutoff
    )


def _fit(
    docs: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> tuple[Column, DataFrame, float]:
    """Return the log weight expression, the scores of all documents, and the k-th highest sampling key."""
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    approx_rank = deterministic_uniform(config.seed, "doc_id") * doc_labels.count()
    sample = materialize(
        doc_labels.filter(approx_rank < config.max_labels)
        .orderBy(approx_rank, "doc_id")
        .limit(config.max_labels)
    )
    docs_with_labels = attach(
        prepare_for_python_tasks(docs.select("doc_id", "text")),
        sample,
        ["doc_id"],
        "left",
    )

    log_weight = _log_weight(_log_ratios(docs_with_labels, config), config)
    weighted = docs_with_labels.select(
        "doc_id",
        "good",
        *alias_columns(log_weight=log_weight, noise=_gumbel_noise(config.seed)),
    )
    scored = materialize_as_table(weighted).withColumn(
        "sampling_key", col("log_weight") + col("noise")
    )
    k = _count_above_threshold(scored) if config.k is None else config.k
    return log_weight, scored.drop("noise"), _kth_highest_key(scored, k)


def _gumbel_noise(seed: int) -> Column:
    return -log(-log(deterministic_uniform(seed, "doc_id", "text")))


def _hashed_ngram_features(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram hash buckets for every token, and each text's token offsets."""
    tokens, offsets = token_hashes(to_utf8_bytes(texts), _TOKEN_BYTES)
    next_tokens = np.roll(tokens, -1)
    next_tokens[offsets[offsets > 0] - 1] = 0
    return (
        np.stack([tokens, combine_hashes(tokens, next_tokens)])
        >> np.uint64(64 - bucket_bits)
    ).view(np.int64), offsets


def _log_ratios(docs_with_labels: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Compute log(target probability / raw probability) per bucket. Each task emits at most one row per bucket."""
    num_buckets = 2**config.bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for batch in split_batches(batches):
            features, offsets = _hashed_ngram_features(
                batch["text"], config.bucket_bits
            )
            is_good = np.repeat(
                batch["good"].fill_null(False).to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            raw_counts += np.bincount(features.ravel(), minlength=num_buckets)
            target_counts += np.bincount(
                features[:, is_good].ravel(), minlength=num_buckets
            )
        buckets = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": buckets,
                "raw": raw_counts[buckets],
                "target": target_counts[buckets],
            }
        )

    partial_counts = docs_with_labels.select("text", "good").mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    totals = partial_counts.groupBy("bucket").sum("raw", "target").toArrow()
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(num_buckets, np.int32)
    log_ratios[buckets] = np.rint(
        np.log((target_counts + config.smoothing) / (expected + config.smoothing))
        / _LOG_UNIT
    )
    return log_ratios


def _log_weight(log_ratios: np.ndarray, config: ResamplingConfig) -> Column:
    @arrow_udf("double")
    def compute_log_weight(texts: pa.Array) -> pa.Array:
        sums, token_counts = np.zeros((2, len(texts)), np.int64)
        for row_slice in slice_by_bytes(texts):
            features, offsets = _hashed_ngram_features(
                texts[row_slice], config.bucket_bits
            )
            sums[row_slice] = np.diff(
                lengths_to_offsets(log_ratios[features].sum(axis=0))[offsets]
            )
            token_counts[row_slice] = np.diff(offsets)
        return pa.array(
            sums * _LOG_UNIT * config.passage_tokens / np.maximum(token_counts, 1),
            mask=token_counts == 0,
        )

    return compute_log_weight("text")


def _count_above_threshold(scored: DataFrame) -> int:
    """Count the documents at or above the median of the thresholds that misclassify the fewest labels.

    Log weights are bounded by the passage length and the log of the corpus size, so their histogram is safe to collect.
    """
    binned = scored.filter(isnotnull("log_weight")).groupBy(
        floor("log_weight").alias("level")
    )
    histogram = binned.agg(
        count("*"), count_if("good"), count_if(~col("good"))
    ).collect()
    bins, doc_counts, good_counts, bad_counts = (
        np.array(sorted(histogram), np.int64).reshape(-1, 4).T
    )
    if not good_counts.any() or not bad_counts.any():
        return int(doc_counts.sum())
    thresholds = np.arange(bins[0], bins[-1] + 2)
    errors = lengths_to_offsets(good_counts - bad_counts)[
        np.searchsorted(bins, thresholds)
    ]
    best_thresholds = thresholds[
        errors <= errors.min() + _ERROR_TOLERANCE * (good_counts + bad_counts).sum()
    ]
    return int(doc_counts[bins >= best_thresholds[len(best_thresholds) // 2]].sum())


def _kth_highest_key(scored: DataFrame, k: int) -> float:
    key_counts = (
        scored.groupBy((-col("sampling_key")).alias("negated")).count().dropna()
    )
    top_keys = sum_before(key_counts, [], ["negated"], higher=col("count")).filter(
        col("higher") < k
    )
    negated_cutoff = top_keys.agg(F.max("negated")).first()[0]
    return math.inf if negated_cutoff is None else -negated_cutoff
