"""Mixing sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected number of copies: the source's target divided by its size. The
cumulative sum of these values, shifted by one random offset per source, gives each document an interval, and the
document is emitted once per integer in that interval. Documents are ordered by size, so a source's sampled word
count differs from its target by at most the size of its largest document.

Edge cases:
- A null or empty text has size 0.
- A source with no words has target 0 and is not emitted.
- Null is treated as a separate source.
- Rows with a null or duplicate doc_id get no special handling.
- Empty input produces empty output.
- Extra columns pass through `mix_sources` unchanged, regardless of their names.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelyard.llm.tables import attach, shuffle_partitions, deterministic_uniform
from reelyard.operators.frames import materialize_as_table, alias_columns
from reelyard.operators.ordered import sum_before

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` is either a mapping from source to weight (unlisted sources get 0), or a sequence of weights assigned
    cyclically to the sources in code point order, null last. The total target is `volume` times the input word
    count. Each source is capped at `max_epochs` times its own word count, and any shortfall is redistributed to
    the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 17


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the sampling plan, one row per document: doc_id, source, size, source_size, target and copies.

    Sizes and the per-source target are measured in words.
    """
    return _sample_documents(_with_word_count(docs), config)


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed dataset, with each row of `docs` emitted as many times as `plan_mix` specifies."""
    plan = _sample_documents(
        _with_word_count(docs, struct("*").alias("document")), config
    )
    return plan.select("document", explode(array_repeat(lit(0), "copies"))).select(
        "document.*"
    )


def _with_word_count(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD)).cast("long")
    return docs.select("doc_id", "source", word_count.alias("size"), *extra_cols)


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each document by systematic sampling.

    The prefix sum runs over bucket counts first and then within each bucket, so no task sorts an entire source.
    A bucket is a hash range of the documents with the same source and size. Bucket granularity doesn't affect the
    ordering.
    """
    doc_hash = xxhash64(lit(config.seed), "doc_id")
    hash_prefix = shiftright(doc_hash, 62 - shuffle_partitions(docs).bit_length())
    # Plain, non-null join keys let the join and the window below share one shuffle.
    source_key = coalesce(concat(lit("="), "source"), lit(""))
    bucket_keys = ["origin", "size", "tickets"]
    bucketed = docs.withColumn("tickets", hash_prefix)
    buckets = materialize_as_table(
        bucketed.groupBy("source", "size", "tickets").count()
    )

    source_sizes = buckets.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets = _with_target_sizes(source_sizes, config).select(
        source_key.alias("origin"), "source_size", "target"
    )
    buckets = sum_before(buckets, ["source"], ["size", "tickets"], earlier=col("count"))
    buckets = attach(
        buckets.withColumn("origin", source_key).select(*bucket_keys, "earlier"),
        targets,
        ["origin"],
    )

    position = col("earlier") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(doc_hash, "doc_id")
    )
    expected = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(config.max_epochs)
    )
    # Handle the integer and fractional parts separately, so rounding error in a large sum can't add a copy.
    fraction = expected - floor(expected)
    offset = deterministic_uniform(config.seed, "source")
    extra_copy = floor(col("position") * fraction + offset) - floor(
        (col("position") - 1) * fraction + offset
    )
    copies = (floor(expected) + extra_copy).cast("int").alias("copies")
    ranked = (
        bucketed.withColumn("origin", source_key)
        .join(buckets, bucket_keys)
        .withColumn("position", position)
    )
    return ranked.select(*docs.columns, "source_size", "target", copies)


def _with_target_sizes(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target`, increasing the words per unit of weight until no more sources reach their cap."""
    sources = materialize_as_table(_with_source_weights(source_sizes, config.weights))
    max_words = col("source_size") * float(config.max_epochs)
    words_per_weight, num_exhausted = 0.0, -1
    while True:
        is_exhausted = max_words < col("weight") * words_per_weight
        totals = sources.agg(
            *alias_columns(
                exhausted=count_if(is_exhausted),
                words=F.sum("source_size") * config.volume
                - F.sum(when(is_exhausted, max_words).otherwise(0)),
                weight=F.sum(when(~is_exhausted, col("weight"))),
            )
        ).first()
        if totals.exhausted <= num_exhausted or not totals.weight:
            return sources.withColumn(
                "target", least(max_words, col("weight") * words_per_weight)
            )
        words_per_weight = totals.words / totals.weight
        num_exhausted = totals.exhausted


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = sum_before(
        sources.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "source"],
        rank=lit(1),
    )
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))
