"""Batch computation of word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

Each shingle is assigned to a bucket by its hash. Each bucket stores its minimum hash as a 16-bit floating-point
number: the count of leading zeros, and the bits after the first set bit.
"""

import math
from typing import NamedTuple

import numpy as np

from reelyard.llm.batches import (
    combine_hashes,
    lengths_to_offsets,
    run_starts,
    mix64,
    token_hashes,
)

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2
# Sketch layout: the registers, followed by a bitmap of the non-empty buckets.
SKETCH_BYTES = BUCKETS * REGISTER_BYTES + BUCKETS // 8

# Accepted LSH false negative rate: the probability that two sets exactly at the similarity threshold share no band.
# It drops steeply above the threshold.
MISS_RATE = 1e-5

_WORD_BYTES = bytes(not bytes([value]).isspace() for value in range(256))
# Collision rate of non-empty registers for two disjoint sets of equal size (the paper's asymptotic constant).
_COLLISION_RATE = 0.1699194871597391 / 2**MANTISSA_BITS


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set n is `hashes[offsets[n]:offsets[n + 1]]`, sorted and deduplicated."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.offsets[1:-1])


def shingle_sets(texts: list[bytes], width: int) -> ShingleSets:
    """Return the distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with at least one word but fewer than `width` yields a single shingle.
    """
    word_hashes, offsets = token_hashes([text.lower() for text in texts], _WORD_BYTES)
    counts = np.diff(offsets)
    words_left = np.repeat(offsets[1:], counts) - np.arange(len(word_hashes))
    hashes = word_hashes
    for shift in range(1, width):
        hashes = combine_hashes(
            hashes, np.roll(word_hashes, -shift) * (words_left > shift)
        )
    widths = np.clip(counts, 1, width)
    ngrams = ShingleSets(
        hashes[words_left >= np.repeat(widths, counts)],
        lengths_to_offsets(counts - widths + 1),
    )
    for shingles in ngrams.each():
        shingles.sort()
    distinct_idx = np.flatnonzero(run_starts(ngrams.hashes, ngrams.owners))
    return ShingleSets(
        ngrams.hashes[distinct_idx], np.searchsorted(distinct_idx, ngrams.offsets)
    )


def build_sketches(sets: ShingleSets) -> np.ndarray:
    """Return one sketch per set, each a row of `SKETCH_BYTES` bytes."""
    set_ids = sets.owners
    buckets = (sets.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    min_idx = np.flatnonzero(run_starts(set_ids, buckets))
    # Read the 53 bits after the bucket prefix as a fraction, whose exponent is minus the number of leading zeros.
    bits = (
        sets.hashes[min_idx] << np.uint64(BUCKET_BITS) >> np.uint64(11)
    ) | np.uint64(1)
    fraction, exponent = np.frexp(bits / 2.0**53)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)

    registers = np.zeros((len(sets.sizes), BUCKETS), "<u2")
    registers[set_ids[min_idx], buckets[min_idx]] = (
        1 - exponent
    ) << MANTISSA_BITS | mantissa
    return np.hstack(
        [_densify(registers).view(np.uint8), np.packbits(registers > 0, axis=1)]
    )


def undensified_registers(sketches: np.ndarray) -> np.ndarray:
    """Return the registers of each sketch, with empty buckets reset to 0."""
    registers, bitmap = np.split(sketches, [BUCKETS * REGISTER_BYTES], axis=1)
    return registers.view("<u2") * np.unpackbits(bitmap, axis=1)


def estimate_jaccard(
    query: np.ndarray, query_size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between `query` and each of `others`.

    The estimate is the fraction of matching registers, corrected for expected collisions.
    """
    matches = ((others == query) & (query > 0)).sum(axis=1)
    both_filled = np.logical_and(others, query).sum(axis=1)
    either_filled = np.logical_or(others, query).sum(axis=1)
    collisions = (
        both_filled
        * _COLLISION_RATE
        * 4.0
        * query_size
        * other_sizes
        / (query_size + other_sizes) ** 2
    )
    return np.maximum(matches - collisions, 0) / either_filled


def estimate_lower_bound(similarity: float) -> float:
    """Return a lower bound for the Jaccard estimate, five standard errors below the true similarity."""
    return (
        similarity
        - 5 * math.sqrt(similarity * (1 - similarity) / BUCKETS)
        - 1 / BUCKETS
    )


def registers_per_band(similarity: float) -> int:
    """Return the largest LSH band width that satisfies `MISS_RATE`, e.g. 6 registers (42 bands) at similarity 0.8."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - similarity**width) ** (BUCKETS // width) <= MISS_RATE
    )
    return max(valid_widths, default=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from a non-empty one (Shrivastava, ICML 2017).

    Without densification, all short texts would collide on their empty bands.
    """
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFY_PROBE_ORDER:
        if not len(rows):
            break
        fill_values = dense[rows, buckets] = registers[rows, probes[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


# Column b is the fixed pseudorandom probe sequence for bucket b.
_DENSIFY_PROBE_ORDER = (
    mix64(np.arange(BUCKETS**2, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort(axis=0)
    .astype(np.uint8)
)
