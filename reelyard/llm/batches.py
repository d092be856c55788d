"""Executor-side helpers for splitting Arrow batches by size and for vectorised token hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**19
# Fixed per-row overhead, which bounds the row count of a slice when the texts are very short.
_ROW_BYTES = 64

# Tokens up to this length are hashed in NumPy, eight bytes at a time. The few longer ones are hashed individually.
_SHORT_TOKEN_BYTES = 32
_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about `target_bytes` each. Individual texts are never split."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        run_starts((np.cumsum(row_sizes) - row_sizes) // target_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the `text` column of each holds about `target_bytes`."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], target_bytes)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one flat array of indices, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit permutation in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two values into an order-dependent hash."""
    return mix64(first * _GOLDEN_RATIO + second)


def token_hashes(
    texts: list[bytes], byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens in order, and each text's offset into those hashes.

    `byte_classes` maps each byte value to a class. A token is a run of bytes in the same nonzero class. Class 0 marks
    delimiters and must include the space character.
    """
    data = b" ".join([b"", *texts, b" " * 8])
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    token_runs = np.flatnonzero(classes[boundaries])
    starts = boundaries[token_runs]
    lengths = boundaries[token_runs + 1] - boundaries[token_runs]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64)
    pending = np.arange(len(starts))
    for offset in range(0, _SHORT_TOKEN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], chunk)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(
        starts, lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    )
