"""Document fingerprints that identify exactly which paragraphs differ between two versions.

A fingerprint is a Base64-encoded invertible Bloom lookup table of paragraph digests, 768 characters by default
regardless of text length. Subtracting two fingerprints and peeling the result recovers their symmetric difference.
This usually succeeds for up to 20 differences; on failure, the fingerprints are rebuilt with twice as many cells.

A paragraph is a non-blank line with surrounding whitespace trimmed. Duplicates are counted, but order is ignored.

Edge cases: null text is treated as empty, and two texts with no paragraphs have a `likeness` of 1. These are column
functions, so they are unaffected by nulls in other columns, duplicate rows, empty tables and extra columns.
"""

from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelyard.llm.batches import (
    combine_hashes,
    lengths_to_offsets,
    run_starts,
    slice_by_bytes,
    to_utf8_bytes,
)
from reelyard.llm.bloom_tables import (
    CELL,
    NUM_SUBTABLES,
    Keys,
    build_tables,
    concatenate,
    peel,
    subtract,
)

CELLS = 12 * NUM_SUBTABLES

_DIFFERENCE_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, likeness: double, cells: long>"
)


def fingerprint(text: Column | str, num_cells: int = CELLS) -> Column:
    """Compute the text's fingerprint. Set `num_cells` to a multiple of three, about twice the expected differences."""

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        tables = (
            build_tables(_paragraph_keys(texts[rows]), len(texts[rows]), num_cells)
            for rows in slice_by_bytes(texts)
        )
        return pa.array(
            [
                b64encode(table.tobytes()).decode()
                for batch in tables
                for table in batch
            ],
            pa.string(),
        )

    return compute_fingerprints(text)


def paragraph_digests(text: Column | str) -> Column:
    """Return the paragraph digests in document order, for mapping a diff back to its source lines."""

    @arrow_udf("array<long>")
    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _keys_to_list_array(_paragraph_keys(texts[rows]), len(texts[rows]))
                for rows in slice_by_bytes(texts)
            ]
        )

    return compute_digests(text)


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints of equal size, as in `compare_versions`. Return null if decoding fails."""

    @arrow_udf(_DIFFERENCE_SCHEMA)
    def compute_diff(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> pa.Array:
        buffers = [
            b64decode(value)
            for value in to_utf8_bytes(old_fingerprints)
            + to_utf8_bytes(new_fingerprints)
        ]
        size = max(*map(len, buffers), NUM_SUBTABLES * CELL.itemsize)
        tables = np.frombuffer(
            b"".join(buf.ljust(size, b"\0") for buf in buffers), CELL
        ).reshape(2, len(old_fingerprints), -1)
        changes, is_decoded = peel(subtract(*tables))
        cell_counts = np.where(is_decoded, tables.shape[2], 0)
        return _build_difference_structs(
            changes, tables[0]["count"].sum(axis=1) // NUM_SUBTABLES, cell_counts
        )

    return compute_diff(old, new)


def compare_versions(
    old: Column | str, new: Column | str, num_cells: int = CELLS
) -> Column:
    """Diff two texts by subtracting their fingerprints, doubling the fingerprint size until decoding succeeds.

    In the returned struct, `removed` and `added` are paragraph digests, `likeness` is the Jaccard similarity of the
    two paragraph multisets, and `cells` is the fingerprint size that decoded successfully.
    """

    @arrow_udf(_DIFFERENCE_SCHEMA)
    def compute_diff(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _reconcile(old_texts[rows], new_texts[rows], num_cells)
                for rows in slice_by_bytes(old_texts, 2**21)
            ]
        )

    return compute_diff(old, new)


def _paragraph_keys(texts: pa.Array) -> Keys:
    """Hash each paragraph together with its occurrence index, since duplicate keys can't be peeled."""
    paragraphs = [
        list(filter(None, map(bytes.strip, text.split(b"\n"))))
        for text in to_utf8_bytes(texts)
    ]
    row_ids = np.repeat(np.arange(len(paragraphs)), list(map(len, paragraphs)))
    hashes = np.array(
        [xxhash.xxh3_64_intdigest(line) for lines in paragraphs for line in lines],
        np.uint64,
    )
    order = np.lexsort((hashes, row_ids))
    positions = np.arange(len(hashes))
    occurrence_indices = np.empty_like(hashes)
    occurrence_indices[order] = positions - np.maximum.accumulate(
        positions * run_starts(row_ids[order], hashes[order])
    )
    return Keys(
        row_ids,
        combine_hashes(hashes, occurrence_indices),
        np.ones(len(hashes), np.int32),
    )


def _reconcile(old: pa.Array, new: pa.Array, num_cells: int) -> pa.StructArray:
    versions = [_paragraph_keys(old), _paragraph_keys(new)]
    changes = []
    cell_counts = np.zeros(len(old), np.int64)
    while len(pending := np.flatnonzero(cell_counts == 0)):
        pending_keys = [keys.take(cell_counts[keys.tables] == 0) for keys in versions]
        reindexed = [
            keys._replace(tables=np.searchsorted(pending, keys.tables))
            for keys in pending_keys
        ]
        recovered, is_decoded = peel(
            subtract(
                *(build_tables(keys, len(pending), num_cells) for keys in reindexed)
            )
        )
        changes.append(recovered._replace(tables=pending[recovered.tables]))
        cell_counts[pending[is_decoded]] = num_cells
        num_cells *= 2
    return _build_difference_structs(
        concatenate(changes),
        np.bincount(versions[0].tables, minlength=len(old)),
        cell_counts,
    )


def _build_difference_structs(
    changes: Keys, old_counts: np.ndarray, cell_counts: np.ndarray
) -> pa.StructArray:
    changes = changes.take(np.lexsort((changes.keys, changes.tables)))
    removed, added = (
        _keys_to_list_array(changes.take(changes.signs == sign), len(cell_counts))
        for sign in (1, -1)
    )
    intersection = old_counts - removed.value_lengths().to_numpy()
    union = old_counts + added.value_lengths().to_numpy()
    similarity = np.divide(
        intersection, union, out=np.ones(len(cell_counts)), where=union > 0
    )
    fields = {
        "removed": removed,
        "added": added,
        "likeness": similarity,
        "cells": cell_counts,
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(cell_counts == 0)
    )


def _keys_to_list_array(keys: Keys, num_tables: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(keys.tables, minlength=num_tables)),
        keys.keys.view(np.int64),
    )
