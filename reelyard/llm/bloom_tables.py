"""Invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011), with one table per set in a batch.

Each cell stores the count of keys hashed to it, the XOR of those keys and the XOR of their checksums. Subtracting two
tables cancels all shared keys, however many there are, leaving a table of the symmetric difference.
"""

from typing import NamedTuple

import numpy as np

from reelyard.llm.batches import run_starts, mix64

# Each table is split into equal-sized subtables, and every key hashes to one cell per subtable.
NUM_SUBTABLES = 3
CELL = np.dtype([("count", "<i4"), ("checksum", "<u4"), ("key", "<u8")])


class Keys(NamedTuple):
    """Parallel arrays of table indices, 64-bit keys and signs (1 to insert, -1 to delete)."""

    tables: np.ndarray
    keys: np.ndarray
    signs: np.ndarray

    def take(self, indexer: np.ndarray) -> "Keys":
        return Keys(*(column[indexer] for column in self))


def concatenate(parts: list[Keys]) -> Keys:
    return Keys(*map(np.concatenate, zip(*parts)))


def build_tables(keys: Keys, num_tables: int, num_cells: int) -> np.ndarray:
    tables = np.zeros((num_tables, num_cells), CELL)
    _insert(tables, keys)
    return tables


def subtract(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    difference = left.copy()
    difference["count"] -= right["count"]
    difference["checksum"] ^= right["checksum"]
    difference["key"] ^= right["key"]
    return difference


def peel(tables: np.ndarray) -> tuple[Keys, np.ndarray]:
    """Return the keys of the tables that decode fully, and a mask of those tables. Modifies `tables` in place.

    A pure cell contains exactly one key, which can be read directly. Deleting that key may make other cells pure.
    """
    peeled = []
    rows, cells = np.nonzero(tables["count"])
    while not peeled or len(rows):
        candidates = tables[rows, cells]
        is_pure = (np.abs(candidates["count"]) == 1) & (
            candidates["checksum"] == _checksums(candidates["key"])
        )
        pure_keys = Keys(rows, candidates["key"], candidates["count"]).take(is_pure)
        pure_keys = pure_keys.take(np.lexsort((pure_keys.keys, pure_keys.tables)))
        peeled.append(pure_keys.take(run_starts(pure_keys.tables, pure_keys.keys)))
        rows, cells = _insert(tables, peeled[-1]._replace(signs=-peeled[-1].signs))
    is_decoded = ~tables.view(np.uint64).any(axis=1)
    recovered = concatenate(peeled)
    return recovered.take(is_decoded[recovered.tables]), is_decoded


def _checksums(keys: np.ndarray) -> np.ndarray:
    return mix64(~keys).astype(np.uint32)


def _insert(tables: np.ndarray, keys: Keys) -> tuple[np.ndarray, np.ndarray]:
    """Apply the signed keys to the tables in place and return the updated (row, cell) indices."""
    subtable_size = tables.shape[1] // NUM_SUBTABLES
    cells = [
        (mix64(keys.keys + i) % subtable_size).astype(int) + i * subtable_size
        for i in range(NUM_SUBTABLES)
    ]
    indices = np.tile(keys.tables, NUM_SUBTABLES), np.concatenate(cells)
    np.add.at(tables["count"], indices, np.tile(keys.signs, NUM_SUBTABLES))
    np.bitwise_xor.at(
        tables["checksum"], indices, np.tile(_checksums(keys.keys), NUM_SUBTABLES)
    )
    np.bitwise_xor.at(tables["key"], indices, np.tile(keys.keys, NUM_SUBTABLES))
    return indices
