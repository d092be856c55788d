"""Vectorised byte-pair encoding (BPE) that applies the vocabulary's merges to a batch of words in rank order.

Words are stored as linked lists of tokens in a single array. An inverted index maps each mergeable pair, keyed by
the rank of the merged token, to the positions where it occurs. A merge visits only those positions, and indexes
only the new pairs formed with the left and right neighbours.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from reelyard.llm.batches import lengths_to_offsets, run_starts

_NONE = -1
# The initial pairs are indexed in batches to keep temporary arrays small.
_INDEX_BATCH_SIZE = 2**17


class Vocabulary:
    """A BPE vocabulary whose token ids are ranks. Adjacent tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        merges = sorted(
            (ranks[left] * self.size + ranks[right], ranks[left + right])
            for left, right in splits
            if left in ranks and right in ranks
        )
        pair_keys, merged_ids = zip(*merges, (self.size**2, _NONE))
        self._pairs = np.array(pair_keys, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot merge."""
        pair_keys = left.astype(np.int64) * self.size + right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            (self._pairs[indices] == pair_keys) & (right != _NONE),
            self._merged[indices],
            _NONE,
        )


class _PairIndex:
    """An inverted index from merge rank to pair positions. Entries may be stale. Iteration pops the lowest rank."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:end])
            elif rank != _NONE:
                self._positions[rank] = [positions[start:end]]
                heapq.heappush(self._ranks, rank)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            yield rank, np.concatenate(self._positions.pop(rank))


def encode_words(
    words: Sequence[bytes], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words, and the offsets at which each word starts.

    Equivalent to encoding each word separately by repeatedly merging its lowest-ranked pair, leftmost first on
    ties. A word that is already in the vocabulary is encoded as that single token.
    """
    # Put an empty separator position before and after every word so that no pair spans two words.
    separators = lengths_to_offsets(
        np.array([len(word) + 1 for word in words], np.int64)
    )
    tokens = vocabulary.byte_ids[np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)]
    tokens[separators] = _NONE
    whole_word_ids = np.array(
        [vocabulary.ranks.get(word, _NONE) for word in words], np.int32
    )
    tokens[:-1][np.repeat(whole_word_ids != _NONE, np.diff(separators))] = _NONE
    tokens[separators[:-1][whole_word_ids != _NONE] + 1] = whole_word_ids[
        whole_word_ids != _NONE
    ]

    _apply_merges(tokens, separators, vocabulary)
    token_positions = np.flatnonzero(tokens != _NONE)
    return tokens[token_positions], token_positions.searchsorted(separators)


def _apply_merges(
    tokens: np.ndarray, separators: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Apply merges in place, writing each merged token to the pair's head (left) and clearing its tail (right)."""
    all_positions = np.arange(len(tokens), dtype=np.int32)
    prev_pos = all_positions - 1
    next_pos = all_positions + 1
    index = _PairIndex()
    # Current rank of the pair starting at each position. An index entry with a different rank is stale.
    pair_ranks = np.full(len(tokens), _NONE, np.int32)
    for batch in np.array_split(
        all_positions[:-1], len(tokens) // _INDEX_BATCH_SIZE + 1
    ):
        pair_ranks[batch] = vocabulary.merged(tokens[batch], tokens[batch + 1])
        index.file(batch, pair_ranks[batch])

    def find_new_pairs(heads: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and ranks of the pairs formed by merging left to right: right-side pairs, then left-side."""
        lefts = prev_pos[heads]
        rights = next_pos[next_pos[heads]]
        merged_ids = np.full(len(heads), rank)
        left_tokens = tokens[lefts]
        adjacent = np.flatnonzero(rights[:-1] == heads[1:])
        lefts[adjacent + 1], left_tokens[adjacent + 1] = heads[adjacent], rank
        ranks = vocabulary.merged(
            np.array([merged_ids, left_tokens]), np.array([tokens[rights], merged_ids])
        )
        return np.array([heads, lefts]), ranks

    for rank, candidates in index:
        mergeable = np.sort(candidates[pair_ranks[candidates] == rank])
        if not len(mergeable):
            continue
        heads = _drop_overlapping_pairs(mergeable[run_starts(mergeable)], next_pos)
        positions, ranks = find_new_pairs(heads, rank)
        if ((ranks < rank) & (ranks != _NONE)).any():
            # A new pair has a lower rank than this one, which never happens with a trained vocabulary. Fall back
            # to one merge per word.
            index.file(mergeable, pair_ranks[mergeable])
            heads = heads[run_starts(separators.searchsorted(heads))]
            positions, ranks = find_new_pairs(heads, rank)
        tails = next_pos[heads]
        tokens[heads], tokens[tails], pair_ranks[tails] = rank, _NONE, _NONE
        next_pos[heads], prev_pos[next_pos[tails]] = next_pos[tails], heads
        pair_ranks[positions[0]], pair_ranks[positions[1]] = ranks
        index.file(positions.ravel(), ranks.ravel())


def _drop_overlapping_pairs(heads: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the leftmost, in runs of overlapping pairs such as 'aaaaa'."""
    overlaps = next_pos[heads[:-1]] == heads[1:]
    if not overlaps.any():
        return heads
    indices = np.arange(len(heads))
    return heads[
        (indices - np.maximum.accumulate(indices * np.append(True, ~overlaps))) % 2 == 0
    ]
