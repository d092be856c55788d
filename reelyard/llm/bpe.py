"""Byte-level BPE encoding and decoding of a corpus. Token IDs match tiktoken's for the same rank file.

Each task splits its partition into words, several megabytes at a time, applies BPE merges to the distinct uncached
words, and assembles each document from its words' token IDs. No shuffle is required. Special tokens are not supported.
Character classes come from the installed `regex` package, so characters from a Unicode version that tiktoken doesn't
support yet may be split differently; they still round-trip correctly.

Edge cases: null text is treated as empty and produces no tokens. Null ID arrays, null IDs and out-of-vocabulary IDs
decode to empty bytes. Each input row produces one output row regardless of doc_id, and empty input produces empty
output. Extra columns are ignored.
"""

from base64 import b64decode
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from reelyard.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    slice_by_bytes,
    split_batches,
    to_utf8_bytes,
)
from reelyard.llm.merge_replay import Vocabulary, encode_words
from reelyard.llm.word_split import SPLIT_PATTERN, WordSplitter
from reelyard.operators.frames import ARROW_BATCH_BYTES, prepare_for_python_tasks

# A task clears its word cache when the cached words exceed this size. Eviction doesn't affect the token IDs.
LEXICON_BYTES = 8 * 2**20


class WordCache:
    """Per-task cache of distinct words and their token IDs, indexed in insertion order."""

    def __init__(self):
        self._forget()

    def learn(
        self, distinct_words: pa.BinaryArray, vocabulary: Vocabulary
    ) -> np.ndarray:
        """Return each word's cache index, encoding and caching all cache misses in one batch."""
        if self._words.nbytes > LEXICON_BYTES:
            self._forget()
        pos = (
            pc.index_in(
                self._words, distinct_words, memory_pool=pa.system_memory_pool()
            )
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[pos[pos >= 0]] = np.flatnonzero(pos >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, offsets = encode_words(to_utf8_bytes(new_words), vocabulary)
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), np.append(
            self._ids, ids
        )
        return cache_indices

    def ids_of(self, cache_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of the given cached words, and each word's offset into them."""
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return self._ids[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _forget(self) -> None:
        self._words, self._ids, self._offsets = (
            pa.array([], pa.binary()),
            np.zeros(0, np.int32),
            np.zeros(1, np.int64),
        )


class Tokenizer:
    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._vocabulary = Vocabulary(ranks)
        self._split = WordSplitter(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(self._vocabulary.size + 1)],
            pa.binary(),
        )

    def encode(
        self, texts: pa.Array, cache: WordCache | None = None
    ) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield (row slice, token IDs) for each chunk of texts. Pass a `cache` to reuse encoded words across calls."""
        cache = cache or WordCache()
        row_slices = list(slice_by_bytes(texts))
        distinct_words, word_sequences = self._distinct_words(
            texts[rows] for rows in row_slices
        )
        cache_indices = cache.learn(distinct_words, self._vocabulary)
        for rows, (word_indices, word_offsets) in zip(row_slices, word_sequences):
            ids, offsets = cache.ids_of(cache_indices[word_indices])
            yield rows, pa.ListArray.from_arrays(offsets[word_offsets], ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        clamped_ids = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().view(np.uint32),
            self._vocabulary.size,
        )
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(clamped_ids)), b""
        )

    def _distinct_words(
        self, chunks: Iterator[pa.Array]
    ) -> tuple[pa.BinaryArray, list[tuple[np.ndarray, np.ndarray]]]:
        """Dictionary-encode the words, returning the dictionary and each chunk's word indices and per-text offsets.

        The hash tables use the system allocator because Arrow's default memory pool retains freed memory.
        """
        dict_encode = partial(pc.dictionary_encode, memory_pool=pa.system_memory_pool())
        parts = [
            (dict_encode(words.flatten()), words.offsets.to_numpy())
            for words in map(self._split, chunks)
        ]
        dictionaries = [part.dictionary for part, _ in parts]
        merged = dict_encode(
            pa.chunked_array(dictionaries, pa.binary()).combine_chunks()
        )
        remaps = np.split(
            merged.indices.to_numpy(),
            np.cumsum(list(map(len, dictionaries)), dtype=int),
        )
        return merged.dictionary, [
            (remap[part.indices], offsets)
            for remap, (part, offsets) in zip(remaps, parts)
        ]


def load_tokenizer(rank_file: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Load a tokenizer from a file on the submitting machine, with one Base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        entries = filter(None, map(bytes.split, lines))
        return Tokenizer(
            {b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, decoded: bool = False
) -> DataFrame:
    """Encode each document as a (doc_id, ids) row. If `decoded` is set, add a `decoded` column in the same pass."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache()
        for batch in split_batches(batches, ARROW_BATCH_BYTES):
            for rows, ids in tokenizer.encode(batch["text"], cache):
                columns = {"doc_id": batch["doc_id"][rows], "ids": ids}
                yield pa.record_batch(
                    columns | {"decoded": tokenizer.decode(ids)} if decoded else columns
                )

    texts_df = prepare_for_python_tasks(
        docs_df.select(col("doc_id").cast("long"), "text")
    )
    return texts_df.mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>" + (", decoded binary" if decoded else ""),
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode (doc_id, ids) rows to (doc_id, decoded). The output is binary, as arbitrary IDs may give invalid UTF-8."""

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded_df.select(
        "doc_id", decode_ids(col("ids").cast("array<int>")).alias("decoded")
    )
