"""Pre-tokenization: split a batch of texts into the words that byte-level BPE encodes separately."""

import sys

import numpy as np
import pyarrow as pa
import regex

from reelyard.llm.batches import lengths_to_offsets, run_starts, to_utf8_bytes

# GPT-2's pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes and character classes of that regex. All other characters are class 0.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACE = 1
_CLASSES = {_SPACE: r"\s+", 2: r"\p{L}+", 3: r"\p{N}+"}


class WordSplitter:
    """Split texts into regex matches. `SPLIT_PATTERN` uses a vectorised path that creates no per-word objects."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._classes = _character_classes() if pattern == SPLIT_PATTERN else None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the words of each text as bytes. A null text gives an empty list."""
        if self._classes is not None:
            return _split_by_class(to_utf8_bytes(texts), self._classes)
        matches_per_text = (
            self._pattern.finditer(text or "") for text in texts.to_pylist()
        )
        return pa.array(
            [[match[0].encode() for match in matches] for matches in matches_per_text],
            pa.list_(pa.binary()),
        )


def _character_classes() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.zeros(len(characters), np.uint8)
    for class_id, pattern in _CLASSES.items():
        for match in regex.finditer(pattern, characters):
            classes[slice(*match.span())] = class_id
    return classes


def _split_by_class(texts: list[bytes], classes: np.ndarray) -> pa.ListArray:
    data = b"".join(texts)
    text_offsets = lengths_to_offsets(np.array(list(map(len, texts)), np.int64))
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    )
    word_offsets = char_offsets[
        _word_starts(
            code_points, classes[code_points], char_offsets.searchsorted(text_offsets)
        )
    ]
    buffers = [None, pa.py_buffer(word_offsets.astype(np.int32)), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)


def _word_starts(
    code_points: np.ndarray, classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the code points that start a word, with a trailing True for the end of the last text."""
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start | np.append(run_starts(classes), True)

    # Split the last whitespace character before a word from its run. A plain space becomes the word's prefix.
    last_spaces = np.flatnonzero(
        (classes == _SPACE) & is_word_start[1:] & ~is_text_start[1:]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[~is_text_start[ends]]
            ends = ends[code_points[ends] == ord(letter)] + 1
        is_word_start[ends - len(suffix)], is_word_start[ends] = False, True
    return is_word_start
