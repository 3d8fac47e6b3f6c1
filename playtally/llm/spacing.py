"""Split texts at boundaries shared by all byte-level pre-tokenizers.

Boundaries fall before a space that precedes a word, and between a letter and a comma or period. The resulting chunks
repeat frequently, so a task can pre-tokenize or encode each distinct chunk just once.
"""

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import binary_array, flat_bytes

_CHUNKS_PER_RUN = 256

# Bytes that cannot start a whitespace character in UTF-8.
_BEGINS_WORD = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts in order, and each text's offset into them."""
    data, offsets = flat_bytes(texts)
    is_boundary = _word_start_mask(data)
    # A trailing space never starts a word, regardless of how the next text begins.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def join_into_runs(chunks: pa.Array) -> list[str]:
    """Concatenate adjacent chunks wherever the pre-tokenizer will split them again, to reduce per-call overhead."""
    data, offsets = flat_bytes(chunks)
    is_joinable = _word_start_mask(data)[offsets] & (np.diff(offsets, append=0) > 1)
    is_joinable[::_CHUNKS_PER_RUN] = False
    return binary_array(data, offsets[~is_joinable]).cast(pa.string()).to_pylist()


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions guaranteed to start a word, with an extra entry for the end position."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[spaces] = _BEGINS_WORD[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return is_boundary
