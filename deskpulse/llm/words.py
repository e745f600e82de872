"""Words of texts as 64-bit hashes, and hashes of runs of words, in NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskpulse.llm.pieces import sum_per_text

_ODD = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Runs of characters other than space and tab to carriage return.

    Gives the number of words per text, the distinct words, and the index of
    each occurrence among them.
    """
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    # White space at an end of a text leaves an empty string there.
    filled = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)[index]
    return sum_per_text(filled.astype(np.int64), counts), coded.dictionary, index[filled]


def word_hashes(words: pa.Array) -> np.ndarray:
    """Two independent 64-bit hashes of each word, as two rows."""
    import xxhash

    digests = b"".join(map(xxhash.xxh3_128_digest, words.to_pylist()))
    return np.ascontiguousarray(np.frombuffer(digests, np.uint64).reshape(-1, 2).T)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word, if it fits."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _ODD + hashes[i:i + n]
    return mixed(total)


def runs_inside(counts: np.ndarray, length: int) -> np.ndarray:
    """Of the runs of ``length`` words over all texts, those that lie within one text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(owner) - length + 1)
    return owner[:n] == owner[length - 1:length - 1 + n]
