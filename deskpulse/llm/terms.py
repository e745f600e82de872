"""Terms of texts: runs of letters (and digits), with all other ASCII characters between them.

Only A to Z are lower-cased.  Characters outside ASCII always belong to a term.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from deskpulse.llm.words import split_words

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_DIGITS = b"0123456789"


def _ascii_table(digits: bool) -> bytes:
    """What each byte of UTF-8 text becomes: lower case, itself, or a space."""
    kept = _LETTERS + (_DIGITS if digits else b"")
    lower = (bytes([b]).lower()[0] if b < 128 else b for b in range(256))
    return bytes(b if b >= 128 or b in kept else 32 for b in lower)


_TABLES = {digits: _ascii_table(digits) for digits in (False, True)}


def split_terms(texts: pa.Array, digits: bool) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Number of terms per text, the distinct terms, and each occurrence's index among them.

    ``texts`` are large strings without nulls.  With ``digits``, 0 to 9 belong
    to terms too.
    """
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(len(texts), np.int64), pa.array([], pa.large_string()), np.empty(0, np.int64)
    plain = bytes(memoryview(data)[ends[0]:ends[-1]]).translate(_TABLES[digits])
    spaced = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(ends - ends[0])), pa.py_buffer(plain))
    return split_words(spaced)


def terms_per_text(counts: np.ndarray, index: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term number and occurrences of every term of every text, in that order."""
    owner = np.repeat(np.arange(len(counts)), counts)
    pairs, times = np.unique(owner * max(distinct, 1) + index, return_counts=True)
    return pairs // max(distinct, 1), pairs % max(distinct, 1), times
