"""Work on texts by their distinct space-separated pieces.

Natural text repeats its words, so a per-word result (token ids, a score) is
computed once per distinct piece and worker process, and then gathered for all
occurrences with Arrow and NumPy.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; bounds the arrays a task holds besides its input.
SLICE_BYTES = 4_000_000
# Distinct pieces remembered by a worker before it starts afresh.
MEMO_PIECES = 300_000

# Characters that some tokenizer treats as white space, beside the plain space.
OTHER_SPACE = (r"\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
# A space next to other white space or at an end of the text.
IRREGULAR_SPACE = rf"^ | $| [ {OTHER_SPACE}]|[{OTHER_SPACE}] "


# The one object that a worker process keeps between tasks: worker processes outlive a job, and
# what an earlier operator remembered would otherwise take memory from the next one.
_KEPT: dict[tuple, object] = {}


def kept_in_worker(name: tuple, build: Callable[[], object]) -> object:
    """The object called ``name``, built on first use; an object with another name is dropped."""
    if name not in _KEPT:
        forget_kept()
        _KEPT[name] = build()
    return _KEPT[name]


def forget_kept() -> None:
    """Free what earlier operators kept; called by operators that keep nothing themselves."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()
    # The C library otherwise keeps freed memory for this process, which counts against the executor.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into row ranges of about :data:`SLICE_BYTES` of text; null texts become empty."""
    texts = batch.column(text).cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def lead_space(texts: pa.Array) -> pa.Array:
    """``texts`` with a space in front of each."""
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    return pc.binary_join_element_wise(empty, texts, space)


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + length - 1`` of each range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class PieceMemo:
    """Row numbers of pieces seen so far; ``add`` computes the rows of new ones."""

    def __init__(self, add: Callable[[list[str]], None], reset: Callable[[], None],
                 limit: int = MEMO_PIECES):
        self._rows: dict[str, int] = {}
        self._add, self._reset, self._limit = add, reset, limit

    def rows(self, pieces: list[str]) -> np.ndarray:
        """Rows of ``pieces``; valid until the next call of :meth:`trim`."""
        known = self._rows
        rows = np.fromiter(map(known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            found = [pieces[i] for i in unknown.tolist()]
            new = list(dict.fromkeys(found))
            self._add(new)
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            rows[unknown] = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
        return rows

    def trim(self) -> None:
        """Forget everything once more than ``limit`` pieces are known (called between slices)."""
        if len(self._rows) > self._limit:
            self._rows.clear()
            self._reset()


def _distinct(pieces: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct ``pieces``, and the index there of each piece."""
    coded = pieces.dictionary_encode()
    # Through NumPy, strings are made several times faster than one Arrow scalar at a time.
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(zero_copy_only=False)


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Pieces between single spaces: number per text, the distinct ones, and each occurrence's index."""
    lists = pc.split_pattern(texts, " ")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    return counts, *_distinct(lists.flatten())


# Kinds of bytes at which words end: ASCII letters and digits, ASCII marks and the line break, the space.
_WORD, _MARK, _SPACE = 1, 2, 3
_KINDS = np.array([_SPACE if c == " " else _WORD if c.isascii() and c.isalnum() else
                   _MARK if c == "\n" or "!" <= c <= "~" else 0 for c in map(chr, range(256))], np.uint8)


def _ends_letter(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a two-byte Latin or Cyrillic letter ends before each byte position ``at``.

    Only letters that stay single letters when lowered or composed count, which U+0130 doesn't.
    """
    lead = data[np.maximum(at - 2, 0)].astype(np.int32)
    code = (lead & 31) << 6 | data[at - 1] & 63
    latin = (code >= 0xC0) & (code <= 0x24F) & (code != 0xD7) & (code != 0xF7) & (code != 0x130)
    return (lead >= 0xC2) & (lead < 0xE0) & (latin | (code >= 0x410) & (code <= 0x44F))


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """As :func:`split_pieces`, but cut before each space, and between a word and an ASCII mark or line break.

    Spaces stay with what follows them, so the pieces of a text make it up.  All
    common tokenizers cut at these places, and words repeat more often without
    the marks behind them.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return np.zeros(len(texts), np.int64), [], np.empty(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kinds = _KINDS[data]
    cut = kinds == _SPACE
    cut[1:] |= (kinds[1:] == _MARK) & (kinds[:-1] == _WORD)
    after = np.flatnonzero((kinds[1:] == _MARK) & (data[:-1] >= 128)) + 1
    cut[after[_ends_letter(data, after)]] = True
    cut[ends[:-1][ends[:-1] < ends[1:]]] = True
    starts = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    return np.diff(np.searchsorted(starts, ends)), *_distinct(pieces)


def sum_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values`` whose sizes are ``counts`` (0 for empty groups)."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.result_type(values, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class PieceValues:
    """One row of numbers per distinct piece, summed over each text."""

    def __init__(self, value: Callable[[list[str]], np.ndarray], limit: int = MEMO_PIECES):
        self._value = value
        self._blocks: list[np.ndarray] = []
        self._memo = PieceMemo(lambda new: self._blocks.append(value(new)), self._blocks.clear, limit)

    def per_piece(self, pieces: list[str]) -> np.ndarray:
        """The values of distinct ``pieces``."""
        self._memo.trim()
        rows = self._memo.rows(pieces)
        if len(self._blocks) > 1:
            self._blocks[:] = [np.concatenate(self._blocks)]
        return self._blocks[0][rows] if self._blocks else self._value([])

    def sums(self, texts: pa.Array) -> np.ndarray:
        counts, pieces, index = split_pieces(texts)
        return sum_per_text(self.per_piece(pieces)[index], counts)


class PieceCoder:
    """Numbers (such as token ids) of whole texts, computed once per distinct piece.

    ``encode`` gives the numbers of each text of a list.  With ``spaced``, a
    piece after the first is coded together with the space before it, and texts
    in which ``irregular`` finds a match are coded whole, since a tokenizer may
    join their spaces to other tokens.  ``split`` cuts texts into pieces.
    """

    def __init__(self, encode: Callable[[list[str]], list], spaced: bool,
                 irregular: str | None = IRREGULAR_SPACE, limit: int = MEMO_PIECES,
                 split: Callable[[pa.Array], tuple[np.ndarray, list[str], np.ndarray]] = split_pieces):
        self._encode, self._spaced, self._irregular, self._split = encode, spaced, irregular, split
        self._memo = PieceMemo(self._add, self._clear, limit)
        self._clear()

    def _clear(self) -> None:
        self._ids = [np.empty(0, np.uint32)]
        self._lengths = [np.empty(0, np.int64)]

    def _add(self, new: list[str]) -> None:
        coded = self._encode(new)
        self._lengths.append(np.fromiter(map(len, coded), np.int64, len(coded)))
        self._ids.append(_flat(coded))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All numbers of ``texts`` one text after the other, and how many each text has."""
        self._memo.trim()
        counts, pieces, index = self._split(texts)
        odd = np.zeros(len(texts), bool)
        if self._spaced:
            rows = self._memo.rows([" " + p for p in pieces])[index]
            firsts = np.cumsum(counts) - counts
            rows[firsts] = self._memo.rows([pieces[i] for i in index[firsts]])
        else:
            rows = self._memo.rows(pieces)[index]
        if self._irregular:
            odd = pc.match_substring_regex(texts, self._irregular).to_numpy(zero_copy_only=False)
        self._ids[:] = [np.concatenate(self._ids)]
        self._lengths[:] = [np.concatenate(self._lengths)]
        lengths = self._lengths[0]
        starts = np.cumsum(lengths) - lengths
        sizes = np.where(np.repeat(odd, counts), 0, lengths[rows])
        ids = self._ids[0][gather_ranges(starts[rows], sizes)]
        totals = sum_per_text(sizes, counts)
        if odd.any():
            whole = self._encode(texts.filter(pa.array(odd)).to_pylist())
            totals[odd] = [len(x) for x in whole]
            at = np.repeat(odd, totals)
            mixed = np.empty(len(at), np.uint32)
            mixed[~at], mixed[at] = ids, _flat(whole)
            ids = mixed
        return ids, totals


def _flat(lists: list) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.uint32, sum(map(len, lists)))
