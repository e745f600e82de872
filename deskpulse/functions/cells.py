"""Expressions over the positional cell lists of decoded worksheet rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.config import NA_MARKERS


def cell(cells: Column | str, position: int) -> Column:
    """Text of the cell at 1-based ``position``; null when the row is shorter."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.get(cells, position - 1)


# Longest missing-value marker in bytes; longer texts skip the marker comparison.
_MARKER_BYTES = max(len(m.encode("utf-8")) for m in NA_MARKERS)


def na_to_null(value: Column) -> Column:
    """Null for the report's missing-value markers, the text unchanged otherwise.

    Most cells are longer than any marker, and their byte length is known
    without reading the text, so the length test spares them the comparisons.
    """
    return F.when((F.octet_length(value) > _MARKER_BYTES) | ~value.isin(*NA_MARKERS), value)


def cleaned_cell(cells: Column | str, position: int) -> Column:
    """Cell text at 1-based ``position`` with missing-value markers turned into null."""
    return na_to_null(cell(cells, position))


def is_blank_row(cells: Column | str) -> Column:
    """True when every cell of the row is null or empty text (an empty list included)."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.forall(cells, lambda c: c.isNull() | (c == F.lit("")))
