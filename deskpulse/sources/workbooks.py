"""Decode uploaded ``.xlsx`` workbooks into one row per worksheet row.

``spark.read.format("binaryFile")`` lists and reads the files; each file is
decoded on an executor by a ``mapInPandas`` step that opens the workbook's zip
container and streams its sheet XML, emitting
``path, sheet, row_idx, cells`` rows: ``row_idx`` is the 0-based row number in
the sheet and ``cells`` the cell texts by column position (null for empty
cells, up to the row's last cell).  A workbook cannot be split, so parallelism
comes from the number of files; its size is bounded by the format itself
(1,048,576 rows per sheet).  Each workbook is read twice: first to see that all of
it can be read, then to hand its rows on as they come, so a task never holds a
whole sheet.  A file that is damaged, encrypted or no workbook yields no rows
instead of failing the job.

Numbers formatted as dates are rendered as ``dd/mm/yyyy HH:MM`` text, the
format report times are written in.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from deskpulse.session import ship_packages

SHEET_ROWS_SCHEMA = "path string, sheet string, row_idx bigint, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(element: ET.Element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile, target: str | None) -> list[str]:
    if not target or target not in zf.namelist():
        return []
    strings = []
    with zf.open(target) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == f"{_MAIN}si":
                strings.append(_text_of(el))
                el.clear()
    return strings


def _date_styles(zf: zipfile.ZipFile, target: str | None) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    if not target or target not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read(target))
    custom = {}
    for fmt in root.iter(f"{_MAIN}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "").lower())
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    styles = set()
    cell_xfs = root.find(f"{_MAIN}cellXfs")
    if cell_xfs is not None:
        for i, xf in enumerate(cell_xfs.findall(f"{_MAIN}xf")):
            fmt_id = int(xf.get("numFmtId", "0"))
            if fmt_id in _DATE_FORMAT_IDS or custom.get(fmt_id, False):
                styles.add(i)
    return styles


def _render_date(serial: str) -> str | None:
    try:
        value = _EXCEL_EPOCH + dt.timedelta(days=float(serial))
    except (ValueError, OverflowError):
        return None
    value = (value + dt.timedelta(seconds=30)).replace(second=0, microsecond=0)
    return value.strftime("%d/%m/%Y %H:%M")


def _workbook_parts(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None, str | None]:
    """``([(sheet name, part path)], shared strings part, styles part)`` from the workbook."""
    rels_root = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets, shared, styles = {}, None, None
    for rel in rels_root.iter(f"{_PKG_REL}Relationship"):
        target = rel.get("Target", "")
        target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        targets[rel.get("Id")] = target
        kind = rel.get("Type", "")
        if kind.endswith("/sharedStrings"):
            shared = target
        elif kind.endswith("/styles"):
            styles = target
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = [(s.get("name"), targets.get(s.get(f"{_REL}id")))
              for s in book.iter(f"{_MAIN}sheet")]
    return [(n, t) for n, t in sheets if t], shared, styles


def _sheet_rows(fh, strings: Sequence[str], date_styles: set[int]) -> Iterator[tuple[int, list]]:
    next_row = 0
    above = None
    for event, row in ET.iterparse(fh, events=("start", "end")):
        if event == "start" and row.tag == f"{_MAIN}sheetData":
            above = row
        if event == "start" or row.tag != f"{_MAIN}row":
            continue
        row_idx = int(row.get("r")) - 1 if row.get("r") else next_row
        next_row = row_idx + 1
        cells: dict[int, str | None] = {}
        next_col = 0
        for c in row.findall(f"{_MAIN}c"):
            ref = _CELL_REF.match(c.get("r", ""))
            col = _column_index(ref.group(1)) if ref else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find(f"{_MAIN}v")
            raw = v.text if v is not None else None
            if kind == "s":
                text = strings[int(raw)] if raw is not None else None
            elif kind == "inlineStr":
                is_el = c.find(f"{_MAIN}is")
                text = _text_of(is_el) if is_el is not None else None
            elif kind == "b":
                text = None if raw is None else ("TRUE" if raw == "1" else "FALSE")
            elif kind == "n" and raw is not None and int(c.get("s", "0")) in date_styles:
                text = _render_date(raw)
            else:
                text = raw
            cells[col] = text
        # Rows read so far would otherwise stay in the tree.
        (row if above is None else above).clear()
        width = max(cells) + 1 if cells else 0
        yield row_idx, [cells.get(i) for i in range(width)]


# What reading a damaged, encrypted or foreign file raises.
_DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, EOFError, LookupError, ET.ParseError, ValueError,
           TypeError, RuntimeError, OSError)


class Workbook:
    """An uploaded workbook that has been read to its end once; raises one of the damage errors if it can't be.

    ``widths`` has the cells of the widest row of every sheet, in the
    workbook's order.
    """

    def __init__(self, content: bytes, sheets: Sequence[str] | None = None, first_only: bool = False):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        parts, shared, styles = _workbook_parts(self._zip)
        self._strings = _shared_strings(self._zip, shared)
        self._date_styles = _date_styles(self._zip, styles)
        self._parts = {name: part for name, part in parts[:1 if first_only else None]
                       if sheets is None or name in sheets}
        self.widths = {name: max((len(cells) for _, cells in self.rows(name)), default=0) for name in self._parts}

    def rows(self, sheet: str) -> Iterator[tuple[int, list]]:
        """Row numbers and cell texts of a sheet, read anew."""
        with self._zip.open(self._parts[sheet]) as fh:
            yield from _sheet_rows(fh, self._strings, self._date_styles)


def open_workbook(content: bytes, sheets: Sequence[str] | None = None, first_only: bool = False) -> Workbook | None:
    """The workbook in ``content``, or ``None`` if any of the wanted sheets can't be read."""
    try:
        return Workbook(content, sheets, first_only)
    except _DAMAGE:
        return None


def decode_workbook(path: str, content: bytes, sheets: Sequence[str] | None = None,
                    first_only: bool = False, even: bool = False) -> Iterator[tuple]:
    """``(path, sheet, row_idx, cells)`` for every row of the wanted sheets of one workbook.

    ``first_only`` keeps only the workbook's first sheet.  With ``even``, all rows
    of a sheet are as wide as its widest.  A workbook that is damaged anywhere
    in these sheets gives no rows at all.
    """
    book = open_workbook(content, sheets, first_only)
    for name, width in book.widths.items() if book else ():
        for row_idx, cells in book.rows(name):
            yield path, name, row_idx, cells + [None] * (width - len(cells)) if even else cells


def _decode_upload(path: str, content: bytes) -> Iterator[tuple]:
    """A first row with the names of all sheets, if the workbook is intact; then its even rows."""
    book = open_workbook(content)
    if book:
        yield path, None, -1, list(book.widths)
        for name, width in book.widths.items():
            for row_idx, cells in book.rows(name):
                yield path, name, row_idx, cells + [None] * (width - len(cells))


_CHUNK_ROWS = 10_000
_COLUMNS = ["path", "sheet", "row_idx", "cells"]


def _decoder(decode: Callable[[str, bytes], Iterator[tuple]]):
    """Function over batches of files that hands decoded rows on in chunks."""
    def decode_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = decode(path, bytes(content))
                while chunk := list(islice(rows, _CHUNK_ROWS)):
                    yield pd.DataFrame(chunk, columns=_COLUMNS)
    return decode_all


def read_workbook_files(spark: SparkSession, location: str, glob: str = "*.xlsx",
                        recursive: bool = True) -> DataFrame:
    """The uploaded files as ``binaryFile`` rows: ``path, modificationTime, length, content``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(location)


def workbook_scan(files: DataFrame, sheets: Sequence[str] | None = None,
                  first_only: bool = False, even: bool = False) -> DataFrame:
    """Decode ``binaryFile`` rows into sheet rows (``path, sheet, row_idx, cells``).

    ``binaryFile`` packs files into input splits by size
    (``spark.sql.files.maxPartitionBytes``), which bounds the file bytes a task
    holds; decoded rows leave the task in chunks of 10,000.
    """
    ship_packages(files.sparkSession)
    return files.select("path", "content").mapInPandas(
        _decoder(lambda path, content: decode_workbook(path, content, sheets, first_only, even)), SHEET_ROWS_SCHEMA)


def upload_rows(uploads: DataFrame) -> DataFrame:
    """Decode uploads (``path``, ``content``) with their lists of sheets.

    Every intact workbook gives a row without a sheet name, whose cells name
    its sheets, and then its sheet rows, all as wide as their sheet's widest.
    Any other upload, and a null one, gives no row.
    """
    ship_packages(uploads.sparkSession)
    return uploads.select("path", "content").dropna().mapInPandas(_decoder(_decode_upload), SHEET_ROWS_SCHEMA)


def list_uploads(spark: SparkSession, location: str, glob: str = "*") -> DataFrame:
    """``path, modified, size_bytes`` of every file under ``location``, empty files included.

    One recursive listing through the Hadoop file system API, the same
    metadata Spark's file index keeps on the driver; no file is opened.
    """
    import fnmatch

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(location)
    fs = root.getFileSystem(conf)
    rows = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith((".", "_")) or not fnmatch.fnmatch(name, glob):
            continue
        rows.append((status.getPath().toString(),
                     dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc),
                     int(status.getLen())))
    return spark.createDataFrame(rows, "path string, modified timestamp, size_bytes bigint")
