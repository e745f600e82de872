"""Hand-worked cases for names, times, damaged workbooks, row numbers and broadcasts.

All rows and file contents here are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from deskpulse.functions.timestamps import iso_timestamp_text, parse_day_first_date, parse_day_first_timestamp
from deskpulse.operators.dashboard import opened_pivot
from deskpulse.operators.joins import bounded_broadcast, persisted_scope, release_persisted
from deskpulse.operators.ordering import number_rows
from deskpulse.sources.workbooks import decode_workbook

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet_xml: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>'
                                       '<sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="r1" Type="{LINKS}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", sheet_xml)
    return out.getvalue()


def sheet(rows: int, end: str = "</sheetData></worksheet>") -> str:
    cells = "".join(f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>value {i * 7919}</t></is></c></row>'
                    for i in range(1, rows + 1))
    return f'<worksheet xmlns="{MAIN}"><sheetData>{cells}{end}'


def test_a_damaged_workbook_gives_no_rows():
    assert len(list(decode_workbook("a", workbook(sheet(4000))))) == 4000
    assert list(decode_workbook("a", workbook(sheet(4000, end="<row")))) == []
    whole = bytearray(workbook(sheet(4000)))
    middle = len(whole) // 2
    whole[middle:middle + 40] = b"\xff" * 40
    assert list(decode_workbook("a", bytes(whole))) == []


def test_pivot_takes_any_name(spark):
    names = ["Soft. Error", "Red", "red", "bucket", "a`b", None]
    rows = [("2021-01-01", "01-01-2021", n, i + 1) for i, n in enumerate(names)] + [("2021-02-01", "01-02-2021", "Red", 9)]
    trend = spark.createDataFrame(rows, "bucket string, clean_date string, name string, total_incidents bigint")
    pivot = opened_pivot(trend)
    assert pivot.columns == ["bucket", "clean_date", "No Cause Specified", "Red", "Soft. Error", "a`b",
                             "bucket (2)", "red (2)"]
    assert [tuple(r) for r in pivot.collect()] == [("2021-01-01", "01-01-2021", 6, 2, 1, 5, 4, 3),
                                                   ("2021-02-01", "01-02-2021", 0, 9, 0, 0, 0, 0)]


def test_times_allow_nothing_after_and_no_year_zero(spark):
    texts = ["01/02/2021 03:04", "01/02/2021 03:04\n", "01/02/0000 03:04", "01/02/2021", "01/02/2021\n", "01/02/0000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_day_first_timestamp(F.col("t")).isNotNull(), parse_day_first_date(F.col("t")).isNotNull())
    assert [tuple(r) for r in got.collect()] == [(True, False), (False, False), (False, False),
                                                 (False, True), (False, False), (False, False)]


def test_exported_times_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = spark.sql("select timestamp_ntz'2021-03-28 02:30:00' t")
        assert df.select(iso_timestamp_text(F.col("t"))).first()[0] == "2021-03-28 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_positions_survive_the_release_of_caches(spark):
    numbered = number_rows(spark.range(300_000).select(F.xxhash64("id").alias("h")), [F.col("h")])
    release_persisted()
    found = numbered.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (300_000, 1, 300_000)


def test_size_check_gathers_no_rows(spark):
    big, small = spark.range(1000), spark.range(10)
    with persisted_scope():
        assert bounded_broadcast(big, max_rows=100) is big
        plan = big.join(bounded_broadcast(small, max_rows=100), "id")._jdf.queryExecution().toString()
        assert "BroadcastHashJoin" in plan and "Limit" not in plan
